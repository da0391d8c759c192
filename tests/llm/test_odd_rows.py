"""Every operator has a defined result for odd rows and for empty tables."""

import pytest
from pyspark.sql import functions as F

from tickstats.llm.byte_bpe import token_digests
from tickstats.llm.fingerprints import EMPTY, with_fingerprint
from tickstats.llm.language_id import identify_languages
from tickstats.llm.main_text import extract_main_text
from tickstats.llm.mixing import mixed_documents, mixed_words
from tickstats.llm.near_duplicates import near_duplicates
from tickstats.llm.outliers import judge_quality
from tickstats.llm.personal_data import find_personal_data
from tickstats.llm.quality_classifier import score_quality
from tickstats.llm.url_filter import filter_urls, site_rule


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).distinct()


OPERATORS = {
    "fingerprints": with_fingerprint,
    "languages": identify_languages,
    "urls": lambda docs: filter_urls(docs, [site_rule("allow", "org/")], url_column="text"),
    "quality rules": judge_quality,
    "near duplicates": near_duplicates,
    "personal data": find_personal_data,
    "tokens": token_digests,
    "main text": lambda docs: extract_main_text(docs.select("doc_id", "id", F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))),
    "mix": mixed_words,
    "quality scores": lambda docs: score_quality(docs, labels(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_keeps_every_odd_row_and_takes_an_empty_table(odd, empty, name):
    assert sorted(r.doc_id for r in OPERATORS[name](odd).collect()) == [1, 2, 3, 4, 4, 5, 6, 7]
    assert OPERATORS[name](empty).collect() == []


def test_defined_results(odd):
    signs = {r.doc_id: r.fingerprint for r in with_fingerprint(odd).collect()}
    assert signs[1] == signs[2] == signs[3] == EMPTY != signs[4]
    languages = {r.doc_id: (r.language, r.accepted) for r in identify_languages(odd).collect()}
    assert languages[1] == languages[2] == languages[3] == ("und", False)
    near = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert near[1] == (0, 1, True) and near[3] == (0, 3, True) and near[4] == (1, 4, True) and near[5][0] == 1
    assert all(not r.kept for r in judge_quality(odd).collect() if r.n_words < 20)


def test_mix_of_documents_keeps_the_columns(odd, empty):
    assert mixed_documents(odd).columns == odd.columns
    assert mixed_documents(empty).collect() == []
