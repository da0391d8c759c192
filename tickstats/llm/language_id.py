"""Language identification by fusing the evidence of text, markup, address and host.

The posterior of a language is proportional to the product of

- the likelihood of the text's byte trigrams under a profile of each language,
  counted over all documents that declare it;
- the likelihood of the language that the markup declares, and of the one that
  the address suffix suggests (`.fr`), each right with a stated reliability;
- the prior of the host. Languages declared on a host are counted by a grouped
  aggregation and smoothed towards those of its domain, which are smoothed
  towards those of the whole corpus, so a host with few documents leans on
  what is known around it.

One more class, `und`, spreads its likelihood evenly over all trigrams. Text in
no known language ends there. A declared language with too little text for a
profile can't be checked, so its documents are taken at their word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.main_text import extract_main_text
from tickstats.llm.word_hashes import text_slices
from tickstats.session import shared_dir
from tickstats.sources.tables import read_table

BUCKETS = 1 << 14
UNKNOWN = "und"
MARKUP_RELIABILITY, SUFFIX_RELIABILITY = 0.9, 0.7
HOST_WEIGHT = 20.0
#: Overlapping trigrams repeat each other's evidence; each counts for a third.
TRIGRAM_WEIGHT = 1 / 3
#: Languages with fewer trigrams in all their documents have no profile of their own.
LEAST_TRIGRAMS = 1000
BROADCAST_HOSTS = 100_000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LOWER[48:58] = 48


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes at each place; A-Z count as a-z, digits as one another, white space as space."""
    low = _LOWER[data]
    code = low[:-2] | (low[1:-1] << np.uint32(8)) | (low[2:] << np.uint32(16))
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 14)


def _declared(column: Column) -> Column:
    """The primary subtag in lower case (`en-US` is `en`), or null if it is no language code."""
    code = F.lower(F.regexp_extract(column, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(code != "", code)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        codes = batch.column(1).to_pylist()
        for first, data, bounds in text_slices(batch.column(0)):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b - a > 2 and codes[first + i]:
                    own = counts.setdefault(codes[first + i], np.zeros(BUCKETS, np.int64))
                    own += np.bincount(trigram_buckets(data[a:b]), minlength=BUCKETS)
    for code, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([code] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at], pa.int64())],
                                         ["code", "bucket", "n"])


def language_profiles(docs: DataFrame, text_column: str, declared: Column) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bucket in each, `und` last.

    Counts cover every document with a declared language, and every language with
    LEAST_TRIGRAMS has a profile, however small its share. Only the table of
    languages by buckets, whose size no document adds to, comes to the driver.
    """
    labelled = docs.select(F.col(text_column).alias("text"), declared.alias("code")).where("code IS NOT NULL")
    table = (labelled.where(F.col("code") != UNKNOWN).mapInArrow(_count_trigrams, "code string, bucket int, n long")
             .groupBy("code", "bucket").agg(F.sum("n").alias("n")).groupBy("code")
             .agg(F.collect_list(F.struct("bucket", "n")).alias("cells")).where(F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c["n"]) >= LEAST_TRIGRAMS))
    profiles = {}
    for row in table.toLocalIterator():
        counts = np.ones(BUCKETS)
        cells = np.array([(c["bucket"], c["n"]) for c in row["cells"]], np.int64)
        counts[cells[:, 0]] += cells[:, 1]
        profiles[row["code"]] = np.log(counts / counts.sum()).astype(np.float32)
    codes = sorted(profiles)
    return [*codes, UNKNOWN], np.stack([*(profiles[c] for c in codes), np.full(BUCKETS, -np.log(BUCKETS), np.float32)])


def host_priors(docs: DataFrame, host: Column, declared: Column, codes: list[str]) -> tuple[DataFrame, list[float]]:
    """Smoothed language shares a host (`host`, `prior`), and those of the whole corpus."""
    rows = docs.select(host.alias("host"), declared.alias("code"))
    per = [F.sum((F.col("code") == c).cast("double")).alias(f"n{i}") for i, c in enumerate(codes)]
    hosts = rows.groupBy("host").agg(*per, F.count("*").alias("rows")).fillna(0.0)
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]+(?:\.[^.]+)?)$", 1))
    domains = hosts.groupBy("domain").agg(*(F.sum(f"n{i}").alias(f"d{i}") for i in range(len(codes))))
    whole = hosts.agg(*(F.sum(f"n{i}") for i in range(len(codes)))).first()
    counts = np.array([x or 0.0 for x in whole]) + 1.0
    corpus = (counts / counts.sum()).tolist()

    def smoothed(prefix: str, parent: list[Column]) -> list[Column]:
        total = sum((F.col(f"{prefix}{i}") for i in range(len(codes))), F.lit(0.0))
        return [(F.col(f"{prefix}{i}") + HOST_WEIGHT * p) / (total + HOST_WEIGHT) for i, p in enumerate(parent)]

    shares = domains.select("domain", F.array(*smoothed("d", [F.lit(p) for p in corpus])).alias("up"))
    prior = F.array(*smoothed("n", [F.col("up")[i] for i in range(len(codes))]))
    return hosts.join(shares, "domain").select("host", prior.alias("prior")), corpus


def identify_languages(docs: DataFrame, text_column: str = "text", declared_column: str | None = "lang",
                       host_column: str | None = "source", suffix_column: str | None = None, least: float = 0.5) -> DataFrame:
    """All rows and columns of `docs`, with `language`, `confidence` and `accepted` added (or replaced).

    `language` is the likeliest one and `confidence` its posterior. A document
    is accepted if that is a known language with a posterior of at least
    `least`. If the declared language has no profile, the declaration stands and
    the document is accepted; without any profile, every text with letters is. A null, empty or letterless text is `und` and not accepted. A
    missing declaration, suffix or host is no evidence. Ties go to the
    language that sorts first.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kept = [c for c in docs.columns if c not in ("language", "confidence", "accepted")]
    declared = _declared(F.col(declared_column)) if declared_column else F.lit(None).cast("string")
    suffix = _declared(F.regexp_extract(F.col(suffix_column), r"([^.]+)$", 1)) if suffix_column else F.lit(None).cast("string")
    host = F.coalesce(F.col(host_column), F.lit("")) if host_column else F.lit("")
    codes, profiles = language_profiles(docs, text_column, declared)
    priors, corpus = host_priors(docs, host, declared, codes)
    priors = priors.withColumnsRenamed({"host": "_host", "prior": "_prior"}).checkpoint()
    if priors.count() <= BROADCAST_HOSTS:
        priors = F.broadcast(priors)
    rows = (docs.select(F.col(text_column).alias("_text"), declared.alias("_declared"), suffix.alias("_suffix"), host.alias("_host"), *(F.col(f"`{c}`") for c in kept))
            .join(priors, "_host", "left"))
    rows = rows.select("_text", "_declared", "_suffix", "_prior", *(F.col(f"`{c}`") for c in kept))
    table = spark.sparkContext.broadcast(np.ascontiguousarray(profiles.T))
    names = np.array(codes)

    def claim(said: list, reliability: float) -> np.ndarray:
        """Log-likelihood of each claim under each language; an unknown or missing claim says nothing."""
        out = np.full((len(said), len(codes)), np.log((1 - reliability) / max(1, len(codes) - 1)))
        known = {c: i for i, c in enumerate(codes[:-1])}
        for row, code in enumerate(said):
            if code in known:
                out[row, known[code]] = np.log(reliability)
            else:
                out[row] = 0.0
        return out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = np.zeros((len(batch), len(codes)))
            lettered = np.zeros(len(batch), bool)
            for first, data, bounds in text_slices(batch.column(0)):
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own = data[a:b]
                    lettered[first + i] = ((own | 32) - 97 < 26).any() or (own > 127).any()
                    if b - a > 2:
                        text[first + i] = table.value[trigram_buckets(own)].sum(0, dtype=np.float64)
            prior = np.array([p or corpus for p in batch.column(3).to_pylist()], float).reshape(len(batch), len(codes))
            total = (text * TRIGRAM_WEIGHT + np.log(prior) + claim(batch.column(1).to_pylist(), MARKUP_RELIABILITY)
                     + claim(batch.column(2).to_pylist(), SUFFIX_RELIABILITY))
            total -= total.max(1, keepdims=True) if len(batch) else 0
            share = np.exp(total)
            share /= share.sum(1, keepdims=True)
            best = np.where(lettered, share.argmax(1), len(codes) - 1)
            confidence = np.where(lettered, share[np.arange(len(batch)), best], 1.0)
            accepted = (best < len(codes) - 1) & (confidence >= least)
            language = names[best].tolist()
            for row, code in enumerate(batch.column(1).to_pylist()):
                if lettered[row] and code not in (None, *codes):
                    language[row], confidence[row], accepted[row] = code, MARKUP_RELIABILITY, True
            if len(codes) == 1:
                accepted |= lettered
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[4:], pa.array(language, pa.string()), pa.array(confidence, pa.float64()), pa.array(accepted)], names=[*kept, "language", "confidence", "accepted"])

    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema.add("language", "string").add("confidence", "double").add("accepted", "boolean")
    return rows.mapInArrow(score, schema)


def page_languages(pages: DataFrame) -> DataFrame:
    """All rows and columns of `pages` (url, html and others), with `language`, `confidence` and `accepted`.

    The visible main text speaks together with the language that the markup
    declares, the suffix of the address and the pages of the same host.
    """
    markup = F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    held = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), "url", "html", markup.alias("markup"), host.alias("host"))
    found = identify_languages(extract_main_text(held).drop("html"), "text", "markup", "host", "host")
    return found.select("page.*", "language", "confidence", "accepted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it is in a known language at all."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(docs).select("doc_id", "language", "confidence", F.col("accepted").alias("kept"))
