"""From raw documents to a tokenised training mix, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
Between stages the documents are written as Parquet in the folder of
`spark.checkpoint.dir` and read again, so a lost executor never costs more than
the stage that it worked on. All stages but the last return the columns they were
given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.byte_bpe import encode_texts
from tickstats.llm.language_id import identify_languages
from tickstats.llm.mixing import mixed_documents
from tickstats.llm.near_duplicates import near_duplicates
from tickstats.llm.personal_data import find_personal_data, masked
from tickstats.session import new_run_dir
from tickstats.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are in no known language, such as empty ones."""
    return identify_languages(docs).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one of lowest doc_id, of each group of near copies."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind; n_chars follows the new text, and other texts stay as they are."""
    text = masked(F.col("text"), F.col("spans"))
    return (find_personal_data(docs).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and cuts documents so that the sources' shares of words follow their weights."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_targets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
