"""From raw documents to token ids, in stages that each keep their result.

Every stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes each stage's
result to the shared folder named by ``spark.checkpoint.dir`` and gives it to the next one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playlake.llm.batches import map_rows, with_texts
from playlake.llm.bpe import encode_texts
from playlake.llm.decontamination import remove_contamination
from playlake.llm.language import keep_identified
from playlake.llm.near_duplicates import keep_one_of_each
from playlake.llm.secret_scan import redact
from playlake.sources.workspace import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages learned from the documents."""
    return keep_identified(docs, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, also those inside nested encodings."""

    def clean(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        return with_texts(part, [text and redact(text) for text in texts])

    return map_rows(docs, clean)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, with digests to check them by."""
    return encode_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    workspace = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
