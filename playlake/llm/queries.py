"""Ready-to-run corpus jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and the other tables, and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.bpe import encode_texts
from playlake.llm.decontamination import find_contamination
from playlake.llm.fingerprints import link_fingerprints
from playlake.llm.language import identify_languages
from playlake.llm.lexical_search import search_texts
from playlake.llm.near_duplicates import link_near_duplicates
from playlake.llm.neighbours import nearest
from playlake.llm.secret_scan import scan_texts
from playlake.llm.sharding import shard_documents
from playlake.llm.toxicity import score_toxicity
from playlake.llm.url_rules import judge_urls
from playlake.llm.word_pieces import count_word_pieces

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, in plain sight and inside nested encodings."""
    return scan_texts(table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    return encode_texts(table(spark, folder, "documents"), with_ids=False)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = table(spark, folder, "documents")
    found = identify_languages(documents, documents.where(fold(4) != 2))
    return found.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def count_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy word pieces of every document."""
    return count_word_pieces(table(spark, folder, "documents"))


def shard_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for every document, with equal texts together."""
    return shard_documents(table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items concerned."""
    found = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), results=20)


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of alike shingle sets connect."""
    return link_near_duplicates(table(spark, folder, "documents"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds."""
    documents = table(spark, folder, "documents")
    found = score_toxicity(
        documents, documents, table(spark, folder, "labels").where(fold(5) != 0)
    )
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return search_texts(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def link_copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return link_fingerprints(table(spark, folder, "documents"))
