"""Named queries that apply the corpus operators to whole tables.

Each is a function of the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegrain.llm.contamination import split_items, with_leaks
from linegrain.llm.html import main_text
from linegrain.llm.katz import score_texts
from linegrain.llm.lines import drop_boilerplate
from linegrain.llm.packing import pack_documents
from linegrain.llm.passages import drop_repeated_passages
from linegrain.llm.pseudonyms import pseudonymize
from linegrain.llm.search import search_documents
from linegrain.llm.simhash import near_duplicates
from linegrain.llm.topk import top_k
from linegrain.llm.toxicity import toxicity
from linegrain.llm.windows import pack_windows
from linegrain.sources.lines import read_table

#: The setting that holds the secret key of pseudonyms. The fallback is public, and so fit
#: for trial runs only.
PSEUDONYM_KEY = "spark.linegrain.pseudonymKey"


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every passage of 400 bytes that recurs is removed."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["size"])
    return found.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), held_out_share=5)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY, "trial key, not a secret")
    return pseudonymize(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model of the other documents."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across the corpus."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it repeats."""
    items = split_items(read_table(spark, tables_dir, "benchmark"))
    found = with_leaks(read_table(spark, tables_dir, "documents").select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("leaks"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every tokenized document in training sequences of 2048 tokens, with a checksum of its tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def balanced_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every tokenized document in near-equal windows of 2048 tokens, with a checksum of its tokens."""
    packed = pack_windows(read_table(spark, tables_dir, "documents"), capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)
