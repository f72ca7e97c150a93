"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of the documents they are given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegrain.llm import contamination, lines, packing, simhash, toxicity
from linegrain.session import new_run_dir
from linegrain.sources.lines import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 in a model of all labelled ones."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(model.column(F.col("text")) < 0.5)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across the corpus."""
    return lines.drop_boilerplate(docs, count_as=None)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.keep_first(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    items = contamination.split_items(read_table(spark, tables_dir, "benchmark"))
    return contamination.with_leaks(docs, items, "_lg_leaks").filter(F.size("_lg_leaks") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's tokens, with their place in sequences of 2048."""
    return packing.pack_documents(docs, capacity=2048)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is kept in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
