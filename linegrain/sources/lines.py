"""Raw line tables, plain text files, and atomic text output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegrain.functions.text import strip_cr

#: The four delivered line tables and the name of their load-time column.
LINE_TABLES = {
    "headline_lines": "loaded_at",
    "geo_a_lines": "loaded_at",
    "geo_b_lines": "loaded_at",
    "bid_lines": "received_at",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def clean_lines(spark: SparkSession, tables_dir: str, tables: Sequence[str] = tuple(LINE_TABLES)) -> DataFrame:
    """One row per delivered line of each table: ``source, line_id, value``.

    ``value`` is the line with one trailing carriage return removed, so LF and CRLF
    files read alike; nothing else changes.
    """
    frames = [
        read_table(spark, tables_dir, name).select(
            F.lit(name).alias("source"), "line_id", strip_cr("line").alias("value")
        )
        for name in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line; LF and CRLF endings alike."""
    return spark.read.option("lineSep", "\n").text(path).select(strip_cr("value").alias("value"))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files (a folder, a glob or one file) in the frame the parsers take.

    Returns ``line_id, file_name, line, loaded_at`` with the line as read (a CRLF file's lines
    keep their ``\r``, which the parsers remove). ``line_id`` is unique, and
    ascends with the line's position within its file; it is not dense. The load time is
    the time of the file's last change.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


# ---------------------------------------------------------------------------
# Atomic output on any Hadoop file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (no markers), sorted."""
    fs, p = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``, sorted; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def staging_folder(final: str) -> str:
    """A new folder beside ``final``; readers of the parent skip names that start with ``_``."""
    parent, slash, name = final.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.staging-{uuid.uuid4().hex}"


def commit_folder(spark: SparkSession, staging: str, final: str, overwrite: bool) -> None:
    """Publish a finished staging folder under its final name with one rename.

    Readers see either no output or all of it. Finished output is kept: without
    ``overwrite`` an existing folder is an error; with it the old folder is moved
    aside to ``<final>.replaced-<id>`` rather than deleted.
    """
    fs, dst = _fs(spark, final)
    _, src = _fs(spark, staging)
    if fs.exists(dst):
        if not overwrite:
            raise FileExistsError(f"output already exists: {final}")
        aside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{final}.replaced-{uuid.uuid4().hex}")
        if not fs.rename(dst, aside):
            raise OSError(f"could not move aside {final}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")


def write_lines(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    value_col: str = "value",
    single_file: bool = True,
    num_parts: int | None = None,
    overwrite: bool = False,
    presorted: bool = False,
) -> list[str]:
    """Write ``value_col`` as text lines in ``order_by`` order; returns the part names.

    ``single_file=True`` funnels the ordered rows through one writer (for reports
    whose size is bounded). Otherwise rows are range-partitioned on the order
    columns into ``num_parts`` files whose names sort into report order. Output is
    staged beside ``path`` and published with one rename, so a stopped run leaves
    no partial output behind. ``presorted=True`` takes ``df`` as already range
    partitioned and sorted (for instance from ``ranked_parts``) and writes its
    partitions as they are.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"output already exists: {path}")
    order = [F.col(c) for c in order_by]
    if presorted:
        ordered = df.coalesce(1) if single_file else df
    elif single_file:
        ordered = df.orderBy(*order).coalesce(1)
    else:
        n = num_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = df.repartitionByRange(file_count(n), *order).sortWithinPartitions(*order)
    staging = staging_folder(path)
    ordered.select(F.col(value_col)).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(staging)
    commit_folder(spark, staging, path, overwrite)
    return list_files(spark, path)


def file_count(n: int) -> int:
    """``n``, if part-file names of five digits still sort by number."""
    if not 1 <= n <= 99_999:
        raise ValueError(f"a report has 1 to 99999 parts, not {n}")
    return n


_PART_INDEX = re.compile(r"^part-(\d+)")


def part_index(file_name: str) -> int:
    """Partition number encoded in a Spark part-file name."""
    m = _PART_INDEX.match(file_name)
    if not m:
        raise ValueError(f"not a part file: {file_name}")
    return int(m.group(1))


#: The same rows in DuckDB SQL, over views named like the tables.
CLEAN_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, line_id, "
    f"CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value FROM {t}"
    for t in LINE_TABLES
)
