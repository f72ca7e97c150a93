"""Incremental forms: files arrive in rounds, runs stop and restart, the end state equals the batch answer."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from linegrain.plans import bid_queries, headline_queries
from linegrain.streaming import ingest

import oracle


def _split_by_file(table_path, out_dir):
    """One Parquet file per delivered file name, named in load order."""
    table = pq.read_table(table_path)
    names = sorted(set(table.column("file_name").to_pylist()))
    paths = []
    for i, name in enumerate(names):
        part = table.filter(pc.equal(table.column("file_name"), name))
        path = os.path.join(out_dir, f"lines-{i:04d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _stage(files, source_dir):
    for f in files:
        os.link(f, os.path.join(source_dir, os.path.basename(f)))


def _rounds(tables_dir, table, n_rounds=3, reverse=False):
    work = tempfile.mkdtemp(prefix="stream-test-")
    split_dir, source = os.path.join(work, "split"), os.path.join(work, "source")
    os.makedirs(split_dir)
    os.makedirs(source)
    files = _split_by_file(os.path.join(tables_dir, f"{table}.parquet"), split_dir)
    if reverse:
        files = files[::-1]
    size = max(1, len(files) // n_rounds)
    batches = [files[i : i + size] for i in range(0, len(files), size)]
    return work, source, batches


def test_headline_ingest_survives_restarts(spark, sf0001):
    work, source, batches = _rounds(sf0001, "headline_lines")
    args = (f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint")
    for files in batches:
        _stage(files, source)
        ingest.ingest_headlines(spark, source, *args, max_files_per_trigger=2)
    ingest.ingest_headlines(spark, source, *args)
    got = spark.read.parquet(f"{work}/table")
    assert got.count() == got.select("line_id").distinct().count()
    want = headline_queries.parse_headlines(spark, sf0001)
    assert oracle.spark_rows(got.select("line_id", "period", "terms")) == oracle.spark_rows(want)
    rejects = spark.read.parquet(f"{work}/quarantine")
    assert oracle.spark_rows(rejects) == oracle.spark_rows(headline_queries.headline_rejects(spark, sf0001))


def test_bid_ingest_survives_restarts(spark, sf0001):
    work, source, batches = _rounds(sf0001, "bid_lines")
    args = (f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint")
    for files in batches:
        _stage(files, source)
        ingest.ingest_bids(spark, source, *args)
        ingest.ingest_bids(spark, source, *args)
    got = spark.read.parquet(f"{work}/table").drop("file_name", "received_at")
    assert oracle.spark_rows(got) == oracle.spark_rows(bid_queries.read_bids(spark, sf0001))
    rejects = spark.read.parquet(f"{work}/quarantine")
    assert oracle.spark_rows(rejects) == oracle.spark_rows(bid_queries.bid_rejects(spark, sf0001))
