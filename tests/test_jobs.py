"""End-to-end jobs: written files, ordering, atomic publication and quarantines."""

import os
import tempfile

import pytest

from linegrain.plans import bid_queries, geo_queries, headline_queries, jobs
from linegrain.sources.lines import read_line_files, read_table, write_lines


def _read_folder(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    text = "".join(open(os.path.join(folder, n), encoding="utf-8").read() for n in names)
    return names, text


def test_topic_job_writes_one_ordered_file(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="topic-job-"), "report")
    lines = read_table(spark, sf001, "headline_lines")
    rows = jobs.topic_terms_job(lines, out).orderBy("line_no").collect()
    names, text = _read_folder(out)
    assert len(names) == 1
    assert text == "".join(r.value + "\n" for r in rows)
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    blocks = headline_queries.topic_report_lines(spark, sf001).orderBy("period").collect()
    assert text == "".join(b.value + "\n" for b in blocks)
    with pytest.raises(FileExistsError):
        jobs.topic_terms_job(lines, out)
    with pytest.raises(ValueError):
        jobs.topic_terms_job(lines, out + "-neg", n=-1)
    assert not os.path.exists(out + "-neg")


def test_similarity_job_parts_concatenate_to_the_report(spark, sf001):
    run = tempfile.mkdtemp(prefix="simjoin-job-")
    a, b = read_table(spark, sf001, "geo_a_lines"), read_table(spark, sf001, "geo_b_lines")
    rows = jobs.similarity_join_job(a, b, f"{run}/join", num_parts=4)
    rows = rows.orderBy("line_no").collect()
    names, text = _read_folder(f"{run}/join/report")
    assert text == "".join(r.value + "\n" for r in rows)
    expected = geo_queries.similarity_report_lines(spark, sf001).orderBy("sort_key").collect()
    assert [r.value for r in rows] == [e.value for e in expected]
    rejects = spark.read.parquet(f"{run}/join/rejects")
    assert rejects.count() == geo_queries.geo_rejects(spark, sf001).count()
    with pytest.raises(ValueError):
        jobs.similarity_join_job(a, b, f"{run}/bad", d=0.0)


def test_a_stopped_similarity_job_can_run_again(spark, sf0001, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="simjoin-stop-"), "join")
    a, b = read_table(spark, sf0001, "geo_a_lines"), read_table(spark, sf0001, "geo_b_lines")
    with monkeypatch.context() as m:
        m.setattr(jobs, "similarity_join", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.similarity_join_job(a, b, out)
    assert not [n for n in os.listdir(os.path.dirname(out)) if not n.startswith(("_", "."))]
    assert jobs.similarity_join_job(a, b, out).count() == geo_queries.similarity_join(spark, sf0001).count()


def test_similarity_job_reads_text_files(spark):
    run = tempfile.mkdtemp(prefix="simjoin-text-")
    for side, text in (("a", "A1#(0,0)#p q\nA7#(900,0)#p\n"), ("b", "B2#(3,4)#p q\r\nB3#(3,4)#z\r\n")):
        os.mkdir(f"{run}/{side}")
        with open(f"{run}/{side}/lines.txt", "w", newline="") as f:
            f.write(text)
    a, b = read_line_files(spark, f"{run}/a"), read_line_files(spark, f"{run}/b")
    assert [r.value for r in jobs.similarity_join_job(a, b, f"{run}/join").collect()] == ["(A1,B2):5.000000,1.000000"]


def test_report_parts_rows_name_their_files(spark, sf0001):
    parts = geo_queries.similarity_report_parts(spark, sf0001).collect()
    by_file = {}
    for r in parts:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    lines = [v for f in sorted(by_file) for _, v in sorted(by_file[f])]
    expected = [e.value for e in geo_queries.similarity_report_lines(spark, sf0001).orderBy("sort_key").collect()]
    assert lines == expected


def test_bid_summary_writes_named_outputs(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="bid-job-"), "summary")
    rows = jobs.bid_summary_job(read_table(spark, sf001, "bid_lines"), out).collect()
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == [
        "bids_per_item_type",
        "distinct_item_types",
        "max_auction_by_bids",
        "max_auction_by_id",
        "rejects",
        "top_auctions",
    ]
    got = {(r.answer, r.item): r.n for r in rows}
    top = bid_queries.top_auctions(spark, sf001).collect()
    for t in top:
        assert got[("top_auctions", t.auction_id)] == t.n_bids
    n_types = bid_queries.distinct_item_types(spark, sf001).first().n_item_types
    assert got[("distinct_item_types", None)] == n_types


def test_write_lines_refuses_existing_output(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "out")
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, value string")
    write_lines(df, out, ["k"])
    assert _read_folder(out)[1] == "a\nb\n"
    with pytest.raises(FileExistsError):
        write_lines(df, out, ["k"])
    write_lines(df, out, ["k"], overwrite=True)
    assert _read_folder(out)[1] == "a\nb\n"
