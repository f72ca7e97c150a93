"""Line parsers on hand-made odd lines."""

from linegrain.sources import classify_bids, classify_geo, current_records, parse_headlines
from linegrain.sources import headline_rejects, parse_geo_records, read_bids

LINES = "line_id long, file_name string, line string, loaded_at timestamp"


def test_headlines(spark):
    rows = [
        (1, "f", "20200101,Rain  rain\twind, hail\r", None),
        (2, "f", "20200101,", None),
        (3, "f", "no comma", None),
        (4, "f", "", None),
        (5, "f", "2O21,Bad Date", None),
        (6, "f", ",no date", None),
        (7, "f", "\r", None),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_id: (r.period, r.terms) for r in parse_headlines(df).collect()}
    assert got == {1: ("2020", ["hail", "rain", "wind,"]), 2: ("2020", []), 5: ("2O21", ["bad", "date"]), 6: ("", ["date", "no"])}
    rej = {r.line_id: r.value for r in headline_rejects(df).collect()}
    assert rej == {3: "no comma", 4: "", 7: ""}


def test_geo_lines(spark):
    rows = [
        (1, "a", "A0012#(1.5,-2)#p q p", None),
        (2, "a", "X7#( 3 , 4 )#Kavo kavo\r", None),
        (3, "a", "A1#(1,2)", None),
        (4, "a", "A1#(nan,2)#p", None),
        (5, "a", "A1#(1;2)#p", None),
        (6, "a", "A1#(1,2)#p#q", None),
        (7, "a", "Aabc#(1,2)#p", None),
        (8, "a", "", None),
        (9, "a", "  A9#(1,2)#  ", None),
        (10, "a", "A10#(inf,2)#p", None),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_id: (r.id, r.x, r.y, r.terms) for r in classify_geo(df, "A").filter("valid").collect()}
    assert got == {1: (12, 1.5, -2.0, ["p", "q"]), 2: (7, 3.0, 4.0, ["Kavo", "kavo"]), 9: (9, 1.0, 2.0, [])}
    parsed = parse_geo_records(df, df.limit(0))
    assert {r.side for r in parsed.collect()} == {"A"}


def test_parentheses_around_coordinates(spark):
    """Those of either kind go from both ends; one within the numbers makes the line malformed. The SQL agrees."""
    import duckdb

    from linegrain.plans.geo_queries import PARSE_GEO_RECORDS_SQL

    fields = ["((1,2)(", ")(1,2", "1,2", "(1),2", "()", "(1,2) ", "( (1,2)", "))1 , 2(("]
    rows = [(i, "a", f"A1#{f}#a b", None) for i, f in enumerate(fields)]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_id: (r.x, r.y) for r in parse_geo_records(df, df.limit(0)).collect()}
    assert got == {i: (1.0, 2.0) for i in (0, 1, 2, 7)}
    con = duckdb.connect()
    con.register("geo_a_lines", df.toArrow())
    con.register("geo_b_lines", df.limit(0).toArrow())
    assert {r[1] for r in con.execute(PARSE_GEO_RECORDS_SQL).fetchall()} == set(got)


def test_current_records_latest_version_wins(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        ("A", 10, 1, 0.0, 0.0, ["old"], t1),
        ("A", 11, 1, 5.0, 5.0, ["new"], t2),
        ("A", 12, 1, 9.0, 9.0, ["older"], t1),
        ("B", 13, 1, 1.0, 1.0, ["b"], t1),
        ("B", 14, 1, 1.0, 1.0, ["b"], t1),
    ]
    df = spark.createDataFrame(rows, "side string, line_id long, id long, x double, y double, terms array<string>, loaded_at timestamp")
    got = {(r.side, r.id): (r.line_id, r.terms) for r in current_records(df).collect()}
    assert got == {("A", 1): (11, ["new"]), ("B", 1): (14, ["b"])}


def test_bids(spark):
    rows = [
        (1, "f", "7100004217,1.5,0.1,bob,5,1,2,watch,7\r", None),
        (2, "f", "auctionid,bid,bidtime,bidder,bidderrate,openbid,price,itemtype,dtl", None),
        (3, "f", "", None),
        (4, "f", "12,1.5,0.1", None),
        (5, "f", '12,1.5,0.1,"bob, jr",5,1,2,watch,7', None),
        (6, "f", "007,x,0.1,,,1,2,watch ,3", None),
    ]
    df = spark.createDataFrame(rows, LINES).withColumnRenamed("loaded_at", "received_at")
    got = {r.line_id: tuple(r)[1:] for r in read_bids(df).collect()}
    assert got == {
        1: ("7100004217", 1.5, 0.1, "bob", 5, 1.0, 2.0, "watch", 7),
        6: ("007", None, 0.1, None, None, 1.0, 2.0, "watch ", 3),
    }
    rej = {r.line_id: r.n_fields for r in classify_bids(df).filter("not valid").collect()}
    assert rej == {2: 9, 3: 1, 4: 3, 5: 10}


def test_text_files_round_trip(spark):
    import os
    import tempfile

    from linegrain.sources.lines import read_line_files, read_text_lines, write_lines

    folder = tempfile.mkdtemp(prefix="text-files-")
    # Made-up headline files: one with CRLF endings, one with LF.
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"20030101,Court rules\r\n20030102,court rules again\r\n")
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"20040101,council  meets\nno comma here\n")
    lines = read_line_files(spark, folder)
    assert lines.count() == 4 and lines.select("line_id").distinct().count() == 4
    parsed = {(r.period, tuple(r.terms)) for r in parse_headlines(lines).collect()}
    assert parsed == {("2003", ("court", "rules")), ("2003", ("again", "court", "rules")), ("2004", ("council", "meets"))}
    assert {r.value for r in read_text_lines(spark, folder).collect()} == {
        "20030101,Court rules", "20030102,court rules again", "20040101,council  meets", "no comma here"
    }
    out = os.path.join(folder, "out")
    df = spark.createDataFrame([(i, f"line {i}") for i in range(50)], "k int, value string")
    write_lines(df, out, ["k"], single_file=False, num_parts=4)
    names = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    text = "".join(open(os.path.join(out, n)).read() for n in names)
    assert text == "".join(f"line {i}\n" for i in range(50))


def test_geo_reject_reasons(spark):
    from linegrain.sources.geo import geo_reject_reasons

    rows = [
        (1, "a", "", None),
        (2, "a", "A1#(1,2)", None),
        (3, "a", "Aabc#(1,2)#p", None),
        (4, "a", "A1#(nan,2)#p", None),
        (5, "a", "A1#(1;2)#p", None),
        (6, "a", "A1#(1,2)#p", None),
        (7, "a", "  \r", None),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_id: r.reason for r in geo_reject_reasons(df, df.limit(0)).collect()}
    assert got == {1: "empty", 2: "field_count", 3: "id", 4: "coordinates", 5: "coordinates", 7: "empty"}
