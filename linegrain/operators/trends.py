"""How terms fare over the periods, and which terms go together.

Input is parsed headlines: ``period, terms`` with duplicate-free term sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegrain.operators.terms import explode_terms, keep_terms, period_term_counts, remove_terms


def term_trends(docs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``term, period, n_headlines, period_headlines, share`` of the named terms in every period.

    ``terms`` may be in any case and repeat. Periods without a term have a row with 0. One
    pass counts, in each period, all headlines (under a null term) and those of each term.
    """
    wanted = F.array_distinct(F.array(*[F.lower(F.lit(t)) for t in terms]).cast("array<string>"))
    total = F.array(F.lit(None).cast("string"))
    hits = docs.select("period", F.explode(F.concat(total, F.array_intersect("terms", wanted))).alias("term"))
    counts = hits.groupBy("period", "term").agg(F.count(F.lit(1)).alias("n"))
    # A period's list has at most one entry for each named term.
    found = F.collect_list(F.when(F.col("term").isNotNull(), F.struct("term", "n")))
    periods = counts.groupBy("period").agg(
        F.max(F.when(F.col("term").isNull(), F.col("n"))).alias("period_headlines"), F.map_from_entries(found).alias("found")
    )
    rows = periods.select("*", F.explode(wanted).alias("term"))
    n = F.coalesce(F.try_element_at("found", F.col("term")), F.lit(0))
    return rows.select("term", "period", n.alias("n_headlines"), "period_headlines", (n / F.col("period_headlines")).alias("share"))


def rising_terms(docs: DataFrame, k: int = 5) -> DataFrame:
    """``period, position, term, share, share_before, rise``: the ``k`` terms that gained most in a year.

    A term's share is the part of the year's headlines that contain it; the rise is measured
    from the year before, to nine decimals. Periods other than four-digit years are left
    out, and so are years without headlines in the year before.
    """
    years = docs.filter(F.col("period").rlike(r"^[0-9]{4}\z"))
    counts = period_term_counts(explode_terms(years, ("period",)), "n")
    totals = years.groupBy("period").agg(F.count(F.lit(1)).alias("total"))
    year = F.col("period").cast("int").alias("year")
    before = totals.select((year + 1).alias("year"), F.col("total").alias("total_before"))
    # At most 10,000 rows: a year has four digits.
    both = F.broadcast(totals.select("period", year, "total").join(before, "year"))
    own = counts.join(both, "period")
    earlier = counts.select((year + 1).alias("year"), "term", F.col("n").alias("n_before"))
    share, share_before = F.col("n") / F.col("total"), F.coalesce(F.col("n_before") / F.col("total_before"), F.lit(0.0))
    shares = own.join(earlier, ["year", "term"], "left").select(
        "period", "term", share.alias("share"), share_before.alias("share_before"), F.round(share - share_before, 9).alias("rise")
    )
    order = Window.partitionBy("period").orderBy(F.desc("rise"), "term")
    top = shares.filter("rise > 0").withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    return top.select("period", "position", "term", "share", "share_before", "rise")


def companions(docs: DataFrame, topics: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """``term, position, companion, n_headlines``: the ``k`` terms that most often share a headline with a topic.

    ``topics`` and ``stopwords`` are small tables with a ``term``; stopwords are no companions.
    """
    about = keep_terms(explode_terms(docs, ("terms",)), topics).withColumnRenamed("term", "topic")
    others = about.select("topic", F.explode("terms").alias("term")).filter("term <> topic")
    counts = remove_terms(others.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n_headlines")), stopwords)
    order = Window.partitionBy("topic").orderBy(F.desc("n_headlines"), "term")
    top = counts.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    return top.select(F.col("topic").alias("term"), "position", F.col("term").alias("companion"), "n_headlines")
