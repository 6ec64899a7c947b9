"""What referrers earn: purchases credited to the one that last brought the visitor, and what each is worth along whole paths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_HOUR, event_time, event_time_sql, whole_spans

DIRECT = "direct"
#: The chain of referrers is solved as one dense matrix, which takes 200 MB at this size.
MOST_REFERRERS = 5000


def revenue_attribution(events: DataFrame) -> DataFrame:
    """Conversions and revenue per referrer that last brought the visitor, up to the conversion's own row.

    Empty, null and ``direct`` referrers bring nobody.  A conversion without a user
    or event time can only be credited to its own referrer, and one that nothing
    brought goes to ``direct``.

    A user's timeline is cut into hours.  The latest referrer is looked up within the
    hour, then among one row for each earlier hour, so a user holding a large
    share of the rows is never ordered as one group.
    """
    referrer, value = F.col("referrer"), F.col("conversion_value")
    rows = events.select(
        "user_id",
        event_time("timestamp").alias("t"),
        F.when(~referrer.isin("", DIRECT), referrer).alias("touch"),
        F.when(value > 0, value).alias("value"),
    ).where("touch is not null or value is not null")
    placed = F.col("user_id").isNotNull() & F.col("t").isNotNull()

    # Rows move by (user, hour) once, which serves the grouping and the window after it.  A user's
    # moments are nearly all different, so grouping them before the shuffle would save little.
    hour = whole_spans(F.unix_micros("t"), MICROS_PER_HOUR)
    moments = rows.where(placed).withColumn("hour", hour).repartition("user_id", "hour").groupBy("user_id", "hour", "t").agg(
        F.min("touch").alias("touch"), F.count("value").alias("conversions"), F.sum("value").alias("revenue"))
    latest = F.last("touch", ignorenulls=True)
    within = moments.withColumn("within", latest.over(Window.partitionBy("user_id", "hour").orderBy("t")))
    hours = moments.groupBy("user_id", "hour").agg(
        F.max_by("touch", F.when(F.col("touch").isNotNull(), F.col("t"))).alias("touch"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("user_id", "hour", latest.over(earlier).alias("before"))

    followed = within.where("conversions > 0").join(before, ["user_id", "hour"], "left").select(
        F.coalesce("within", "before").alias("referrer"), "conversions", "revenue")
    alone = rows.where(~placed & F.col("value").isNotNull()).select(
        F.col("touch").alias("referrer"), F.lit(1).cast("long").alias("conversions"), F.col("value").alias("revenue"))
    return followed.unionByName(alone).groupBy(F.coalesce("referrer", F.lit(DIRECT)).alias("referrer")).agg(
        F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))


def referrer_moves(events: DataFrame) -> DataFrame:
    """Moves from referrer to referrer on visitors' ways to their first purchase, or until they were last seen.

    Columns ``source`` (null: the start), ``target`` (null: the end), ``bought`` (null but at the end) and ``moves``.
    Repeated rows count once.  As in ``revenue_attribution``, a user's timeline is cut into hours, so
    that none is ordered as one group.
    """
    referrer = F.col("referrer")
    rows = events.select(
        "user_id",
        event_time("timestamp").alias("t"),
        F.when(~referrer.isin("", DIRECT), referrer).alias("touch"),
        (F.coalesce("conversion_value", F.lit(0.0)) > 0).alias("buys"),
    ).where("user_id is not null and t is not null and (touch is not null or buys)")
    first_buy = rows.where("buys").groupBy("user_id").agg(F.min("t").alias("buy_time"))
    touches = (
        rows.where("touch is not null").select("user_id", "t", "touch").distinct().join(first_buy, "user_id", "left")
        .where("buy_time is null or t <= buy_time")
        .select("user_id", whole_spans(F.unix_micros("t"), MICROS_PER_HOUR).alias("hour"), "t", "touch", F.col("buy_time").isNotNull().alias("bought"))
    )
    in_hour = Window.partitionBy("user_id", "hour").orderBy("t", "touch")
    within = touches.withColumn("source", F.lag("touch").over(in_hour))
    hours = touches.groupBy("user_id", "hour", "bought").agg(F.max_by("touch", F.struct("t", "touch")).alias("touch"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.select("user_id", "hour", "bought", "touch", F.lag("touch").over(by_hour).alias("before"), F.lead("hour").over(by_hour).alias("next"))
    steps = within.join(hours.select("user_id", "hour", "before"), ["user_id", "hour"]).select(
        F.coalesce("source", "before").alias("source"), F.col("touch").alias("target"), F.lit(None).cast("boolean").alias("bought"))
    ends = hours.where("next is null").select(F.col("touch").alias("source"), F.lit(None).cast("string").alias("target"), "bought")
    return steps.unionByName(ends).groupBy("source", "target", "bought").agg(F.count(F.lit(1)).alias("moves"))


def referrer_removal_value(events: DataFrame) -> DataFrame:
    """Share of buying visitors that would be lost without each referrer, and that share's part of all such shares.

    The moves form an absorbing Markov chain.  Without a referrer, those who would reach it leave.  The
    loss is therefore the chance of ever reaching it times the chance of buying from there, and one inverse of the
    chain's matrix gives both for all referrers.  Only counts per pair of referrers come to Spark's driver.
    """
    moves = referrer_moves(events).persist()
    try:
        names = [r.target for r in moves.where("target is not null").select("target").distinct().orderBy("target").limit(MOST_REFERRERS + 1).collect()]
        if len(names) > MOST_REFERRERS:
            raise ValueError(f"more than {MOST_REFERRERS} referrers: group them first, for example by site")
        counted = moves.collect()
    finally:
        moves.unpersist()
    size, place = len(names), {name: i for i, name in enumerate(names)}
    # Row ``size`` is the start; column ``size`` is a purchase and the last one leaving without any.
    counts = np.zeros((size + 1, size + 2))
    for m in counted:
        counts[place.get(m.source, size), size + (not m.bought) if m.target is None else place[m.target]] = m.moves
    chance = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(size) - chance[:size, :size])
    buys, expected = visits @ chance[:size, size], chance[size, :size] @ visits
    overall = float(chance[size, :size] @ buys)
    lost = expected / np.diag(visits) * buys / overall if overall else None
    rows = [(name, float(lost[i]), float(lost[i] / lost.sum())) if overall else (name, None, None) for i, name in enumerate(names)]
    return events.sparkSession.createDataFrame(rows, "referrer string, removal_effect double, credit double")


# Reference query in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
REVENUE_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT user_id, conversion_value AS v, {event_time_sql()} AS t,
                  CASE WHEN referrer NOT IN ('', 'direct') THEN referrer END AS touch FROM click_events),
touches AS (SELECT user_id, t, min(touch) AS touch FROM e
            WHERE touch IS NOT NULL AND user_id IS NOT NULL AND t IS NOT NULL GROUP BY user_id, t),
followed AS (SELECT p.touch, e.v FROM (SELECT * FROM e WHERE v > 0 AND user_id IS NOT NULL AND t IS NOT NULL) e
             ASOF LEFT JOIN touches p ON e.user_id = p.user_id AND e.t >= p.t),
alone AS (SELECT touch, v FROM e WHERE v > 0 AND (user_id IS NULL OR t IS NULL))
SELECT coalesce(touch, 'direct') AS referrer, count(*)::BIGINT AS conversions, sum(v) AS revenue
FROM (SELECT * FROM followed UNION ALL SELECT * FROM alone) GROUP BY 1
"""
