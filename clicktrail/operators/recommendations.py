"""Also-viewed recommendations from items seen in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEM_PREFIX = "/shop/item/"


def items_viewed_together(events: DataFrame, item_prefix: str = ITEM_PREFIX, top: int = 10) -> DataFrame:
    """For each item, the ``top`` other items seen with it in most sessions; ties by item, in binary order.

    An item is the page address up to ``?`` or ``#``.  Sessions that saw the same items
    are counted as one set before pairs are formed, and each pair is formed
    once, so the work follows the number of different sets, not of sessions.
    """
    page = F.col("page_url")
    seen = events.where(F.col("session_id").isNotNull() & page.startswith(item_prefix)).select(
        "session_id", F.regexp_extract(page, r"^[^?#]*", 0).alias("item"))
    sets = (
        seen.groupBy("session_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items").agg(F.count(F.lit(1)).alias("sessions"))
    )
    pairs = (
        sets.select("sessions", "items", F.posexplode("items").alias("at", "one"))
        .select("sessions", "one", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("two"))
        .groupBy("one", "two").agg(F.sum("sessions").alias("sessions"))
    )
    ways = F.array(F.struct(F.col("one").alias("item"), F.col("two").alias("other_item")),
                   F.struct(F.col("two").alias("item"), F.col("one").alias("other_item")))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("sessions"), "other_item"))
    return (
        pairs.select("sessions", F.explode(ways).alias("way"))
        .select("way.item", "way.other_item", "sessions")
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("item", "rank", "other_item", "sessions")
    )


# Reference query in DuckDB SQL over a view named ``click_events``.
ITEMS_VIEWED_TOGETHER_SQL = f"""
WITH v AS (SELECT DISTINCT session_id, regexp_extract(page_url, '^[^?#]*') AS item FROM click_events
           WHERE session_id IS NOT NULL AND starts_with(page_url, '{ITEM_PREFIX}')),
p AS (SELECT a.item, b.item AS other_item, count(*)::BIGINT AS sessions
      FROM v a JOIN v b ON a.session_id = b.session_id AND a.item <> b.item GROUP BY 1, 2),
r AS (SELECT item, row_number() OVER (PARTITION BY item ORDER BY sessions DESC, other_item)::INT AS rank,
             other_item, sessions FROM p)
SELECT * FROM r WHERE rank <= 10
"""
