"""Live basket jobs: alerts for baskets that were opened and not bought, and basket views matched with purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.json import payload_text
from clicktrail.functions.time import whole_spans
from clicktrail.streaming.ingest import current_rows
from clicktrail.streaming.windows import TS, decode_stream

VISIT = ["user_id", "session_id"]
MICROS_PER_MINUTE = 60_000_000
BASKET_PAGE = "/basket"


def _bought() -> Column:
    return F.col("conversion_value") > 0


# Decoding takes most of the time, and few records open the basket or buy.  The text tells which ones may:
# it holds the page or the amount as they are, unless an escape sequence hides some of it.
ESCAPED_ASCII = r"\\(?!u(?!00[0-7]))"


def _may_open(basket_page: str) -> Column:
    text = payload_text("value")
    return text.contains(basket_page) | text.rlike(ESCAPED_ASCII if basket_page.isascii() else r"\\")


def _may_buy() -> Column:
    return payload_text("value").rlike(r'"conversion_value"\s*:\s*[0.]*[1-9]|' + ESCAPED_ASCII)


def basket_states(records: DataFrame, basket_page: str = BASKET_PAGE) -> DataFrame:
    """Per visit: its last look at the basket and the times of its purchases; one row without a visit holds the latest broker time.

    Run it in update mode: each micro-batch then returns the visits that it changed, and no others.  Only records of
    identified visitors who opened the basket or bought something belong to a visit.
    """
    opened = F.col("page_url") == basket_page
    payload = F.when(_may_open(basket_page) | _may_buy(), F.col("value"))
    events = decode_stream(records.select(F.col("timestamp").alias("broker_time"), payload.alias("value")), keep=["broker_time"])
    in_visit = F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col(TS).isNotNull() & (opened | _bought())
    return events.groupBy(*[F.when(in_visit, F.col(c)).alias(c) for c in VISIT]).agg(
        F.max("broker_time").alias("latest"),
        F.max(F.when(in_visit & opened, F.col(TS))).alias("basket_time"),
        F.collect_set(F.when(in_visit & _bought(), F.col(TS))).alias("purchases"),
    )


def current_alerts(spark: SparkSession, states: str, minutes: int = 30) -> DataFrame:
    """Visits whose last look at the basket was followed by no purchase within ``minutes``, once that time is over.

    ``states`` is the table kept by ``ingest.upsert_handler`` from ``basket_states``.  A
    purchase that arrives late changes its visit's row and so withdraws the alert.
    """
    span = F.expr(f"INTERVAL {minutes} MINUTES")
    visits = current_rows(spark, states, VISIT)
    now = visits.agg(F.max("latest").alias("now"))
    in_time = F.exists("purchases", lambda at: at.between(F.col("basket_time"), F.col("basket_time") + span))
    return visits.where(F.col("basket_time").isNotNull() & ~in_time).join(
        F.broadcast(now), F.col("basket_time") + span <= F.col("now")).select(*VISIT, "basket_time")


def basket_purchase_matches(records: DataFrame, basket_page: str = BASKET_PAGE, minutes: int = 30, late_hours: int = 4) -> DataFrame:
    """Every basket view with every purchase of the same user in the ``minutes`` after it, whichever record arrives first.

    A stream-stream join.  Records whose event time is more than ``late_hours`` before their broker time take no part,
    so a watermark of that delay loses nothing, and records that can no longer match leave the state.  Users are
    spread over the state by time slot; a purchase looks into its own slot and the one before.

    The watermark follows the earlier of event time and broker time, so one fast clock does not
    close the windows of all others.  Records dated after their arrival match if they arrive within ``late_hours``.
    """
    span = minutes * MICROS_PER_MINUTE

    def on_time(candidates: DataFrame) -> DataFrame:
        return decode_stream(candidates.withColumnRenamed("timestamp", "broker_time"), keep=["partition", "offset", "broker_time"]).where(
            F.col("user_id").isNotNull() & (F.col(TS) >= F.col("broker_time") - F.expr(f"INTERVAL {late_hours} HOURS")))

    slot = whole_spans(F.unix_micros(TS), span)
    # One second more, because a record exactly at the watermark counts as late.
    delay = f"{late_hours * 3600 + 1} seconds"
    seen = F.least(TS, "broker_time")
    baskets = on_time(records.where(_may_open(basket_page))).where(F.col("page_url") == basket_page).select(
        F.col("partition").alias("basket_partition"), F.col("offset").alias("basket_offset"), "user_id",
        F.col(TS).alias("basket_time"), slot.alias("slot"), seen.alias("basket_seen")).withWatermark("basket_seen", delay)
    purchases = on_time(records.where(_may_buy())).where(_bought()).select(
        F.col("partition").alias("purchase_partition"), F.col("offset").alias("purchase_offset"), F.col("user_id").alias("buyer"),
        F.col(TS).alias("purchase_time"), "conversion_value", F.explode(F.array(slot, slot - 1)).alias("purchase_slot"),
        seen.alias("purchase_seen")).withWatermark("purchase_seen", delay)
    matches = F.expr(
        f"user_id = buyer AND slot = purchase_slot AND purchase_time BETWEEN basket_time AND basket_time + INTERVAL {minutes} MINUTES "
        f"AND purchase_seen >= basket_seen - INTERVAL {late_hours} HOURS "
        f"AND purchase_seen <= basket_seen + INTERVAL {late_hours * 60 + minutes} MINUTES")
    return baskets.join(purchases, matches).select(
        "basket_partition", "basket_offset", "purchase_partition", "purchase_offset", "user_id", "basket_time", "purchase_time", "conversion_value")
