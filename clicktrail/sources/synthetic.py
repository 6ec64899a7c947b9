"""Distributed, repeatable generation of click events.

Every field is a pure function of the row id and a seed, computed with
``xxhash64`` inside the JVM, so the output does not depend on partitioning and
the same seed always gives the same events.  Two profiles exist: the live
profile of the producer (13 fields) and the history profile of the sample
export (8 fields).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schema import COMPACT_FIELDS, EVENT_FIELDS
from clicktrail.sources.messages import encode_events

# The shop's own pages, so that generated sessions can pass through the funnel.
LIVE_PAGES = ["/", "/shop", "/shop/lamps", "/shop/chairs", "/basket", "/checkout", "/order-complete"]
LIVE_REFERRERS = ["", "https://search.example/", "https://news.example/garden", "https://mail.example/offers"]
LIVE_AGENTS = ["ShopApp/5.2 (Android 15)", "ShopApp/5.2 (iOS 18.1)", "Mozilla/5.0 (Windows NT 11.0) Browser/130.0"]
DEVICES = ["mobile", "desktop", "tablet"]
HISTORY_PAGES = LIVE_PAGES
HISTORY_REFERRERS = LIVE_REFERRERS

# Invented place names for generated visitors.
COUNTRIES = ["US", "DE", "GB", "FR", "BR", "IN", "JP", "NL", "CA", "AU"]
CITIES = ["Northfield", "Riverton", "Lakeside", "Hillcrest", "Fairview", "Brookhaven", "Oakridge", "Westport"]

_SCALE = float(1 << 53)


class _Draws:
    """Uniform draws in [0, 1) keyed by (seed, field, row id)."""

    def __init__(self, seed: int, id_col: str = "id"):
        self.seed = seed
        self.id = F.col(id_col)

    def hash(self, field: str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(field), self.id)

    def uniform(self, field: str) -> Column:
        return F.pmod(self.hash(field), F.lit(1 << 53)).cast("double") / F.lit(_SCALE)

    def choice(self, field: str, values: list[str]) -> Column:
        idx = F.floor(self.uniform(field) * len(values)).cast("int") + F.lit(1)
        return F.element_at(F.array(*[F.lit(v) for v in values]), idx)

    def integer(self, field: str, low: int, high: int) -> Column:
        return (F.lit(low) + F.floor(self.uniform(field) * (high - low + 1))).cast("int")

    def uuid(self, field: str, pool: int | None = None) -> Column:
        base = F.pmod(self.hash(field), F.lit(pool)) if pool else self.id
        h = F.md5(F.concat_ws(":", F.lit(str(self.seed)), F.lit(field), base.cast("string")))
        parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)]
        return F.concat_ws("-", *parts)


def iso_text(ts: Column) -> Column:
    """Zone-less ISO-8601 text with microseconds, the fraction left out when it is zero."""
    return F.regexp_replace(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")


def live_events(ids: DataFrame, times: Column, seed: int = 7, users: int | None = None,
                sessions: int | None = None) -> DataFrame:
    """Live-profile events, one per row of ``ids`` (column ``id``), at event times ``times``.

    ``users`` and ``sessions`` bound the pools of visitors and sessions; left
    out, every event gets a new user and session as the live producer does.
    10% of events convert with a value in [0, 500).
    """
    d = _Draws(seed)
    converts = d.uniform("converts") < F.lit(0.1)
    ip = F.concat_ws(".", *[(F.lit(1) + F.floor(d.uniform(f"ip{i}") * 254)).cast("int").cast("string") for i in range(4)])
    return ids.select(
        iso_text(times).alias("timestamp"),
        d.uuid("user", users).alias("user_id"),
        F.substring(d.uuid("session", sessions), 1, 8).alias("session_id"),
        d.choice("page", LIVE_PAGES).alias("page_url"),
        d.choice("referrer", LIVE_REFERRERS).alias("referrer"),
        d.choice("agent", LIVE_AGENTS).alias("user_agent"),
        ip.alias("ip_address"),
        d.choice("country", COUNTRIES).alias("country"),
        d.choice("city", CITIES).alias("city"),
        d.choice("device", DEVICES).alias("device_type"),
        d.integer("duration", 5, 300).alias("duration_seconds"),
        (d.uniform("bounce") < F.lit(0.5)).alias("is_bounce"),
        F.when(converts, F.round(d.uniform("value") * 500, 2)).otherwise(F.lit(0.0)).alias("conversion_value"),
    ).select(*EVENT_FIELDS)


def history_events(spark: SparkSession, n: int, anchor: dt.datetime, seed: int = 11, users: int = 100,
                   sessions: int = 200, hours_back: int = 168) -> DataFrame:
    """History-profile sample: ``n`` events of 8 fields within ``hours_back`` whole hours before ``anchor``."""
    d = _Draws(seed)
    back = d.integer("hours", 0, hours_back)
    when = F.lit(anchor).cast("timestamp") - F.make_interval(hours=back)
    converts = d.uniform("converts") < F.lit(0.15)
    return spark.range(n).select(
        iso_text(when).alias("timestamp"),
        F.concat(F.lit("user_"), d.integer("user", 1, users).cast("string")).alias("user_id"),
        F.concat(F.lit("session_"), d.integer("session", 1, sessions).cast("string")).alias("session_id"),
        d.choice("page", HISTORY_PAGES).alias("page_url"),
        d.choice("referrer", HISTORY_REFERRERS).alias("referrer"),
        d.choice("device", DEVICES).alias("device_type"),
        d.integer("duration", 10, 300).alias("duration_seconds"),
        F.when(converts, F.round(d.uniform("value") * 100, 2)).otherwise(F.lit(0.0)).alias("conversion_value"),
    ).select(*COMPACT_FIELDS)


def live_messages(ids: DataFrame, times: Column, seed: int = 7, **pools) -> DataFrame:
    """Live-profile events encoded as unkeyed JSON broker messages."""
    return encode_events(live_events(ids, times, seed, **pools))


def rate_event_stream(spark: SparkSession, events_per_second: int = 10, seed: int = 7, **pools) -> DataFrame:
    """A stream of live-profile messages at a fixed rate, stamped with the time of emission."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", events_per_second).load()
    ids = ticks.select(F.col("value").alias("id"), F.col("timestamp").alias("emitted"))
    return live_messages(ids, F.col("emitted"), seed, **pools)
