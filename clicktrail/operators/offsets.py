"""Offset-log jobs: where a restarted stream resumes, what its log never read or read twice, and how late it read.

An offset log has one row per micro-batch and topic partition with the offsets
``[start_offset, end_offset)`` the batch read and whether it was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_DAY, utc_date

# Width of the offset buckets used to match offset runs with records.
OFFSET_BUCKET = 1 << 20


def resume_offsets(commits: DataFrame, query_name: str) -> DataFrame:
    """Per partition: the offset a restarted ``query_name`` resumes at.

    The partition's latest row by batch_time, then batch_id, then uncommitted
    first decides: an uncommitted batch runs again from its start, a committed
    one resumes at its end.
    """
    latest = F.max_by(
        F.struct("start_offset", "end_offset", "committed"),
        F.struct("batch_time", "batch_id", (~F.col("committed")).alias("pending")),
    )
    return (
        commits.where(F.col("query_name") == query_name)
        .groupBy("topic", "partition")
        .agg(latest.alias("last"))
        .select(
            "topic",
            "partition",
            F.when(F.col("last.committed"), F.col("last.end_offset"))
            .otherwise(F.col("last.start_offset"))
            .alias("resume_offset"),
        )
    )


def resume_after_stop(commits: DataFrame, messages: DataFrame, query_name: str) -> DataFrame:
    """Records a restarted ``query_name`` still has to read; partitions it never read start at their earliest."""
    resume = resume_offsets(commits, query_name)
    recs = messages.select("topic", "partition", "offset", F.col("timestamp").alias("broker_timestamp"))
    return (
        recs.join(resume, ["topic", "partition"], "left")
        .where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
        .select("partition", "offset", "broker_timestamp")
    )


def _coverage_runs(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Maximal offset runs covered by no committed batch (gap) or by two or more (overlap)."""
    done = commits.where(F.col("committed"))
    first = messages.groupBy("topic", "partition").agg(F.min("offset").alias("range_start"))
    last = done.groupBy("query_name", "topic", "partition").agg(F.max("end_offset").alias("range_end"))
    bounds = last.join(first, ["topic", "partition"])
    deltas = (
        done.select("query_name", "topic", "partition", F.col("start_offset").alias("at"), F.lit(1).alias("d"))
        .unionByName(done.select("query_name", "topic", "partition", F.col("end_offset").alias("at"), F.lit(-1).alias("d")))
        .unionByName(bounds.select("query_name", "topic", "partition", F.col("range_start").alias("at"), F.lit(0).alias("d")))
        .groupBy("query_name", "topic", "partition", "at")
        .agg(F.sum("d").alias("d"))
    )
    key = ["query_name", "topic", "partition"]
    w = Window.partitionBy(*key).orderBy("at")
    segs = (
        deltas.withColumn("cover", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_at", F.lead("at").over(w))
        .join(bounds, key)
        .select(
            *key,
            F.greatest("at", "range_start").alias("from_offset"),
            F.least("next_at", "range_end").alias("to_offset"),
            F.when(F.col("cover") == 0, F.lit("gap")).when(F.col("cover") >= 2, F.lit("overlap")).alias("kind"),
        )
        .where(F.col("kind").isNotNull() & (F.col("from_offset") < F.col("to_offset")))
    )
    wk = Window.partitionBy(*key).orderBy("from_offset")
    fresh = (F.lag("kind").over(wk) != F.col("kind")) | (F.lag("to_offset").over(wk) != F.col("from_offset"))
    runs = segs.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("fresh").over(wk.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*key, "run", "kind").agg(
        F.min("from_offset").alias("from_offset"), F.max("to_offset").alias("to_offset")
    ).drop("run")


def commit_log_audit(commits: DataFrame, messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Gaps and overlaps of each query's committed offsets, with the records inside each run.

    Records are matched to runs by an equi-join on (partition, offset bucket):
    each run is listed once per bucket it touches, so the join never pairs a
    record with runs of other buckets.
    """
    runs = _coverage_runs(commits, messages)
    key = ["query_name", "topic", "partition", "kind", "from_offset", "to_offset"]
    spans = runs.select(
        *key,
        F.explode(
            F.sequence(F.floor(F.col("from_offset") / bucket), F.floor((F.col("to_offset") - 1) / bucket))
        ).alias("bucket"),
    )
    recs = messages.select("topic", "partition", "offset", F.floor(F.col("offset") / bucket).alias("bucket"))
    hits = (
        spans.join(recs, ["topic", "partition", "bucket"])
        .where((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("to_offset")))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return (
        runs.join(hits, key, "left")
        .select(
            "query_name",
            "partition",
            "kind",
            "from_offset",
            "to_offset",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        )
    )


def _read_times(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log's offset range cut at every batch boundary, and when each query first read each segment.

    Segments are numbered along a topic partition.  A batch covers those from its own
    start to its own end, so both are looked up by equality.
    """
    done = commits.where(F.col("committed") & (F.col("start_offset") < F.col("end_offset")))
    part = ["topic", "partition"]
    along = Window.partitionBy(*part).orderBy("from_offset")
    segments = (
        done.select(*part, F.explode(F.array("start_offset", "end_offset")).alias("from_offset"))
        .distinct()
        .select(*part, "from_offset", F.row_number().over(along).alias("segment"),
                F.coalesce(F.lead("from_offset").over(along), F.col("from_offset") + 1).alias("to_offset"))
    )
    first = segments.select(*part, F.col("from_offset").alias("start_offset"), F.col("segment").alias("first"))
    last = segments.select(*part, F.col("from_offset").alias("end_offset"), F.col("segment").alias("last"))
    read = (
        done.join(first, [*part, "start_offset"])
        .join(last, [*part, "end_offset"])
        .select("query_name", *part, "batch_time", F.explode(F.sequence(F.col("first"), F.col("last") - 1)).alias("segment"))
        .groupBy("query_name", *part, "segment")
        .agg(F.min("batch_time").alias("read_at"))
    )
    return segments, read


def report_freshness(commits: DataFrame, messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per query and UTC date of the broker time: records, those never read, mean and largest delay in seconds.

    Records are placed in their log segment once for all queries, in one ordered
    pass for each topic partition and offset bucket, and summed per segment and date.
    Only those sums meet the queries' read times.
    """
    part = ["topic", "partition"]
    segments, read = _read_times(commits)
    bucket_of = lambda c: F.floor(c / bucket)
    marks = segments.select(
        *part, "segment", "from_offset",
        F.explode(F.sequence(bucket_of(F.col("from_offset")), bucket_of(F.col("to_offset") - 1))).alias("bucket"),
    ).select(*part, "bucket", F.greatest("from_offset", F.col("bucket") * bucket).alias("offset"), "segment",
             F.lit(None).cast("timestamp").alias("sent"))
    records = messages.select(*part, bucket_of(F.col("offset")).alias("bucket"), "offset", F.lit(None).cast("int").alias("segment"),
                              F.col("timestamp").alias("sent"))
    up_to = Window.partitionBy(*part, "bucket").orderBy("offset", F.asc_nulls_last("segment")).rowsBetween(Window.unboundedPreceding, 0)
    since_midnight = F.pmod(F.unix_micros("sent"), F.lit(MICROS_PER_DAY))
    sums = (
        marks.unionByName(records)
        .withColumn("segment", F.last("segment", ignorenulls=True).over(up_to))
        .where(F.col("sent").isNotNull())
        .groupBy(*part, "segment", utc_date("sent").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(since_midnight).alias("micros"), F.min(since_midnight).alias("earliest"))
    )
    midnight = F.unix_date("date").cast("long") * MICROS_PER_DAY
    read_after = F.unix_micros("read_at") - midnight
    delays = (
        sums.join(read, [*part, "segment"])
        .groupBy("query_name", "date")
        .agg(F.sum("n").alias("seen"), F.sum((read_after.cast("double") * F.col("n") - F.col("micros")) / 1e6).alias("delay"),
             F.max((read_after - F.col("earliest")) / 1e6).alias("max_delay"))
    )
    # Every query is reported for every date: this product is the report's own rows.
    rows = sums.groupBy("date").agg(F.sum("n").alias("messages")).crossJoin(commits.select("query_name").distinct())
    return rows.join(delays, ["query_name", "date"], "left").select(
        "query_name",
        "date",
        "messages",
        (F.col("messages") - F.coalesce("seen", F.lit(0))).alias("unread"),
        (F.col("delay") / F.col("seen")).alias("avg_delay"),
        "max_delay",
    )


def resume_after_stop_sql(query_name: str = "page_totals") -> str:
    """Reference query in DuckDB SQL over views ``stream_commits`` and ``click_messages``."""
    name = query_name.replace("'", "''")
    return f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, partition
                                        ORDER BY batch_time DESC, batch_id DESC, committed ASC) AS rn
           FROM stream_commits WHERE query_name = '{name}'),
res AS (SELECT topic, partition, CASE WHEN committed THEN end_offset ELSE start_offset END AS resume
        FROM r WHERE rn = 1)
SELECT m.partition, m.offset, m.timestamp AS broker_timestamp
FROM click_messages m LEFT JOIN res ON m.topic = res.topic AND m.partition = res.partition
WHERE res.resume IS NULL OR m.offset >= res.resume
"""


RESUME_AFTER_STOP_SQL = resume_after_stop_sql()

# Reference query in DuckDB SQL (session time zone UTC) over the same views.
REPORT_FRESHNESS_SQL = """
WITH m AS (SELECT row_number() OVER () AS id, * FROM click_messages),
q AS (SELECT DISTINCT query_name FROM stream_commits),
seen AS (SELECT c.query_name, m.id, min(c.batch_time) AS read_at FROM m JOIN stream_commits c
         ON c.topic = m.topic AND c.partition = m.partition AND m.offset >= c.start_offset AND m.offset < c.end_offset
         WHERE c.committed GROUP BY 1, 2),
d AS (SELECT q.query_name, m.timestamp::DATE AS date, seen.read_at,
             (epoch_us(seen.read_at) - epoch_us(m.timestamp)) / 1e6 AS delay
      FROM q CROSS JOIN m LEFT JOIN seen ON seen.id = m.id AND seen.query_name = q.query_name)
SELECT query_name, date, count(*)::BIGINT AS messages, (count(*) - count(read_at))::BIGINT AS unread,
       avg(delay) AS avg_delay, max(delay) AS max_delay FROM d GROUP BY 1, 2
"""
