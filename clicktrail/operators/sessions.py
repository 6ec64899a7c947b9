"""Session analyses over landed events.

A session is the set of rows sharing a supplied ``session_id``.  Rows of a
session are ordered by *session order*: event time ascending with nulls first,
then ``page_url`` ascending with nulls first.  Entry and exit pages use
``min_by`` / ``max_by`` on that order key, which aggregate partially on the map
side, so a session holding a large share of the rows never has to be gathered
in one place to find its first or last page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time, event_time_sql, whole_spans

PAGE = "page_url"
SESSION = "session_id"


def order_key(ts: str = "event_timestamp", page: str = PAGE) -> Column:
    """Session order as one comparable value; struct fields sort nulls first."""
    return F.struct(F.col(ts).alias("t"), F.col(page).alias("p"))


def _timed(events: DataFrame, *cols: str) -> DataFrame:
    return events.select(*cols, event_time("timestamp").alias("event_timestamp"))


def entry_exit(events: DataFrame, keep_null_session: bool = True) -> DataFrame:
    """Per session: its first and last page in session order and its row count."""
    df = _timed(events, SESSION, PAGE)
    if not keep_null_session:
        df = df.where(F.col(SESSION).isNotNull())
    key = order_key()
    return df.groupBy(SESSION).agg(
        F.min_by(PAGE, key).alias("entry_page"),
        F.max_by(PAGE, key).alias("exit_page"),
        F.count(F.lit(1)).alias("page_count"),
    )


def entry_pages(events: DataFrame) -> DataFrame:
    """Sessions counted by their entry page (null session_id is one session)."""
    df = _timed(events, SESSION, PAGE)
    per_session = df.groupBy(SESSION).agg(F.min_by(PAGE, order_key()).alias("entry_page"))
    return per_session.groupBy("entry_page").count()


def exit_pages(events: DataFrame) -> DataFrame:
    """Sessions counted by their exit page (null session_id is one session)."""
    df = _timed(events, SESSION, PAGE)
    per_session = df.groupBy(SESSION).agg(F.max_by(PAGE, order_key()).alias("exit_page"))
    return per_session.groupBy("exit_page").count()


def ranked(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The ``k`` leading rows by ``metric`` descending, ties by ``key`` ascending (null first), with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged into one small
    result, so only ``k`` rows per partition ever move.
    """
    order = [F.desc(metric), F.asc_nulls_first(key)]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), key, metric)


def top_entry_pages(events: DataFrame, k: int = 10) -> DataFrame:
    return ranked(entry_pages(events), "count", "entry_page", k)


def top_exit_pages(events: DataFrame, k: int = 10) -> DataFrame:
    return ranked(exit_pages(events), "count", "exit_page", k)


def session_journeys(events: DataFrame) -> DataFrame:
    """Sessions with more than one row: pages in session order, row count and summed dwell time.

    Only the non-null pages are collected (with their order key), and the list
    is built partially per map task before the shuffle.
    """
    df = _timed(events, SESSION, PAGE, "duration_seconds")
    step = F.when(F.col(PAGE).isNotNull(), order_key())
    grouped = df.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("page_count"),
        F.sum("duration_seconds").alias("total_duration"),
        F.collect_list(step).alias("steps"),
    )
    return grouped.where(F.col("page_count") > 1).select(
        SESSION,
        F.transform(F.array_sort("steps"), lambda s: s["p"]).alias("page_sequence"),
        "page_count",
        "total_duration",
    )


def top_page_sequences(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common complete page sequences among multi-row sessions."""
    counts = session_journeys(events).groupBy("page_sequence").agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.desc("sessions"), F.asc("page_sequence")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "page_sequence", "sessions")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per non-null session: size, timing, entry and exit pages, dwell time, revenue."""
    df = _timed(events, SESSION, PAGE, "duration_seconds", "conversion_value").where(
        F.col(SESSION).isNotNull()
    )
    key = order_key()
    return df.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(PAGE).alias("distinct_pages"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.min_by(PAGE, key).alias("entry_page"),
        F.max_by(PAGE, key).alias("exit_page"),
        F.sum("duration_seconds").alias("total_duration"),
        F.sum("conversion_value").alias("revenue"),
        F.coalesce(F.bool_or(F.col("conversion_value") > 0), F.lit(False)).alias("converted"),
    )


def session_length_histogram(events: DataFrame) -> DataFrame:
    """How many sessions have each number of rows (null session_id is one session)."""
    sizes = events.groupBy(SESSION).agg(F.count(F.lit(1)).alias("page_count"))
    return sizes.groupBy("page_count").agg(F.count(F.lit(1)).alias("sessions"))


def landing_page_conversion(events: DataFrame) -> DataFrame:
    """Sessions, converted sessions and conversion rate by entry page."""
    df = _timed(events, SESSION, PAGE, "conversion_value")
    per_session = df.groupBy(SESSION).agg(
        F.min_by(PAGE, order_key()).alias("entry_page"),
        F.coalesce(F.bool_or(F.col("conversion_value") > 0), F.lit(False)).alias("converted"),
    )
    return (
        per_session.groupBy("entry_page")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") * F.lit(100.0) / F.col("sessions"))
    )


def session_collision_report(events: DataFrame) -> DataFrame:
    """Session ids used by two or more distinct users, with all their rows counted."""
    return (
        events.where(F.col(SESSION).isNotNull())
        .groupBy(SESSION)
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
        .where(F.col("users") >= 2)
    )


def page_transitions(events: DataFrame, chunk_minutes: int | None = 1) -> DataFrame:
    """Page-to-page moves between neighbours in session order (null pages removed).

    A session can be huge (a bot reusing one id), so its rows are not ordered
    as one group: each session's timeline is cut into ``chunk_minutes``
    chunks (rows without a time form one chunk that sorts first), neighbours
    are found within (session, chunk), and a small per-chunk summary gives a
    chunk's first row the last page of the session's previous chunk.  With
    ``chunk_minutes=None`` each session is ordered whole, which is cheaper
    when sessions are known to be short.

    Rows equal in session, time and page are counted first: n of them are n - 1
    moves from the page to itself.  So even rows without a time, which share one
    chunk, come to one row per page.  Moves are then counted per (session, from,
    to) and summed per pair.
    """
    df = _timed(events, SESSION, PAGE).where(F.col(SESSION).isNotNull() & F.col(PAGE).isNotNull())
    df = df.groupBy(SESSION, "event_timestamp", PAGE).agg(F.count(F.lit(1)).alias("copies"))
    order = [F.asc_nulls_first("event_timestamp"), F.asc(PAGE)]
    if chunk_minutes is None:
        w = Window.partitionBy(SESSION).orderBy(*order)
        moves = df.select(SESSION, F.lag(PAGE).over(w).alias("from_page"), F.col(PAGE).alias("to_page"), "copies")
    else:
        chunk = chunk_minutes * 60 * 1_000_000
        df = df.withColumn("chunk", whole_spans(F.unix_micros("event_timestamp"), chunk))
        in_chunk = Window.partitionBy(SESSION, "chunk").orderBy(*order)
        whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # Both windows share the (session, chunk) partitioning, so the rows are
        # shuffled once; the chunk table is read off the same window output.
        rows = df.select(
            SESSION, "chunk", PAGE, "copies",
            F.lag(PAGE).over(in_chunk).alias("prev_page"),
            F.last(PAGE).over(whole_chunk).alias("chunk_last"),
        )
        last = rows.select(SESSION, "chunk", "chunk_last").distinct()
        per_session = Window.partitionBy(SESSION).orderBy(F.asc_nulls_first("chunk"))
        carried = last.select(
            F.col(SESSION).alias("c_session"),
            F.col("chunk").alias("c_chunk"),
            F.lag("chunk_last").over(per_session).alias("carried_page"),
        )
        joined = rows.join(
            carried, (F.col(SESSION) == F.col("c_session")) & F.col("chunk").eqNullSafe(F.col("c_chunk"))
        )
        moves = joined.select(
            SESSION,
            F.coalesce("prev_page", "carried_page").alias("from_page"),
            F.col(PAGE).alias("to_page"),
            "copies",
        )
    within = F.struct(F.col("to_page").alias("from_page"), "to_page", (F.col("copies") - 1).alias("n"))
    per_session = (
        moves.select(SESSION, F.inline(F.array(F.struct("from_page", "to_page", F.lit(1).cast("long").alias("n")), within)))
        .where(F.col("from_page").isNotNull() & (F.col("n") > 0))
        .groupBy(SESSION, "from_page", "to_page")
        .agg(F.sum("n").alias("n"))
    )
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


DEFAULT_FUNNEL = ["/", "/basket", "/checkout", "/checkout/confirm"]


def conversion_funnel(events: DataFrame, steps: Sequence[str] = DEFAULT_FUNNEL) -> DataFrame:
    """Sessions reaching each step of an ordered page sequence (other pages allowed between).

    A session reaches step k when its rows, in session order, hold the step
    pages 1..k in order; the earliest match of each step is always a best one.
    Only funnel-page rows are read past the filter.  A session may hold a large
    share of them, so they are reduced to one small map for each session and
    minute: which step it leads to from each step reached before.  These maps are
    then followed in time order.  Equal rows are counted first and matter at most
    once per step.
    """
    steps = list(steps)
    pages = F.array(*map(F.lit, steps))

    def reach(reached: Column, page: Column) -> Column:
        return reached + F.when(F.get(pages, reached) == page, 1).otherwise(0)

    rows = _timed(events, SESSION, PAGE).where(F.col(SESSION).isNotNull() & F.col(PAGE).isin(*set(steps)))
    counted = rows.groupBy(SESSION, "event_timestamp", PAGE).agg(F.least(F.count(F.lit(1)), F.lit(len(steps))).cast("int").alias("n"))
    minute = whole_spans(F.unix_micros("event_timestamp"), 60_000_000)
    seen = F.sort_array(F.collect_list(F.struct("event_timestamp", PAGE, "n")))
    in_order = F.flatten(F.transform("seen", lambda row: F.array_repeat(row[PAGE], row["n"])))
    minutes = (
        counted.groupBy(SESSION, minute.alias("minute")).agg(seen.alias("seen")).select(SESSION, "minute", in_order.alias("seen"))
        .select(SESSION, "minute", F.array(*[F.aggregate("seen", F.lit(k), reach) for k in range(len(steps) + 1)]).alias("leads_to"))
    )
    path = F.sort_array(F.collect_list(F.struct("minute", "leads_to")))
    reached = minutes.groupBy(SESSION).agg(path.alias("path")).select(
        F.aggregate("path", F.lit(0), lambda step, row: F.get(row["leads_to"], step)).alias("reached"))
    counts = reached.agg(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(page).alias("page_url"), F.count_if(F.col("reached") >= k).alias("sessions"))
        for k, page in enumerate(steps, start=1)
    ]).alias("steps"))
    return counts.select(F.inline("steps"))


def gap_sessions(
    events: DataFrame,
    gap_minutes: int = 30,
    chunk_minutes: int = 1,
) -> DataFrame:
    """Visits derived from inactivity: per user, a gap of more than ``gap_minutes`` starts a new visit.

    A user can hold a large share of all rows (probes, bots), so rows are never
    ordered per user as one group.  Each user's timeline is cut into
    ``chunk_minutes`` chunks.  When a chunk is no longer than the gap, two rows
    of one chunk can never be a gap apart, so only a chunk's first row can
    start a visit: rows are aggregated straight to (user, chunk) with partial
    aggregation (count, dwell time, first and last time), and the visits are
    labelled on that small chunk table alone.  Longer chunks order rows within
    (user, chunk) and carry the last time and visit start across chunks.  The
    result does not depend on the chunk size.
    """
    if chunk_minutes <= gap_minutes:
        return _gap_sessions_by_chunk(events, gap_minutes, chunk_minutes)
    return _gap_sessions_by_row(events, gap_minutes, chunk_minutes)


def _timed_users(events: DataFrame, chunk: int) -> DataFrame:
    return (
        _timed(events, "user_id", "duration_seconds")
        .where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .withColumn("us", F.unix_micros("event_timestamp"))
        .withColumn("chunk", whole_spans(F.col("us"), chunk))
    )


def activity_chunks(events: DataFrame, chunk_minutes: int = 1, duration: bool = True) -> DataFrame:
    """Per (user, time chunk): first and last event time (micros), rows and summed dwell time.

    ``events`` needs ``user_id`` and ``event_timestamp``; rows missing either are
    left out.  Works on batch and streaming DataFrames.
    """
    chunk = chunk_minutes * 60 * 1_000_000
    rows = (
        events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .withColumn("us", F.unix_micros("event_timestamp"))
        .withColumn("chunk", whole_spans(F.col("us"), chunk))
    )
    measures = [F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n")]
    if duration:
        measures.append(F.sum("duration_seconds").alias("duration"))
    return rows.groupBy("user_id", "chunk").agg(*measures)


def visits_from_chunks(chunks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits from activity chunks no longer than the gap: a chunk starts a visit when the user's previous
    chunk ended more than ``gap_minutes`` before it began.

    Returns user_id, first_us, last_us, n (and duration when present) per visit.
    """
    gap = gap_minutes * 60 * 1_000_000
    per_user = Window.partitionBy("user_id").orderBy("chunk")
    prev_last = F.lag("last_us").over(per_user)
    starts = prev_last.isNull() | (F.col("first_us") - prev_last > gap)
    labelled = chunks.withColumn("start_us", F.when(starts, F.col("first_us"))).withColumn(
        "visit_us", F.max("start_us").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    measures = [F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n")]
    if "duration" in chunks.columns:
        measures.append(F.sum("duration").alias("duration"))
    return labelled.groupBy("user_id", "visit_us").agg(*measures).drop("visit_us")


def _gap_sessions_by_chunk(events: DataFrame, gap_minutes: int, chunk_minutes: int) -> DataFrame:
    chunks = activity_chunks(_timed(events, "user_id", "duration_seconds"), chunk_minutes)
    return visits_from_chunks(chunks, gap_minutes).select(
        "user_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        F.col("n").alias("events"),
        F.col("duration").alias("total_duration"),
    )


def _gap_sessions_by_row(events: DataFrame, gap_minutes: int, chunk_minutes: int) -> DataFrame:
    gap = gap_minutes * 60 * 1_000_000
    rows = _timed_users(events, chunk_minutes * 60 * 1_000_000)
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("us")
    rows = rows.withColumn("prev_us", F.lag("us").over(in_chunk))
    summary = rows.groupBy("user_id", "chunk").agg(
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.max(F.when(F.col("us") - F.col("prev_us") > gap, F.col("us"))).alias("inner_start"),
    )
    per_user = Window.partitionBy("user_id").orderBy("chunk")
    before = per_user.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("prev_last", F.lag("last_us").over(per_user))
        .withColumn(
            "first_starts",
            F.col("prev_last").isNull() | (F.col("first_us") - F.col("prev_last") > gap),
        )
        .withColumn(
            "last_start",
            F.coalesce("inner_start", F.when(F.col("first_starts"), F.col("first_us"))),
        )
        .withColumn("carried_start", F.max("last_start").over(before))
        .select("user_id", "chunk", "first_starts", "carried_start")
    )
    joined = rows.join(summary, ["user_id", "chunk"])
    starts = F.when(
        F.col("prev_us").isNull(), F.col("first_starts")
    ).otherwise(F.col("us") - F.col("prev_us") > gap)
    # A range frame takes in every row tied on time, so ties agree on their visit.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = joined.withColumn("start_us", F.max(F.when(starts, F.col("us"))).over(running)).withColumn(
        "session_us", F.coalesce("start_us", "carried_start")
    )
    return labelled.groupBy("user_id", "session_us").agg(
        F.timestamp_micros(F.min("us")).alias("session_start"),
        F.timestamp_micros(F.max("us")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum("duration_seconds").alias("total_duration"),
    ).drop("session_us")


# Reference queries in DuckDB SQL (session time zone UTC) over a view named ``click_events``.
_TIMED = f"(SELECT *, {event_time_sql()} AS t FROM click_events)"
_ORDER = "ORDER BY t ASC NULLS FIRST, page_url ASC NULLS FIRST"

SESSION_JOURNEYS_SQL = f"""
SELECT session_id, coalesce(list(page_url {_ORDER}) FILTER (WHERE page_url IS NOT NULL), []::VARCHAR[])
         AS page_sequence,
       count(*)::BIGINT AS page_count, sum(duration_seconds)::BIGINT AS total_duration
FROM {_TIMED} GROUP BY session_id HAVING count(*) > 1
"""

ENTRY_PAGES_SQL = f"""
SELECT entry_page, count(*)::BIGINT AS count
FROM (SELECT first(page_url {_ORDER}) AS entry_page FROM {_TIMED} GROUP BY session_id) GROUP BY 1
"""

EXIT_PAGES_SQL = f"""
SELECT exit_page, count(*)::BIGINT AS count
FROM (SELECT last(page_url {_ORDER}) AS exit_page FROM {_TIMED} GROUP BY session_id) GROUP BY 1
"""

TOP_ENTRY_PAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, entry_page ASC NULLS FIRST)::INT AS rank, entry_page, count
FROM ({ENTRY_PAGES_SQL}) ORDER BY rank LIMIT 10
"""

TOP_EXIT_PAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, exit_page ASC NULLS FIRST)::INT AS rank, exit_page, count
FROM ({EXIT_PAGES_SQL}) ORDER BY rank LIMIT 10
"""

TOP_PAGE_SEQUENCES_SQL = f"""
SELECT row_number() OVER (ORDER BY sessions DESC, page_sequence ASC)::INT AS rank, page_sequence, sessions
FROM (SELECT page_sequence, count(*)::BIGINT AS sessions
      FROM ({SESSION_JOURNEYS_SQL}) GROUP BY 1)
ORDER BY rank LIMIT 20
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, count(*)::BIGINT AS events, count(DISTINCT page_url)::BIGINT AS distinct_pages,
       min(t) AS first_event, max(t) AS last_event,
       first(page_url {_ORDER}) AS entry_page, last(page_url {_ORDER}) AS exit_page,
       sum(duration_seconds)::BIGINT AS total_duration, sum(conversion_value) AS revenue,
       coalesce(bool_or(conversion_value > 0), false) AS converted
FROM {_TIMED} WHERE session_id IS NOT NULL GROUP BY session_id
"""

SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT page_count, count(*)::BIGINT AS sessions
FROM (SELECT count(*)::BIGINT AS page_count FROM click_events GROUP BY session_id) GROUP BY 1
"""

LANDING_PAGE_CONVERSION_SQL = f"""
SELECT entry_page, count(*)::BIGINT AS sessions, sum(CASE WHEN converted THEN 1 ELSE 0 END)::BIGINT AS converted,
       sum(CASE WHEN converted THEN 1 ELSE 0 END) * 100.0 / count(*) AS conversion_rate
FROM (SELECT first(page_url {_ORDER}) AS entry_page,
             coalesce(bool_or(conversion_value > 0), false) AS converted
      FROM {_TIMED} GROUP BY session_id) GROUP BY 1
"""

SESSION_COLLISION_REPORT_SQL = """
SELECT session_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM click_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_page, to_page, count(*)::BIGINT AS transitions, count(DISTINCT session_id)::BIGINT AS sessions
FROM (SELECT session_id, lag(page_url) OVER (PARTITION BY session_id {_ORDER}) AS from_page, page_url AS to_page
      FROM {_TIMED} WHERE session_id IS NOT NULL AND page_url IS NOT NULL)
WHERE from_page IS NOT NULL GROUP BY 1, 2
"""

GAP_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, t, duration_seconds FROM {_TIMED} WHERE user_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t)),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS events,
       sum(duration_seconds)::BIGINT AS total_duration
FROM n GROUP BY user_id, k
"""


def conversion_funnel_sql(steps: Sequence[str] = DEFAULT_FUNNEL) -> str:
    """Reference query for ``conversion_funnel``: the earliest match of each step after the previous one."""
    steps = [p.replace("'", "''") for p in steps]
    ctes = [
        f"r AS (SELECT session_id, page_url, row_number() OVER (PARTITION BY session_id {_ORDER}) AS pos "
        f"FROM {_TIMED} WHERE session_id IS NOT NULL)",
        f"p1 AS (SELECT session_id, min(pos) AS pos FROM r WHERE page_url = '{steps[0]}' GROUP BY session_id)",
    ]
    for i in range(2, len(steps) + 1):
        ctes.append(
            f"p{i} AS (SELECT r.session_id, min(r.pos) AS pos FROM r JOIN p{i - 1} ON r.session_id = p{i - 1}.session_id "
            f"AND r.pos > p{i - 1}.pos WHERE r.page_url = '{steps[i - 1]}' GROUP BY r.session_id)"
        )
    rows = " UNION ALL ".join(
        f"SELECT {i}::INT AS step, '{p}' AS page_url, (SELECT count(*) FROM p{i})::BIGINT AS sessions"
        for i, p in enumerate(steps, start=1)
    )
    return "WITH " + ",\n".join(ctes) + "\n" + rows + "\n"


CONVERSION_FUNNEL_SQL = conversion_funnel_sql()
