"""Event-time parsing and UTC calendar parts.

Event times travel as zone-less ISO-8601 text.  ``event_time`` turns that text
into a ``timestamp`` without ever failing: the text is trimmed and must be a
date, or a date-time with ``T`` or a space, whole seconds, an optional fraction
of up to six digits and an optional ``Z`` or ``+hh:mm`` offset.  Text without an
offset means UTC.  Anything else (``NaN``, words, epoch numbers, impossible
dates) gives null.

The calendar helpers work on epoch microseconds, so hour, weekday and date are
always the UTC ones whatever ``spark.sql.session.timeZone`` says, and they stay
plain arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event-time text after trimming.
ISO_EVENT_TIME = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$"
)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# 1970-01-01 was a Thursday; Monday 1970-01-05 starts the first whole week.
_FIRST_MONDAY_MICROS = 4 * MICROS_PER_DAY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """Parse event-time text to a UTC ``timestamp``; invalid text gives null.

    One regular expression validates the shape; a bare date then gets
    midnight and a text without ``Z`` or offset gets ``Z`` before the cast,
    so no session time zone is involved.

    The input is bound once as a lambda variable: the checks read the
    variable, so wherever the optimizer inlines this expression (for example
    into a filter pushed below a JSON decode) the input is evaluated once,
    not once per check.
    """

    def parse(raw: Column) -> Column:
        t = F.trim(raw, F.lit(" \t\n\r\f\v"))
        # A valid text ends in Z, in an offset "+hh:mm" / "-hh:mm" (sign six from the
        # end), or in a time without offset, which means UTC.
        zoned = (F.right(t, F.lit(1)) == F.lit("Z")) | F.substring(t, -6, 1).isin("+", "-")
        full = (
            F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
            .when(zoned, t)
            .otherwise(F.concat(t, F.lit("Z")))
        )
        return F.when(t.rlike(ISO_EVENT_TIME), full.try_cast("timestamp"))

    return F.element_at(F.transform(F.array(_col(text)), parse), 1)


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def whole_spans(micros: Column, span: int) -> Column:
    """How many whole spans fit into ``micros``, rounded down, as a long.

    The remainder goes first: a division of the microseconds themselves is rounded to
    a double and can reach the next span.
    """
    return F.round((micros - F.pmod(micros, F.lit(span))) / span).cast("long")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of week in UTC, 1 = Sunday ... 7 = Saturday (Spark's numbering)."""
    return (F.pmod(whole_spans(_micros(ts), MICROS_PER_DAY) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(whole_spans(_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the whole UTC hour."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding the timestamp, as a date."""
    m = _micros(ts) - F.lit(_FIRST_MONDAY_MICROS)
    monday = m - F.pmod(m, F.lit(MICROS_PER_WEEK)) + F.lit(_FIRST_MONDAY_MICROS)
    return F.date_from_unix_date((monday / MICROS_PER_DAY).cast("int"))


def event_time_sql(column: str = "timestamp") -> str:
    """DuckDB expression with the same meaning as ``event_time``, for reference queries."""
    t = f"""regexp_replace("{column}", '^\\s+|\\s+$', '', 'g')"""
    return (
        f"CASE WHEN regexp_full_match({t}, '{ISO_EVENT_TIME[1:-1]}') THEN try_cast("
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {t} || ' 00:00:00+00:00' "
        f"WHEN regexp_full_match({t}, '.*(Z|[+-]\\d{{2}}:\\d{{2}})') THEN {t} "
        f"ELSE {t} || '+00:00' END AS TIMESTAMPTZ) END"
    )
