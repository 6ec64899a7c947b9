"""Event-time text parsing: accepted shapes, UTC results, and texts that give null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.functions.time import event_time, utc_date, utc_day_of_week, utc_hour, utc_week_start

D = dt.datetime
CASES = [
    ("2025-06-03T10:00:00", D(2025, 6, 3, 10)),
    ("2025-06-03T10:00:00.000123", D(2025, 6, 3, 10, 0, 0, 123)),
    ("2025-06-03 10:00:00.5", D(2025, 6, 3, 10, 0, 0, 500000)),
    ("2025-06-03T10:00:00Z", D(2025, 6, 3, 10)),
    ("2025-06-03T10:00:00+02:00", D(2025, 6, 3, 8)),
    ("2025-06-03T10:00:00-05:30", D(2025, 6, 3, 15, 30)),
    ("  2025-06-03T10:00:00  ", D(2025, 6, 3, 10)),
    ("\t2025-06-03T10:00:00 \r\n", D(2025, 6, 3, 10)),
    ("2025-06-03", D(2025, 6, 3)),
    ("2025-06-31T25:61:00", None),
    ("2025-02-29T00:00:00", None),
    ("2025-06-03T10:00:00.1234567", None),
    ("2025-06-03T10:00", None),
    ("NaN", None),
    ("", None),
    ("yesterday", None),
    ("1.749812345678E9", None),
    (None, None),
]


def test_event_time_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [want for _, want in CASES]


def test_utc_parts(spark):
    # 2024-01-07 is a Sunday; the Monday of its week is 2024-01-01.
    df = spark.createDataFrame([("2024-01-07T23:30:00",), ("2024-01-08T00:15:00+01:00",)], "t string")
    ts = event_time("t")
    rows = df.select(utc_hour(ts), utc_day_of_week(ts), utc_date(ts), utc_week_start(ts)).collect()
    assert [tuple(r) for r in rows] == [
        (23, 1, dt.date(2024, 1, 7), dt.date(2024, 1, 1)),
        (23, 1, dt.date(2024, 1, 7), dt.date(2024, 1, 1)),
    ]
    assert df.select(F.count(ts)).first()[0] == 2


def test_last_microsecond_of_a_day_stays_in_it(spark):
    df = spark.createDataFrame([("9999-12-31T23:59:59.999999",)], "t string")
    ts = event_time("t")
    assert tuple(df.select(utc_hour(ts), utc_day_of_week(ts), utc_date(ts)).first()) == (23, 6, dt.date(9999, 12, 31))
