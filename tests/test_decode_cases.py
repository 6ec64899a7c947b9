"""Decoding made-up payloads: kinds, text for non-string values, and undecodable input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.functions.json import text_decodes, with_wrong_kind
from clicktrail.schema import ENVELOPE_SCHEMA
from clicktrail.sources.messages import decode_messages

# Made-up payloads for the test.
PAYLOADS = [
    b'{"user_id": 7, "city": 1.749812345678E9, "country": 0.0005, "referrer": {"a": [1, 2.50]}, "device_type": true}',
    b'{"duration_seconds": 45, "is_bounce": false, "conversion_value": 0}',
    b'{"duration_seconds": "45", "is_bounce": "yes", "conversion_value": "NaN"}',
    b'{"duration_seconds": 99999999999, "conversion_value": -12.5, "page_url": "caf\\u00e9"}',
    b'not json',
]


def test_decoding(spark):
    now = dt.datetime(2025, 6, 3)
    df = spark.createDataFrame([(None, v, "clickstream", 0, i, now, 0) for i, v in enumerate(PAYLOADS)], ENVELOPE_SCHEMA)
    rows = {r["offset"]: r for r in decode_messages(df).collect()}
    first = rows[0]
    assert (first["user_id"], first["city"], first["country"], first["referrer"], first["device_type"]) == (
        "7", "1.749812345678E9", "5.0E-4", '{"a":[1,2.5]}', "true")
    assert (rows[1]["duration_seconds"], rows[1]["is_bounce"], rows[1]["conversion_value"]) == (45, False, 0.0)
    assert (rows[2]["duration_seconds"], rows[2]["is_bounce"], rows[2]["conversion_value"]) == (None, None, None)
    assert (rows[3]["duration_seconds"], rows[3]["conversion_value"], rows[3]["page_url"]) == (None, -12.5, "café")
    assert all(rows[4][c] is None for c in ("timestamp", "user_id", "duration_seconds", "is_bounce"))


def test_only_one_whole_object_decodes(spark):
    # Made-up payloads: text after the object, two objects, single quotes, and values that are no objects.
    bad = ['{"page_url": "/"} more', '{"page_url": "/"}{"page_url": "/a"}', '{"page_url": "/"}, "x": 1', "{'page_url': '/'}", '{"a": 1},"end":1} garbage', '{"page_url": "/\t"}', '{"page_url": "/"', "5", "[1]", "", " ", '{"a": NaN}', None]
    good = ['{"page_url": "/"}', ' \n{"page_url": "it\'s, \'so\'"}\t', "{}", '{"page_url": "}{"}', '{"a": 1, "a": 2, "b": "x, \'y"}', '{"a": 1,\n"b": "x"}\r']
    df = spark.createDataFrame([(t,) for t in bad + good], "t string")
    assert [r[0] for r in df.select(text_decodes("t")).collect()] == [False] * len(bad) + [True] * len(good)


def test_escaped_member_names_are_checked(spark):
    df = spark.createDataFrame([('{"\\u0064uration_seconds": "45"}',), ('{"duration_seconds": 45, "city": "caf\\u00e9"}',)], "t string")
    assert [r["wrong_kind"] for r in with_wrong_kind(df, F.col("t")).collect()] == [True, False]
