"""Plain-Python statements of the decoding rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal

TEXT = ["timestamp", "user_id", "session_id", "page_url", "referrer", "user_agent", "ip_address",
        "country", "city", "device_type"]
FULL = TEXT + ["duration_seconds", "is_bounce", "conversion_value"]
COMPACT = ["timestamp", "user_id", "session_id", "page_url", "referrer", "device_type", "duration_seconds",
           "conversion_value"]

_ISO = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?")


def event_time(text):
    """UTC naive datetime of an event-time text, or None."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not _ISO.fullmatch(t):
        return None
    try:
        if len(t) == 10:
            return dt.datetime.fromisoformat(t)
        value = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def java_double(x: float) -> str:
    """Java's Double.toString for finite values (shortest digits)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if ("." in r or "e" in r or "inf" in r or "nan" in r) else r + ".0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    e = exp + len(ds) - 1
    mant = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + mant + "E" + str(e)


def compact_json(v) -> str:
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(compact_json(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact_json(x) for k, x in v.items()) + "}"


def parse_object(raw: bytes | None):
    """The payload's JSON object, or None when it does not decode."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def field(obj: dict, name: str):
    v = obj.get(name)
    if v is None:
        return None
    if name in TEXT:
        return v if isinstance(v, str) else compact_json(v)
    if name == "duration_seconds":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if name == "is_bounce":
        return v if isinstance(v, bool) else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def decode(raw, names=FULL):
    obj = parse_object(raw)
    return tuple(None if obj is None else field(obj, n) for n in names)


def wrong_kind(obj: dict) -> bool:
    for n in FULL:
        v = obj.get(n)
        if v is None:
            continue
        if n in TEXT and not isinstance(v, str):
            return True
        if n == "duration_seconds" and field(obj, n) is None:
            return True
        if n == "is_bounce" and not isinstance(v, bool):
            return True
        if n == "conversion_value" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return True
    return False


def quarantine_reason(raw):
    if raw is None:
        return "tombstone"
    obj = parse_object(raw)
    if obj is None:
        return "undecodable"
    if wrong_kind(obj):
        return "bad_type"
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or event_time(ts) is None:
        return "no_event_time"
    return None
