"""Decoding JSON click payloads with native expressions.

A payload *decodes* when its bytes are valid UTF-8 holding one JSON object.
Decoding maps each declared member by exact name to a typed column: text
columns keep strings as they are and keep any other value as its compact JSON
text; ``duration_seconds`` needs an integer, ``is_bounce`` true/false and
``conversion_value`` any number.  A missing member, JSON null or a value of the
wrong kind gives null.  Payloads that do not decode give all fields null.

``from_json`` is used without options, so Catalyst prunes the JSON fields that a
query does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.schema import EVENT_SCHEMA, TEXT_FIELDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(raw: Column | str) -> Column:
    """The payload bytes as text (no replacement; use only behind ``payload_decodes``)."""
    return _col(raw).cast("string")


def payload_decodes(raw: Column | str) -> Column:
    """True when the bytes are valid UTF-8 holding one JSON object; false for null."""
    c = _col(raw)
    return F.coalesce(F.is_valid_utf8(c) & text_decodes(payload_text(c)), F.lit(False))


def text_decodes(text: Column | str) -> Column:
    """True when the text holds one JSON object."""
    t = _col(text)
    strict = F.from_json(t, "_corrupt_record string", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Spark's parser stops at the end of the first object.  Nothing can follow it if
    # the only closing brace ends the text.  Any other text is put inside another object,
    # where what goes on after its own object changes the members around it.  The member
    # after it is named by the text's hash, which no text can hold itself.
    mark = F.xxhash64(t).cast("string")
    around = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit(',"'), mark, F.lit('":1}')))
    alone = F.when(F.instr(t, "}") == F.length(t), F.lit(True)).otherwise(around == F.array(F.lit("v"), mark))
    return F.coalesce((t.startswith("{") | t.rlike(r"^\s*\{")) & strict["_corrupt_record"].isNull() & alone, F.lit(False))


def _fix_number(parsed: Column, text: Column, name: str, dtype: T.DataType) -> Column:
    # from_json reads the strings "NaN" and "Infinity" as doubles; a JSON string
    # is the wrong kind for a number, so such values become null again.
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        quoted = text.rlike(r'"' + name + r'"\s*:\s*"')
        return F.when(F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf"))),
                      F.when(~quoted, parsed)).otherwise(parsed)
    return parsed


def decode_columns(df: DataFrame, text: Column, schema: T.StructType = EVENT_SCHEMA,
                   keep: list[str] | None = None, gate: Column | None = None) -> DataFrame:
    """``keep`` columns plus every field of ``schema`` decoded from the JSON ``text``.

    The text is parsed once into a struct in its own projection and the fields
    are read from that struct.  (Reading fields straight off ``from_json`` lets
    the optimizer split it into one pruned parse per field.)  Rows where
    ``gate`` is false get all fields null.
    """
    keep = list(keep or [])
    parsed = F.from_json(text, schema)
    if gate is not None:
        parsed = F.when(gate, parsed)
    staged = df.select(*keep, parsed.alias("_event"), text.alias("_text"))
    fields = [
        _fix_number(F.col(f"_event.{f.name}"), F.col("_text"), f.name, f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return staged.select(*keep, *fields)


def decode_payload_columns(df: DataFrame, raw: str = "value", schema: T.StructType = EVENT_SCHEMA,
                           keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the fields decoded from payload bytes; all null when the payload does not decode."""
    return decode_columns(df, payload_text(raw), schema, keep, gate=payload_decodes(raw))


# JSON kinds each declared member accepts, told by the first character of the
# member's compact JSON text: a quote for strings, t/f for booleans, a digit or
# minus sign for numbers.
def _kind_ok(name: str, first: Column) -> Column:
    if name in TEXT_FIELDS:
        return first == F.lit('"')
    if name == "is_bounce":
        return first.isin("t", "f")
    return first.rlike("[-0-9]")


def _may_have_wrong_kind(text: Column, schema: T.StructType) -> Column:
    """Cheap screen: false only when no declared member can hold a wrong kind.

    It flags a text member followed by anything but a string or null, a
    boolean member followed by anything but true/false/null, a number member
    followed by a string, or an integer member followed by a fraction,
    exponent or long digit run, and any member name spelled with an escape
    sequence.  Quantifiers are possessive so that a lookahead cannot be
    satisfied by backing off a space.  Flagged rows get the exact check.
    """
    texts = [f.name for f in schema.fields if f.name in TEXT_FIELDS]
    parts = [r'\\[^"]*+"\s*+:']
    if texts:
        parts.append('"(' + "|".join(texts) + r')"\s*+:\s*+(?!null\b)[^"\s]')
    names = {f.name for f in schema.fields}
    if "is_bounce" in names:
        parts.append(r'"is_bounce"\s*+:\s*+(?!(true|false|null)\b)')
    if "conversion_value" in names:
        parts.append(r'"conversion_value"\s*+:\s*+(?!null\b)[^-0-9\s]')
    if "duration_seconds" in names:
        parts.append(r'"duration_seconds"\s*+:\s*+(?!null\b)(?!-?\d{1,9}\s*+[,}])')
    return text.rlike("|".join(parts))


def with_wrong_kind(df: DataFrame, text: Column, name: str = "wrong_kind",
                    schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Add ``name``: true when some declared member holds a non-null value of the wrong JSON kind.

    Members are read as variants, whose compact JSON text tells strings from
    numbers, and typed: ``duration_seconds`` is right exactly when the typed
    parse (an integer that fits an int) keeps it.  Both parses run only on rows
    a cheap text screen cannot clear.
    """
    variant_schema = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields])
    screened = df.withColumn("_suspect", F.coalesce(_may_have_wrong_kind(text, schema), F.lit(False)))
    suspect = F.col("_suspect")
    staged = screened.withColumns({
        "_kinds": F.when(suspect, F.from_json(text, variant_schema)),
        "_typed": F.when(suspect, F.from_json(text, schema)),
    })
    bad = F.lit(False)
    for f in schema.fields:
        v = F.col(f"_kinds.{f.name}")
        present = v.isNotNull() & ~F.is_variant_null(v)
        first = F.substring(F.to_json(v), 1, 1)
        wrong = present & ~F.coalesce(_kind_ok(f.name, first), F.lit(False))
        if f.name == "duration_seconds":
            wrong = present & F.col(f"_typed.{f.name}").isNull()
        bad = bad | wrong
    flag = F.when(suspect, F.coalesce(bad, F.lit(False))).otherwise(F.lit(False))
    return staged.withColumn(name, flag).drop("_suspect", "_kinds", "_typed")
