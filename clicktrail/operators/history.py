"""Jobs over the JSON Lines history export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.schema import COMPACT_FIELDS
from clicktrail.sources.history import _classified, parse_history_lines


def history_dedupe_events(lines: DataFrame) -> DataFrame:
    """One row per distinct event (8 fields, null equal to null): where it first appeared and its copies."""
    events = parse_history_lines(lines, extra=["file_modified"])
    first = F.min(F.struct("file_modified", "file_path", "line_number"))
    return (
        events.groupBy(*COMPACT_FIELDS)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            *COMPACT_FIELDS,
            F.col("first.file_path").alias("first_file"),
            F.col("first.line_number").alias("first_line"),
            "copies",
        )
    )


def history_schema_inference(lines: DataFrame) -> DataFrame:
    """One type per top-level member name, merged over every line holding one JSON object.

    Each line is parsed once into a map of member -> variant (for the JSON kind)
    and once into member -> text (to tell integers from other numbers); the
    per-member kind counts are then merged with partial aggregation.
    """
    objs = _classified(lines).where(F.col("kind") == "event")
    kinds = objs.select(
        F.from_json("text", T.MapType(T.StringType(), T.VariantType())).alias("v"),
        F.from_json("text", T.MapType(T.StringType(), T.StringType())).alias("s"),
    ).select("v", "s", F.explode(F.array_distinct(F.map_keys("v"))).alias("field"))
    kind = F.schema_of_variant(F.col("v")[F.col("field")])
    raw = F.col("s")[F.col("field")]
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    integral = is_number & ~raw.rlike(r"[.eE]")
    per_field = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "VOID").alias("null_lines"),
        F.count_if(kind == "BOOLEAN").alias("n_bool"),
        F.count_if(integral).alias("n_int"),
        F.count_if(is_number).alias("n_num"),
        F.count_if(kind.startswith("OBJECT")).alias("n_obj"),
        F.count_if(kind.startswith("ARRAY")).alias("n_arr"),
    )
    non_null = F.col("lines") - F.col("null_lines")
    merged = (
        F.when(non_null == 0, F.lit("string"))
        .when(F.col("n_obj") == non_null, F.lit("struct"))
        .when(F.col("n_arr") == non_null, F.lit("array"))
        .when(F.col("n_bool") == non_null, F.lit("boolean"))
        .when(F.col("n_int") == non_null, F.lit("bigint"))
        .when(F.col("n_num") == non_null, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return per_field.select("field", merged.alias("type"), "lines", "null_lines")
