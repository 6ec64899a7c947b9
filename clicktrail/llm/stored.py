"""Intermediate tables, written once and read back.

A stage whose result feeds several later steps is written as Parquet under the
cluster's shared folder (``spark.checkpoint.dir``).  That cuts the lineage, so
a lost executor costs no recomputation of the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktrail.workspace import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read from there."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
