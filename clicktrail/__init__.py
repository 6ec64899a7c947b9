"""clicktrail: clickstream analytics on Spark.

Click events arrive as JSON messages on a broker topic, as JSON Lines history
export files, or as an already landed event table.  Every analysis is a
``DataFrame -> DataFrame`` function built from native Spark expressions, so the
same code runs on a batch table or a streaming DataFrame and Catalyst is free to
prune columns, push filters and pick the physical plan.

Sub-packages:

* ``functions``  column expressions: event-time parsing, UTC calendar parts,
  UTF-8 text, JSON payload decoding, user-agent families.
* ``sources``    schemas, broker message decoding and encoding, history files,
  broker options, synthetic event generation.
* ``operators``  the analyses: conversion, traffic, sessions, users, paths,
  windows, data quality, offset audits, sketches, navigation graph.
* ``plans``      ready-made jobs that read a folder of tables and return the
  report DataFrame.
* ``streaming``  Structured Streaming runners, sinks and checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
