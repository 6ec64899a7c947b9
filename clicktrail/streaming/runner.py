"""Running stream queries: sinks, triggers, checkpoints and shutdown.

Every query gets a stable name and its own checkpoint folder, so a restart
resumes from the committed offsets and state instead of starting over.  Sinks
are idempotent per micro-batch: a batch that runs again after a failure
replaces exactly what it wrote the first time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


#: Start each micro-batch as soon as the last one has ended.
AS_SOON_AS_POSSIBLE: dict = {}


def _trigger(writer, trigger: dict | None):
    """``None`` processes what is there and ends; ``AS_SOON_AS_POSSIBLE`` leaves Spark's default trigger."""
    trigger = {"availableNow": True} if trigger is None else trigger
    return writer.trigger(**trigger) if trigger else writer


def _hadoop_path(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def complete_result_handler(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that stores every batch's complete result in its own folder.

    ``latest_result`` reads the newest finished one, so readers always find a
    table.  The two newest results stay; older ones written by this handler go.
    """
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written.append(folder)
        if len(written) > 2:
            files, old = _hadoop_path(batch.sparkSession, written.pop(0))
            files.delete(old, True)

    return write


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The result of the newest micro-batch that was written to the end."""
    files, finished = _hadoop_path(spark, f"{path}/batch_id=*/_SUCCESS")
    folders = [f.getPath().getParent() for f in files.globStatus(finished) or []]
    if not folders:
        raise FileNotFoundError(f"no finished result under {path}")
    return spark.read.parquet(max(folders, key=lambda f: int(f.getName().split("=")[1])).toString())


def complete_to_table(df: DataFrame, name: str, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Complete mode: every micro-batch stores the whole result; read it with ``latest_result``."""
    return foreach_batch(df, name, checkpoint, complete_result_handler(path), mode="complete", trigger=trigger)


def append_to_table(df: DataFrame, name: str, path: str, checkpoint: str,
                    trigger: dict | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append mode into a Parquet table; the file sink's log makes every batch land exactly once."""
    writer = (
        df.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def foreach_batch(df: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch, batch_id)``; the handler must be idempotent per batch id."""
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(handler), trigger).start()


def console(df: DataFrame, name: str, mode: str = "complete", trigger: dict | None = None,
            checkpoint: str | None = None, largest_first: str | None = None) -> StreamingQuery:
    """Print each result to the console, cells untruncated (for watching a live stream).

    ``largest_first`` names a column to sort by, which needs complete mode.
    """
    if largest_first:
        df = df.orderBy(F.desc(largest_first))
    writer = df.writeStream.queryName(name).outputMode(mode).format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, {"processingTime": "10 seconds"} if trigger is None else trigger).start()


def run_all(queries: Iterable[StreamingQuery], check_seconds: float = 0.5) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error."""
    queries = list(queries)
    running = list(queries)
    try:
        while running:
            # Waiting a moment on each in turn raises the error of any that failed.
            running = [q for q in running if not q.awaitTermination(check_seconds)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def finish(query: StreamingQuery) -> None:
    """Block until a bounded (``availableNow``) query ends; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
