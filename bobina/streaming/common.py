"""Shared plumbing of the incremental jobs: file-stream sources with declared schemas and
result tables rewritten after every micro-batch.

A stream reads files as they land in a folder (optionally only names matching a glob). Progress and
aggregation state live in the query's checkpoint folder, so a stopped job resumes from the last
committed batch: every row counts exactly once. Results are small (one row per month or bucket)
and rewritten whole after each batch, so re-running a batch after a failure is harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (or any sub-folder, e.g. one per delivery) as a stream
    with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_each_batch(
    aggregated: DataFrame, result_path: str, checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df, available_now: bool = True,
):
    """Run a streaming aggregation, rewriting ``result_path`` with ``finish(totals)`` after every
    batch. With ``available_now`` the query processes what has landed and stops; returns the
    (finished) streaming query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result_path)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
