"""Shared pieces of the streaming jobs: sources, idempotent batch sinks and
running a query to completion.

Every stream keeps its progress in a checkpoint folder under the cluster's
shared folder, so a restarted query resumes exactly where it stopped.  Sinks
are written through ``foreachBatch`` keyed by the batch id: a replayed batch
overwrites its own output instead of adding to it, which turns Spark's
at-least-once batch delivery into exactly-once results.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeflow.session import is_folder, work_path


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they land.

    ``folder/name.parquet`` may be a single file or a folder of files; new files
    appearing there are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = posixpath.join(folder, f"{name}.parquet")
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_log_writer(path: str, partition_column: str = "batch_id"):
    """A ``foreachBatch`` function that writes each micro-batch to its own
    partition of ``path``, replacing that partition on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        (
            batch.withColumn(partition_column, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_column)
            .parquet(path)
        )

    return write


@contextmanager
def at_most_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside keep their state in at most ``most`` partitions.

    A stream takes over the session's settings as it starts, so the session has
    its own back right afterwards."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(writer, checkpoint: str, trigger: dict | None = None, settings: AbstractContextManager | None = None):
    """Start ``writer`` (a DataStreamWriter) and, for the default available-now
    trigger, wait until everything that has landed is processed.  ``settings``
    holds while the stream starts."""
    trig = trigger or {"availableNow": True}
    with settings or nullcontext():
        query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
    return query


def stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh (output, checkpoint) folders for one run of stream ``name``."""
    base = work_path(spark, "streams", name, unique=True)
    return posixpath.join(base, "output"), posixpath.join(base, "checkpoint")
