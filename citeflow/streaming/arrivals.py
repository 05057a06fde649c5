"""Hourly counts of landed XML elements by kind.

Elements are counted once per (file, position), however often a copy lands.
Windows are tumbling one hour windows on the file's modification time, aligned
to whole UTC hours.

Counting every element, late ones included, needs the keys of all that ever
landed.  ``log_elements`` therefore only appends keys to a table, without any
state in the stream, and ``count_logged`` counts the distinct ones when asked.

``hourly_arrivals`` keeps running counts under a watermark: deduplication state
and windows older than the watermark are dropped, and files arriving later than
the allowed delay are not counted.  Spark checks late rows against the
watermark of the previous micro-batch, so a late file is dropped once the
watermark that excludes it has been in effect for one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.schema import ELEMENT_SCHEMA
from citeflow.streaming.common import at_most_partitions, batch_log_writer, run_available, stream_dirs, stream_table

KEY = ["file_name", "record_no"]

#: Partitions of the running counts. A batch is one file, and each partition reports to Spark's driver in every batch.
STATE_PARTITIONS = 4


def log_elements(elements_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Append the key, kind and hour of every landed element to the log ``output``."""
    hour = F.window("file_modified_at", "1 hour")
    keys = elements_stream.select(*KEY, "element", hour.alias("window")).withColumn("window_start", F.col("window.start")).drop("window")
    return run_available(keys.writeStream.foreachBatch(batch_log_writer(output)), checkpoint, trigger)


def count_logged(spark: SparkSession, output: str) -> DataFrame:
    """Distinct logged elements per hour and kind."""
    elements = spark.read.parquet(output).dropDuplicates(KEY)
    return elements.groupBy("window_start", "element").agg(F.count("*").alias("elements"))


def hourly_arrivals(elements_stream: DataFrame, watermark: str) -> DataFrame:
    """Streaming count of distinct elements per hour window and kind."""
    rows = elements_stream.withWatermark("file_modified_at", watermark).dropDuplicatesWithinWatermark(KEY)
    counted = rows.groupBy(F.window("file_modified_at", "1 hour").alias("window"), "element").count()
    return counted.select(F.col("window.start").alias("window_start"), "element", F.col("count").alias("elements"))


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Latest count per window and kind from the batch log (counts only grow)."""
    log = spark.read.parquet(output)
    return log.groupBy("window_start", "element").agg(F.max("elements").alias("elements"))


def run_hourly_arrivals(elements_stream: DataFrame, output: str, checkpoint: str, watermark: str, trigger: dict | None = None):
    writer = hourly_arrivals(elements_stream, watermark).writeStream.outputMode("update").foreachBatch(batch_log_writer(output))
    return run_available(writer, checkpoint, trigger, at_most_partitions(elements_stream.sparkSession, STATE_PARTITIONS))


def stream_hourly_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of all landed elements."""
    output, checkpoint = stream_dirs(spark, "hourly_arrivals")
    log_elements(stream_table(spark, folder, "citation_records", ELEMENT_SCHEMA), output, checkpoint)
    return count_logged(spark, output)


def stream_watermarked_arrivals_job(spark: SparkSession, folder: str, watermark: str = "6 hours") -> DataFrame:
    """Hourly counts that drop files arriving more than ``watermark`` after the
    latest modification time seen so far."""
    output, checkpoint = stream_dirs(spark, "watermarked_arrivals")
    run_hourly_arrivals(stream_table(spark, folder, "citation_records", ELEMENT_SCHEMA, max_files_per_trigger=1), output, checkpoint, watermark)
    return read_arrivals(spark, output)


HOURLY_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, file_modified_at AT TIME ZONE 'UTC') AS window_start, element, count(*) AS elements
FROM (SELECT DISTINCT file_name, record_no, element, file_modified_at FROM citation_records)
GROUP BY 1, 2
"""
