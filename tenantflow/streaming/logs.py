"""Log blobs as they land: typed events once per event id, and failure alerts.

The source is a folder where blob records (``blob_name``, ``written_at``,
``body``) arrive as Parquet files. Duplicates are dropped by ``event_id``
with a watermark on ``event_time``: a blob landing up to ``lateness`` after
its event still counts, and the de-duplication state is evicted after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tenantflow.operators.telemetry import EVENT_COLUMNS, FAILED, parse_blobs
from tenantflow.schemas import LOG_EVENT

BLOB_SCHEMA = StructType([
    StructField("blob_name", StringType(), True),
    StructField("written_at", TimestampType(), True),
    StructField("body", StringType(), True),
])

#: How late a blob may land after its event and still be ingested. Blobs land
#: at most four days late; one more day covers clock skew between writers.
LATENESS = "5 days"


def blob_stream(spark: SparkSession, source: str, schema: StructType = BLOB_SCHEMA, files_per_batch: int = 64) -> DataFrame:
    """Stream blob records from the Parquet files landing under ``source``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _events(blobs: DataFrame, lateness: str) -> DataFrame:
    good = parse_blobs(blobs).where(F.col("ok") & F.col("event_id").isNotNull())
    return (
        good.select(*EVENT_COLUMNS, "written_at")
        # An event dated in the future, or not at all, goes by when it landed, so it can't make later ones late.
        .withColumn("seen_at", F.least("event_time", "written_at"))
        .withWatermark("seen_at", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # One folder per micro-batch, overwritten on replay: exactly-once output.
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def ingest_log_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                      lateness: str = LATENESS, files_per_batch: int = 64) -> None:
    """Run the ingest over everything that has landed, then stop (restartable).

    Typed events go to ``target/events``; malformed blobs to
    ``target/quarantine`` with their names, by a second query on its own
    checkpoint.
    """
    blobs = blob_stream(spark, source, files_per_batch=files_per_batch)
    events = _events(blobs, lateness).select(*EVENT_COLUMNS)
    q1 = (
        events.writeStream.foreachBatch(lambda df, bid: _write_batch(df, f"{target}/events", bid))
        .option("checkpointLocation", f"{checkpoint}/events")
        .trigger(availableNow=True)
        .start()
    )
    bad = parse_blobs(blob_stream(spark, source, files_per_batch=files_per_batch)).where(~F.col("ok")).select(
        "blob_name", "written_at", "body"
    )
    q2 = (
        bad.writeStream.foreachBatch(lambda df, bid: _write_batch(df, f"{target}/quarantine", bid))
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


def read_ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """The event table written by ``ingest_log_stream``."""
    return spark.read.schema(LOG_EVENT).parquet(f"{target}/events").select(*LOG_EVENT.fieldNames())


def failure_alert_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                         lateness: str = LATENESS, window: str = "1 hour", files_per_batch: int = 64) -> None:
    """Count failed loads per tenant and hourly event-time window as blobs land.

    Each micro-batch stores, per window, the failures first seen in that
    batch (event ids are de-duplicated with the watermark); the alert table
    sums these increments.
    """
    events = _events(blob_stream(spark, source, files_per_batch=files_per_batch), lateness).where(F.col("status") == FAILED)

    def increments(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("tenant_id", F.window("event_time", window).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("failures")
        )
        _write_batch(counts, f"{target}/increments", batch_id)

    q = (
        events.writeStream.foreachBatch(increments)
        .option("checkpointLocation", f"{checkpoint}/failures")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_failure_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Failures per tenant and window: the sum of all stored increments."""
    schema = "tenant_id STRING, window_start TIMESTAMP, failures BIGINT"
    inc = spark.read.schema(schema).parquet(f"{target}/increments")
    return inc.groupBy("tenant_id", "window_start").agg(F.sum("failures").cast("long").alias("failures"))
