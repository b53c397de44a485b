"""Log ingestion and operational reports over the stored JSON events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantflow.functions.columns import utc_date
from tenantflow.operators import telemetry as t
from tenantflow.plans.inputs import table
from tenantflow.schemas import LOG_EVENT
from tenantflow.session import work_dir
from tenantflow.sources.logs import log_json_sink as sink, read_event_log


def log_blobs(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "log_blobs").select("blob_name", "written_at", "body")


def events(spark: SparkSession, root: str) -> DataFrame:
    """One typed event per event id of the well-formed blobs."""
    return t.events_from_blobs(log_blobs(spark, root))


def log_event_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every blob with its known fields, an event id and time, and a well-formed flag."""
    return t.log_event_enrich(log_blobs(spark, root))


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load blobs into the typed event table (partitioned by event day), quarantining malformed ones.

    Returns the event table read back.
    """
    blobs = log_blobs(spark, root)
    out = work_dir(spark, "log_events")
    t.malformed_blobs(blobs).write.mode("overwrite").parquet(f"{out}/quarantine")
    ev = t.events_from_blobs(blobs).withColumn("event_day", utc_date("event_time"))
    ev.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(f"{out}/events")
    schema = LOG_EVENT
    return spark.read.schema(schema).parquet(f"{out}/events").select(*schema.fieldNames())


def log_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store the events as JSON by UTC day, twice; the second write adds nothing."""
    path = work_dir(spark, "event_log")
    ev = events(spark, root)
    sink(spark, ev, path)
    sink(spark, ev, path)
    stored = read_event_log(spark, path)
    return stored.select("event_id", "tenant_id", "status", "duration_seconds", "event_time", "year", "month", "day")


def log_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per run from the log events."""
    return t.log_run_summary(events(spark, root))


def load_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When each tenant's table began to fail, how often it failed, and when it recovered."""
    return t.load_incidents(events(spark, root))


def log_late_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Blobs landing a day or more after their event day, per landing day."""
    return t.log_late_blobs(log_blobs(spark, root))


def log_sla_report(spark: SparkSession, root: str) -> DataFrame:
    """Load runs, success rate and duration percentiles per tenant and day."""
    return t.log_sla_report(events(spark, root))


def log_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts and latest failure message per tenant and component."""
    return t.log_failure_report(events(spark, root))


def log_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate load duration percentiles per tenant."""
    return t.log_duration_quantiles_approx(events(spark, root))


def log_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Payloads logged more than once under different event ids."""
    return t.log_retry_duplicates(events(spark, root))


