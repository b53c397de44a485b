"""Load events and log reports.

Events are JSON objects stored one per blob. Parsing uses built-in VARIANT
functions, so it stays JVM-side; reports are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.functions.columns import utc_date
from tenantflow.functions.events import TEXT_FIELDS, event_columns, is_object, parsed_body

EVENT_TYPE_LOAD = "BRONZE_TO_SILVER"
COMPONENT_ELT = "ELT"
SUCCESS, FAILED = "SUCCESS", "FAILED"
LOAD_OK_MESSAGE = "Loaded tables successfully"
LOAD_FAILED_PREFIX = "Bronze to Silver load failed: "
EVENT_COLUMNS = (*TEXT_FIELDS, "duration_seconds", "event_time")


def load_events(outcomes: DataFrame) -> DataFrame:
    """One log event per table load outcome.

    ``outcomes`` has ``tenant_id``, ``ingestion_date``, ``run_id``,
    ``source_table``, ``target_table``, ``warehouse_id``, ``ok`` (boolean),
    ``error`` and ``duration_seconds``. Durations are rounded half-even to
    two decimals. A failed load gets the error after a fixed prefix.
    """
    ok = F.coalesce(F.col("ok"), F.lit(False))
    details = F.format_string(
        "warehouse_id: %s, source: %s, target: %s",
        F.coalesce(F.col("warehouse_id"), F.lit("")), F.col("source_table"), F.col("target_table"),
    )
    return outcomes.select(
        "tenant_id",
        "ingestion_date",
        "run_id",
        F.lit(EVENT_TYPE_LOAD).alias("event_type"),
        F.lit(COMPONENT_ELT).alias("component"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, F.lit(LOAD_OK_MESSAGE)).otherwise(F.concat(F.lit(LOAD_FAILED_PREFIX), F.coalesce(F.col("error"), F.lit("")))).alias("message"),
        details.alias("details"),
        F.bround(F.col("duration_seconds").cast("double"), 2).alias("duration_seconds"),
    )


def log_event_enrich(blobs: DataFrame) -> DataFrame:
    """Every stored blob with its known fields; ``ok`` false for a malformed body.

    ``event_id`` comes from the blob name (last segment without ``.json``)
    and ``event_time`` is when the blob landed.
    """
    parsed = parse_blobs(blobs)
    event_id = F.regexp_replace(F.element_at(F.split(F.col("blob_name"), "/"), -1), r"\.json$", "")
    return parsed.select(
        "blob_name",
        "ok",
        event_id.alias("event_id"),
        *[f for f in TEXT_FIELDS if f != "event_id"],
        "duration_seconds",
        F.col("written_at").alias("event_time"),
    )


def parse_blobs(blobs: DataFrame) -> DataFrame:
    """Blobs with ``ok`` and the ten typed event columns (NULL when malformed)."""
    parsed = blobs.select("blob_name", "written_at", "body", parsed_body("body").alias("_v"))
    ok = is_object(F.col("_v"))
    return parsed.select(
        "blob_name", "written_at", "body", ok.alias("ok"),
        *[F.when(ok, c).alias(name) for c, name in zip(event_columns(F.col("_v")), EVENT_COLUMNS, strict=True)],
    )


def malformed_blobs(blobs: DataFrame) -> DataFrame:
    """Blobs whose body is not one JSON object, kept with their names for inspection."""
    return parse_blobs(blobs).where(~F.col("ok")).select("blob_name", "written_at", "body").distinct()


def events_from_blobs(blobs: DataFrame) -> DataFrame:
    """One typed event per non-NULL ``event_id`` of the well-formed blobs.

    Rows sharing an id keep the earliest-landed one. A ``min(struct)``
    aggregate does this map-side, without a window.
    """
    good = parse_blobs(blobs).where(F.col("ok") & F.col("event_id").isNotNull())
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    first = good.groupBy("event_id").agg(F.min(F.struct("written_at", *rest)).alias("_e"))
    return first.select("event_id", *[F.col("_e")[c].alias(c) for c in rest]).select(*EVENT_COLUMNS)


def log_run_summary(events: DataFrame) -> DataFrame:
    """One row per run: tenant, event and failure counts, outcome, span and total duration."""
    failed = F.count_if(F.col("status") == FAILED)
    return (
        events.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.max("tenant_id").alias("tenant_id"),
            F.count(F.lit(1)).alias("events"),
            failed.alias("failed"),
            (failed == 0).alias("ok"),
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            F.sum("duration_seconds").alias("total_duration"),
        )
    )


#: Where the details of a load event name its source table.
SOURCE_IN_DETAILS = "(?s)source: (.*?), target: "


def load_incidents(events: DataFrame) -> DataFrame:
    """Unbroken series of failed loads of a tenant's table, and when each ended.

    An event belongs to the series numbered by the successes before it; the
    success that ends a series has that number too. Successes are counted
    within each hour and the hours then added up, so that no task has to order
    all events of a busy table.
    """
    table = ["tenant_id", "source_table"]
    loads = events.where(
        (F.col("event_type") == EVENT_TYPE_LOAD) & F.col("status").isin(SUCCESS, FAILED) & F.col("tenant_id").isNotNull()
        & F.col("event_time").isNotNull() & F.col("details").rlike(SOURCE_IN_DETAILS)
    ).select("event_id", "tenant_id", F.regexp_extract("details", SOURCE_IN_DETAILS, 1).alias("source_table"), "event_time",
             "message", (F.col("status") == SUCCESS).alias("ok"), F.date_trunc("hour", "event_time").alias("hour"))
    earlier_hours = Window.partitionBy(*table).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = loads.groupBy(*table, "hour").agg(F.count_if("ok").alias("n"))
    hours = hours.select(*table, "hour", F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("before_hour"))
    earlier = Window.partitionBy(*table, "hour").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = F.coalesce(F.count_if("ok").over(earlier), F.lit(0))
    numbered = loads.withColumn("in_hour", in_hour).join(hours, [*table, "hour"])
    failed = F.when(~F.col("ok"), F.struct("event_time", "event_id", "message"))
    series = numbered.groupBy(*table, (F.col("before_hour") + F.col("in_hour")).alias("series")).agg(
        F.min(failed).alias("first"), F.max(failed).alias("last"), F.count(failed).alias("failures"),
        F.max(F.when(F.col("ok"), F.col("event_time"))).alias("recovered_at"),
    )
    return series.where("failures > 0").select(
        F.col("first.event_id").alias("first_event_id"), *table, F.col("first.event_time").alias("opened_at"), "failures",
        F.col("last.message").alias("last_message"), "recovered_at")


#: Load duration above which a load breaks the service level (seconds).
SLA_LIMIT_SECONDS = 60.0


def log_sla_report(events: DataFrame, limit_seconds: float = SLA_LIMIT_SECONDS) -> DataFrame:
    """Per tenant and UTC day: loads, runs, success rate and duration percentiles.

    Percentiles are exact, interpolated linearly between closest ranks.
    """
    loads = events.where((F.col("event_type") == EVENT_TYPE_LOAD) & F.col("tenant_id").isNotNull())
    d = F.col("duration_seconds")
    return loads.groupBy("tenant_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("run_id").alias("runs"),
        (F.count_if(F.col("status") == SUCCESS) / F.count(F.lit(1))).alias("success_rate"),
        F.percentile(d, [0.5, 0.95]).alias("percentiles"),
        F.max(d).alias("max_duration"),
        F.count_if(d > limit_seconds).alias("over_limit"),
    ).select("tenant_id", "day", "events", "runs", "success_rate", F.get("percentiles", F.lit(0)).alias("p50"),
             F.get("percentiles", F.lit(1)).alias("p95"), "max_duration", "over_limit")


def log_failure_report(events: DataFrame) -> DataFrame:
    """Failures per tenant and component, with the latest failure's message."""
    return (
        events.where(F.col("status") == FAILED)
        .groupBy("tenant_id", "component")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("event_time").alias("first_failure"),
            F.max("event_time").alias("last_failure"),
            F.max_by("message", F.struct("event_time", "event_id")).alias("last_message"),
        )
    )


#: Rank accuracy of approximate percentiles: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def log_duration_quantiles_approx(events: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 load durations per tenant (mergeable sketch)."""
    loads = events.where(
        (F.col("event_type") == EVENT_TYPE_LOAD) & F.col("tenant_id").isNotNull() & F.col("duration_seconds").isNotNull()
    )
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return loads.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "tenant_id", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


PAYLOAD = ("run_id", "tenant_id", "event_type", "component", "details", "status", "message", "duration_seconds")


def log_retry_duplicates(events: DataFrame) -> DataFrame:
    """Payloads logged under two or more event ids (NULL equal to NULL)."""
    return (
        events.groupBy(*PAYLOAD)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
        .where(F.col("copies") > 1)
        .select("run_id", "tenant_id", "event_type", "details", "status", "copies", "first_time", "last_time")
    )


def blob_event_day(blob_name: Column) -> Column:
    """The event day named by the first three segments (``yyyy/MM/dd``) of a blob name."""
    parts = F.split(blob_name, "/")
    text = F.concat_ws("-", F.element_at(parts, 1), F.element_at(parts, 2), F.element_at(parts, 3))
    return F.try_to_date(text, "yyyy-MM-dd")


def log_late_blobs(blobs: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct blobs landed and those a day or more after their event day."""
    landed = blobs.select("blob_name", utc_date("written_at").alias("landed"), blob_event_day(F.col("blob_name")).alias("_ev"))
    once = landed.select("blob_name", "landed", (F.col("_ev") < F.col("landed")).alias("_late")).distinct()
    return once.groupBy("landed").agg(
        F.count(F.lit(1)).alias("blobs"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).alias("late"),
    )
