"""Bronze -> Silver loads and reports over the Silver orders."""

from __future__ import annotations

import time
import warnings
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.functions.columns import parse_day, utc_date, utc_day_start
from tenantflow.operators import silver as s
from tenantflow.operators import telemetry as t
from tenantflow.operators.mapping import flag
from tenantflow.plans.inputs import bronze_orders, bronze_products, now_utc, silver_orders, table
from tenantflow.schemas import BRONZE_ORDERS, DAY, ORDER_FIELDS, SILVER_ORDERS, SILVER_PRODUCTS, TENANT
from tenantflow.session import work_dir
from tenantflow.sources import bronze as landing
from tenantflow.sources.logs import log_json_sink
from tenantflow.sources.paths import slice_path
from tenantflow.sources.silver import path_exists, read_silver, silver_partition_overwrite, silver_schema_merge, write_slices
from tenantflow.sources.tables import read_table

FIRST_DAY, LAST_DAY = date(2026, 5, 1), date(2026, 5, 28)


# -- row operators as reports -------------------------------------------------


def ingestion_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct drop day of the order drops as a DATE and ISO text."""
    return s.ingestion_date_parse(bronze_orders(spark, root))


def audit_columns(
    spark: SparkSession,
    root: str,
    tenant: str = "tenant7",
    day: date = date(2026, 5, 1),
    now: datetime = datetime(2026, 5, 1, 6, 0, 0),
) -> DataFrame:
    """Stamp one product drop with its tenant, load time and day."""
    drop = bronze_products(spark, root).where((F.col(TENANT) == tenant) & (F.col(DAY) == f"{day:%Y%m%d}"))
    return s.audit_columns(drop, tenant, day, _utc(now))


def _utc(now: datetime) -> datetime:
    from datetime import timezone

    return now if now.tzinfo else now.replace(tzinfo=timezone.utc)


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Product drop rows with exact repeats within a drop kept once."""
    return s.dedup_exact(bronze_products(spark, root))


def tenant_scan(spark: SparkSession, root: str, tenant: str = "007") -> DataFrame:
    """One tenant's Silver orders of all days (exact tenant id match).

    The tenant filter is on a grouping column of the de-duplication, so
    Catalyst pushes it below the aggregate into the scan.
    """
    rows = silver_orders(spark, root).where(F.col(TENANT) == tenant)
    return rows.select(*ORDER_FIELDS.fieldNames(), TENANT, DAY)


# -- loads --------------------------------------------------------------------


def _load_table(spark: SparkSession, bronze: DataFrame, path: str, now: datetime, delivered: DataFrame | None) -> DataFrame:
    """Write the Silver rows of ``bronze`` slice by slice; return the slices written with row counts."""
    rows = silver_schema_merge(spark, s.to_silver(bronze, now), path)
    write_slices(rows, path)
    filled = bronze.select(TENANT, DAY).distinct().checkpoint()
    if delivered is not None:
        for drop in delivered.join(filled, [TENANT, DAY], "left_anti").collect():
            silver_partition_overwrite(rows.limit(0), path, drop[TENANT], datetime.strptime(drop[DAY], "%Y%m%d").date())
    slice_schema = StructType([rows.schema[TENANT], rows.schema[DAY]])
    folders = [slice_path(path, [(TENANT, drop[TENANT]), (DAY, drop.day)])
               for drop in filled.select(TENANT, F.to_date(DAY, "yyyyMMdd").cast("string").alias("day")).collect()]
    written = spark.read.schema(slice_schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], slice_schema)
    return written.groupBy(TENANT, DAY).agg(F.count(F.lit(1)).alias("row_count"))


def _log_load(spark: SparkSession, table_name: str, source: str, run_id: str, tenant: str | None,
              seconds: float, error: str | None, log_path: str) -> None:
    outcome = spark.range(1).select(
        F.lit(tenant).cast("string").alias(TENANT), F.lit(None).cast("string").alias(DAY), F.lit(run_id).alias("run_id"),
        F.lit(source).alias("source_table"), F.lit(table_name).alias("target_table"),
        F.lit(None).cast("string").alias("warehouse_id"), F.lit(error is None).alias("ok"),
        F.lit(error).cast("string").alias("error"), F.lit(seconds).alias("duration_seconds"),
    )
    stamped = t.load_events(outcome).select(
        F.sha2(F.concat_ws("|", "run_id", F.lit(table_name)), 256).alias("event_id"),
        "run_id", TENANT, "event_type", "component", "details", "status", "message", "duration_seconds",
        F.current_timestamp().alias("event_time"),
    )
    try:
        log_json_sink(spark, stamped, log_path)
    except Exception as err:
        warnings.warn(f"the load of {table_name} could not be logged: {err}", stacklevel=3)


def load_table(spark: SparkSession, bronze: DataFrame, path: str, *, table_name: str, source: str,
               now: datetime, run_id: str, log_path: str, tenant: str | None = None,
               delivered: DataFrame | None = None) -> DataFrame:
    """Load one Bronze table into its Silver table and log one event for the load.

    Returns the slices written with their row counts. A failure is logged as
    FAILED and re-raised; logging never changes a load's outcome. ``tenant``
    is set on the event when the load covers one tenant only. Slices of
    ``delivered`` (tenant and day text) for which ``bronze`` has no rows are emptied.
    """
    started = time.monotonic()
    try:
        slices = _load_table(spark, bronze, path, now, delivered).checkpoint()
    except Exception as err:
        _log_load(spark, table_name, source, run_id, tenant, time.monotonic() - started, str(err), log_path)
        raise
    _log_load(spark, table_name, source, run_id, tenant, time.monotonic() - started, None, log_path)
    return slices


def _silver_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Silver table this run wrote, with its known schema (no footer merge)."""
    return read_silver(spark, path, schema).select(*schema.fieldNames())


def bronze_to_silver_orders(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Load every order drop into the Silver orders table; return the table."""
    out = work_dir(spark, "silver")
    run_now = now or now_utc()
    load_table(spark, bronze_orders(spark, root), f"{out}/silver_orders", table_name="orders", source="orders",
               now=run_now, run_id=f"load-{run_now:%Y%m%dT%H%M%S}", log_path=f"{out}/log_events")
    return _silver_read(spark, f"{out}/silver_orders", SILVER_ORDERS)


def bronze_to_silver_products(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Load every product drop into the Silver products table; return the table."""
    out = work_dir(spark, "silver")
    run_now = now or now_utc()
    load_table(spark, bronze_products(spark, root), f"{out}/silver_products", table_name="products", source="products",
               now=run_now, run_id=f"load-{run_now:%Y%m%dT%H%M%S}", log_path=f"{out}/log_events")
    return _silver_read(spark, f"{out}/silver_products", SILVER_PRODUCTS)


def csv_drops_to_silver(spark: SparkSession, drops: str, table_path: str, log_path: str, now: datetime | None = None) -> DataFrame:
    """Load the order CSV files landed under ``drops`` into the Silver table at ``table_path``; return the table.

    Headers may differ between files. Each drop replaces its slice, one without
    records empties it, and a column that is new to the table widens it.
    """
    run_now = now or now_utc()
    load_table(spark, landing.read_landing(spark, drops, ORDER_FIELDS), table_path, table_name="orders", source="orders",
               now=run_now, run_id=f"load-{run_now:%Y%m%dT%H%M%S}", log_path=log_path,
               delivered=landing.landed_slices(spark, drops))
    return read_silver(spark, table_path)


def _table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether any drop has landed; a table that is there but can't be read is an error, not an absence."""
    return path_exists(spark, f"{root}/{name}.parquet")


def bronze_to_silver(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Mapping-driven load: each active table mapping's drops into its Silver table.

    Several mappings of one Silver table load it once; a source with no
    drops loads nothing. Returns one row per slice written with its rows.
    """
    mappings = (
        table(spark, root, "table_mapping").where(flag("is_active"))
        .select("source_table", "silver_table").distinct().orderBy("silver_table", "source_table").collect()
    )
    out = work_dir(spark, "silver")
    run_now = now or now_utc()
    run_id = f"load-{run_now:%Y%m%dT%H%M%S}"
    loaded: dict[str, str] = {}
    for m in mappings:
        src = f"bronze_{m.source_table}"
        if m.silver_table in loaded or not _table_exists(spark, root, src):
            continue
        loaded[m.silver_table] = src
    parts = []
    for silver_table, src in loaded.items():
        path = f"{out}/{silver_table}"
        slices = load_table(spark, read_table(spark, root, src), path, table_name=silver_table,
                            source=src.removeprefix("bronze_"), now=run_now, run_id=run_id, log_path=f"{out}/log_events")
        parts.append(slices.select(F.lit(silver_table).alias("silver_table"), TENANT, DAY, "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


#: Days that a backfill loads and records together.
DAYS_PER_COMMIT = 7


def backfill(spark: SparkSession, bronze: DataFrame, path: str, days: list[date], now: datetime, *, job: str) -> list[date]:
    """Load ``days`` into the Silver table at ``path``, resuming ``job`` after a stop.

    Finished days are recorded per job, so a restart under the same name skips
    them and a new job loads every day again, as corrected drops need. Slices
    are replaced as a whole: days interrupted between their write and their
    record are simply loaded again. Returns the days loaded by this call.
    """
    progress = f"{path}/_backfill/{job}"
    record = "day DATE, finished_at TIMESTAMP"
    done = {r.day for r in spark.read.schema(record).parquet(progress).collect()} if path_exists(spark, progress) else set()
    todo = [d for d in days if d not in done]
    for at in range(0, len(todo), DAYS_PER_COMMIT):
        part = todo[at : at + DAYS_PER_COMMIT]
        rows = s.to_silver(bronze.where(F.col(DAY).isin([f"{d:%Y%m%d}" for d in part])), now)
        write_slices(silver_schema_merge(spark, rows, path), path)
        spark.createDataFrame([(d, now) for d in part], record).write.mode("append").parquet(progress)
    return todo


def silver_backfill(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY,
                    now: datetime | None = None) -> DataFrame:
    """Backfill the Silver orders for ``first``..``last``; return the table."""
    from tenantflow.plans.gold import day_range

    path = f"{work_dir(spark, 'silver')}/silver_orders"
    run_now = now or now_utc()
    backfill(spark, bronze_orders(spark, root), path, day_range(first, last), run_now, job=f"{run_now:%Y%m%dT%H%M%S}")
    return _silver_read(spark, path, SILVER_ORDERS)


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw order rows as CSV by tenant and day, twice; read them back."""
    path = work_dir(spark, "landing_orders")
    rows = bronze_orders(spark, root)
    landing.bronze_landing(rows, path)
    landing.bronze_landing(rows, path)
    return landing.read_landing(spark, path, ORDER_FIELDS).select(*BRONZE_ORDERS.fieldNames())


# -- incremental loads --------------------------------------------------------

INCREMENTAL_CUTOFF = date(2026, 5, 21)


def incremental_load(spark: SparkSession, root: str, cutoff: date = INCREMENTAL_CUTOFF) -> DataFrame:
    """Orders arriving after ``cutoff`` above each tenant's high-water mark.

    The orders mapping decides the strategy: a tenant's own mapping overrides
    the global one, FULL takes every row, INCREMENTAL only rows whose watermark
    column exceeds the tenant's maximum in the loaded rows. Marks and overrides
    are one row per tenant and joined as tables.
    """
    maps = table(spark, root, "table_mapping").where(flag("is_active") & (F.col("source_table") == "orders"))
    general = maps.where("tenant_id is null").select("load_strategy").collect()
    if len(general) != 1:
        raise ValueError("expected exactly one active global orders mapping")
    incremental = maps.where("load_strategy = 'INCREMENTAL'")
    watermarks = [r[0] for r in incremental.select("watermark_column").distinct().collect()]
    incoming = silver_orders(spark, root).where(F.col(DAY) > F.lit(cutoff))
    cols = ["order_id", TENANT, DAY, "order_ts", "status", "amount"]
    if not watermarks:
        return incoming.select(*cols)
    if len(watermarks) > 1:
        raise ValueError(f"expected one watermark column for orders, found {watermarks}")
    wm = watermarks[0]
    # Repeats cannot change a maximum, so the marks come from the raw drops.
    marks = bronze_orders(spark, root).where(F.col(DAY) <= f"{cutoff:%Y%m%d}").groupBy(TENANT).agg(F.max(wm).alias("_mark"))
    own = maps.where("tenant_id is not null").groupBy(TENANT).agg(F.max(F.col("load_strategy") == "FULL").alias("_full"))
    full = F.coalesce(F.col("_full"), F.lit(general[0].load_strategy == "FULL"))
    keep = full | F.col("_mark").isNull() | (F.col(wm) > F.col("_mark"))
    return incoming.join(marks, TENANT, "left").join(own, TENANT, "left").where(keep).select(*cols)


# -- reports over Silver orders ----------------------------------------------

ORDER_LATEST = (DAY, "amount", "status")


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of each (tenant, order): newest drop, then the largest amount and status.

    Exact repeats cannot change the latest row, so the drops are read as they
    are, without their long notes.
    """
    rows = bronze_orders(spark, root).select("order_id", "customer_id", "status", "amount", "currency", "order_ts", TENANT,
                                             parse_day(DAY).alias(DAY))
    return s.latest_per_key(rows, [TENANT, "order_id"], list(ORDER_LATEST))


def silver_orders_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every order across all drops."""
    return current_orders(spark, root).select(TENANT, "order_id", DAY, "status", "amount", "customer_id")


def tenant_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and completed orders per tenant and UTC order day, from current order states."""
    cur = current_orders(spark, root)
    return cur.groupBy(TENANT, utc_date("order_ts").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
        F.count_if(F.col("status") == "F").alias("completed"),
    )


#: An order is late when placed before the start of this many days before its drop day.
LATE_AFTER_DAYS = 2


def silver_late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders reaching Silver well after they were placed, per tenant and drop day."""
    rows = silver_orders(spark, root)
    late = F.col("order_ts") < utc_day_start(F.date_sub(F.col(DAY), LATE_AFTER_DAYS))
    lag = F.datediff(F.col(DAY), utc_date("order_ts"))
    return (
        rows.groupBy(TENANT, DAY)
        .agg(F.count_if(late).alias("late_rows"), F.max(lag).cast("int").alias("max_lag_days"))
        .where(F.col("late_rows") > 0)
    )


def silver_load_gaps(spark: SparkSession, root: str, last: date = LAST_DAY) -> DataFrame:
    """Days without an order drop for active tenants, from their first drop to ``last``.

    Active tenants that never sent a drop get one row with a NULL day.
    """
    tenants = table(spark, root, "tenant_info").where(flag("IsActive")).select(F.col("TenantId").alias(TENANT)).distinct()
    drops = bronze_orders(spark, root).select(TENANT, F.to_date(DAY, "yyyyMMdd").alias("day")).distinct()
    firsts = drops.groupBy(TENANT).agg(F.min("day").alias("first"))
    active_firsts = firsts.join(tenants, TENANT, "left_semi")
    calendar = active_firsts.where(F.col("first") <= F.lit(last)).select(TENANT, F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    gaps = calendar.join(drops, [TENANT, "day"], "left_anti")
    silent = tenants.join(firsts, TENANT, "left_anti").select(TENANT, F.lit(None).cast("date").alias("day"))
    return gaps.unionByName(silent)


def silver_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrive more than once with differing status or amount."""
    rows = bronze_orders(spark, root).where(F.col("order_id").isNotNull())
    rows = rows.select(TENANT, "order_id", "status", "amount", parse_day(DAY).alias(DAY)).distinct()
    return (
        rows.groupBy(TENANT, "order_id")
        .agg(
            F.countDistinct(F.struct("status", "amount")).alias("versions"),
            F.countDistinct(DAY).alias("drops"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .where(F.col("versions") > 1)
    )


