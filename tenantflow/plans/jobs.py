"""The daily run of one tenant: load its drops, check them, merge them into its Gold tables.

What is loaded and merged follows the table mapping. Each finished stage leaves a
mark in the run's home folder, so a run that stopped goes on with the next stage;
the stage it stopped in is done again, which changes nothing that it had done.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators import quality as q
from tenantflow.operators.silver import to_silver
from tenantflow.plans.gold import LAST_DAY
from tenantflow.plans.gold_tables import OUTCOMES, MappedTable, mapped_tables, merge_mapped, stage
from tenantflow.plans.inputs import gold_products, now_utc, table
from tenantflow.plans.silver import load_table
from tenantflow.schemas import DAY, DQ_RESULTS, TENANT
from tenantflow.session import work_dir
from tenantflow.sources.gold import read_runs
from tenantflow.sources.silver import path_exists, read_silver
from tenantflow.sources.tables import read_table
from tenantflow.sources.versions import file_system


def resolve_tenant(spark: SparkSession, root: str, tenant: str) -> DataFrame:
    """The tenant's registry row; an unknown tenant is an error (exact id match)."""
    row = table(spark, root, "tenant_info").where(F.col("TenantId") == tenant)
    if row.isEmpty():
        raise ValueError(f"tenant {tenant!r} is not in the registry")
    return row


def once(spark: SparkSession, mark: str, work: Callable[[], object]) -> None:
    """Do ``work`` unless its mark is there, then leave the mark."""
    if not path_exists(spark, mark):
        work()
        path, files = file_system(spark, mark)
        files.create(path, False).close()


def tenant_daily_run(spark: SparkSession, root: str, tenant: str = "tenant7", day: date = LAST_DAY, home: str | None = None,
                     now: datetime | None = None) -> DataFrame:
    """Run one tenant's day end to end; return a row per stage: ``tenant_id``, ``stage``, ``rows`` and ``detail``.

    ``home`` holds the tenant's Silver and Gold tables and the marks of finished
    stages; days add to it. It defaults to a new folder, where the tenant's
    products start from the given dimension. Failed data quality rules are
    recorded and don't stop the run. A source without a drop that day loads nothing.
    """
    resolve_tenant(spark, root, tenant)
    home, run_now, run_id = home or work_dir(spark, f"daily-{tenant}"), now or now_utc(), f"{tenant}-{day:%Y%m%d}"
    marks, quality = f"{home}/finished/{run_id}", f"{home}/data_quality_results/{run_id}"
    tables = [mapped for mapped in mapped_tables(spark, root) if mapped.tenants is None or tenant in mapped.tenants]

    def load(mapped: MappedTable) -> None:
        drop = read_table(spark, root, f"bronze_{mapped.source}").where((F.col(TENANT) == tenant) & (F.col(DAY) == f"{day:%Y%m%d}"))
        if not drop.isEmpty():
            load_table(spark, drop, f"{home}/{mapped.silver}", table_name=mapped.silver, source=mapped.source, now=run_now,
                       run_id=run_id, log_path=f"{home}/log_events", tenant=tenant)

    def silver(mapped: MappedTable) -> DataFrame:
        """The tenant's rows of all days loaded so far."""
        path, schema = f"{home}/{mapped.silver}", to_silver(read_table(spark, root, f"bronze_{mapped.source}"), run_now).schema
        return read_silver(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def merge(mapped: MappedTable) -> None:
        staged = stage(silver(mapped), mapped, f"{work_dir(spark, 'staging')}/{mapped.staging}")
        products = gold_products(spark, root).where(F.col(TENANT) == tenant)
        merge_mapped(spark, mapped, staged, products, f"{home}/{mapped.name}", day)

    def check() -> None:
        entities = {mapped.source: silver(mapped) for mapped in tables}
        tenants = spark.createDataFrame([(tenant,)], f"{TENANT} STRING")
        results = q.dq_run(entities, table(spark, root, "dq_rules"), tenants, run_id, run_now)
        results.select(*DQ_RESULTS.fieldNames()).write.mode("overwrite").parquet(quality)

    for mapped in tables:
        once(spark, f"{marks}/load-{mapped.silver}", lambda mapped=mapped: load(mapped))
    once(spark, f"{marks}/quality", check)
    for mapped in tables:
        once(spark, f"{marks}/merge-{mapped.name}", lambda mapped=mapped: merge(mapped))

    def told(name: str, df: DataFrame, rows: F.Column, detail: F.Column) -> DataFrame:
        return df.agg(rows.cast("long").alias("rows"), detail.alias("detail")).select(
            F.lit(tenant).alias(TENANT), F.lit(name).alias("stage"), F.coalesce("rows", F.lit(0)).alias("rows"), "detail")

    number = F.count(F.lit(1))
    loads = [told(f"load {mapped.silver}", silver(mapped).where(F.col(DAY) == F.lit(day)), number,
                  F.lit(f"rows of {day}")) for mapped in tables]
    checks = told("quality", spark.read.schema(DQ_RESULTS).parquet(quality), number, F.format_string("%d rules failed", F.count_if(F.col("status") == "FAILED")))
    merges = [told(f"merge {mapped.name}", read_runs(spark, f"{home}/{mapped.name}", OUTCOMES, last=True), F.sum("active_rows"),
                   F.max(F.when(F.col("refused"), F.lit("refused: a row is beyond the Gold limits")).otherwise(
                       F.format_string("%d opened, %d versioned, %d overwritten", "opened", "versioned", "overwritten")))) for mapped in tables]
    return reduce(DataFrame.unionByName, [*loads, checks, *merges])
