"""Data quality jobs and reports over the Silver tables and the DQ history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators import quality as q
from tenantflow.operators.mapping import flag
from tenantflow.plans.inputs import bronze_orders, now_utc, silver_orders, silver_products, table
from tenantflow.schemas import DAY, DQ_RESULTS, TENANT
from tenantflow.session import work_dir

#: Allowed order statuses.
ORDER_STATUSES = "O, F, P"


def active_tenant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Registry tenants with ``IsActive`` true, as ``tenant_id``."""
    return table(spark, root, "tenant_info").where(flag("IsActive")).select(F.col("TenantId").alias(TENANT))


def dq_run(spark: SparkSession, root: str, run_id: str | None = None, event_time: datetime | None = None) -> DataFrame:
    """Evaluate all active rules for every active tenant and append the results.

    Returns the run's result rows, read back from the DQ results table.
    """
    now = event_time or now_utc()
    run = run_id or f"dq-{now:%Y%m%dT%H%M%S}"
    entities = {"orders": silver_orders(spark, root), "products": silver_products(spark, root)}
    results = q.dq_run(entities, table(spark, root, "dq_rules"), active_tenant_ids(spark, root), run, now)
    path = work_dir(spark, "data_quality_results")
    q.append_dq_results(results, path)
    return spark.read.schema(DQ_RESULTS).parquet(path).where(F.col("runId") == run)


def dq_failing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of active tenants that break active rules, for the tenants to repair."""
    rules = q.active_rules(table(spark, root, "dq_rules"))
    tenants = active_tenant_ids(spark, root)

    def failing(entity: str, rows: DataFrame, id_column: str) -> DataFrame:
        own = [r for r in rules if r.entity_name == entity]
        found = q.dq_failing_rows(rows.join(tenants, TENANT, "left_semi"), own, id_column)
        return found.select(F.lit(entity).alias("entity_name"), TENANT, DAY, "row_id", "broken")

    return failing("orders", silver_orders(spark, root), "order_id").unionByName(
        failing("products", silver_products(spark, root), "product_id"))


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Silver order rows with a NULL ``customer_id``, per tenant."""
    return q.dq_not_null(silver_orders(spark, root), "customer_id")


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """``order_id`` values found in more than one Silver row, per tenant."""
    return q.dq_unique(silver_orders(spark, root), "order_id")


def dq_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Silver order rows whose status is not one of O, F, P, per tenant."""
    return q.dq_allowed_values(silver_orders(spark, root), "status", ORDER_STATUSES)


def dq_active_rules(spark: SparkSession, root: str) -> DataFrame:
    """Entities with rules and their active rules."""
    return q.dq_active_rules(table(spark, root, "dq_rules"))


def dq_rules_lint(spark: SparkSession, root: str) -> DataFrame:
    """Active rules that cannot be evaluated as written."""
    return q.dq_rules_lint(table(spark, root, "dq_rules"))


def dq_history(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate and failure totals of the DQ history."""
    return q.dq_history(table(spark, root, "dq_results"))


def dq_gate(spark: SparkSession, root: str) -> DataFrame:
    """Active tenants held back from Gold by their latest DQ run."""
    return q.dq_gate(table(spark, root, "dq_results"), active_tenant_ids(spark, root))


#: Sketch sizes: log2 of the HLL register count. 2^14 registers give about
#: 0.8% standard error, 2^12 about 1.6%.
UNIQUE_SKETCH_LG_K = 14
CUSTOMER_SKETCH_LG_K = 12


def dq_unique_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct order ids per tenant (HLL sketch).

    Sketches merge map-side, so the shuffle carries one small sketch per
    tenant and task, however skewed the tenants are.
    """
    rows = silver_orders(spark, root)
    return rows.groupBy(TENANT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", UNIQUE_SKETCH_LG_K)).alias("distinct_ids"),
    )


def tenant_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct customers per tenant and drop day (HLL sketch)."""
    rows = bronze_orders(spark, root)
    return rows.groupBy(TENANT, DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_LG_K)).alias("customers"),
    )
