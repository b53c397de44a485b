"""Registry, configuration and mapping jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenantflow.operators import mapping as m
from tenantflow.operators import registry as r
from tenantflow.operators.purge import flagged_tenants, purge_tenants
from tenantflow.plans.inputs import bronze_orders, bronze_products, gold_products, silver_orders, silver_products, table
from tenantflow.schemas import TENANT_INFO
from tenantflow.session import work_dir

#: Registry date of the provisioning run when none is given.
REGISTRY_DATE = date(2026, 5, 29)
#: Config keys shown side by side per environment.
PIVOT_KEYS = ("LOG_FUNCTION_URL", "SP_ClientID", "DevOpsPipelineId", "MaxParallelTables")


def tenant_records(spark: SparkSession, root: str, today: date = REGISTRY_DATE) -> DataFrame:
    """Registry records derived from the provisioning requests."""
    return r.tenant_records(table(spark, root, "tenant_requests"), today)


def tenant_registry_upsert(spark: SparkSession, root: str, today: date = REGISTRY_DATE) -> DataFrame:
    """Upsert the requests into the registry and write it back in full; return it read back."""
    nxt = r.tenant_upsert(table(spark, root, "tenant_info"), table(spark, root, "tenant_requests"), today)
    path = work_dir(spark, "tenant_info")
    nxt.write.mode("overwrite").parquet(path)
    return spark.read.schema(TENANT_INFO).parquet(path)


def tenant_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each Bronze order slice with its row count and Gold destination."""
    return r.tenant_resolve(bronze_orders(spark, root), table(spark, root, "tenant_info"))


def active_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Active tenants in id order."""
    return r.active_tenants(table(spark, root, "tenant_info"))


def config_lookup(spark: SparkSession, root: str, env: str = "PROD") -> DataFrame:
    """One value per config key of ``env``."""
    return r.config_lookup(table(spark, root, "config"), env)


def config_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Chosen config keys side by side, one row per environment."""
    return r.config_pivot(table(spark, root, "config"), PIVOT_KEYS)


def mapping_sync(spark: SparkSession, root: str) -> DataFrame:
    """Write each active tenant's copy of the active table mappings, partitioned by tenant."""
    rows = m.mapping_sync(table(spark, root, "table_mapping"), table(spark, root, "tenant_info"))
    path = work_dir(spark, "tenant_table_mapping")
    rows.write.mode("overwrite").partitionBy("TenantId").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def mapping_lint(spark: SparkSession, root: str) -> DataFrame:
    """Mapping errors that would stop a load or merge."""
    return m.mapping_lint(table(spark, root, "table_mapping"), table(spark, root, "column_mapping"))


def tenant_purge(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw, Silver and Gold tables without tenants flagged for deletion; return what was removed of each."""
    tables = {"bronze_orders": bronze_orders(spark, root), "bronze_products": bronze_products(spark, root),
              "silver_orders": silver_orders(spark, root), "silver_products": silver_products(spark, root),
              "gold_products": gold_products(spark, root)}
    return purge_tenants(tables, flagged_tenants(table(spark, root, "tenant_info")), work_dir(spark, "purged"))
