"""Tenant registry and configuration tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.operators.mapping import flag
from tenantflow.operators.silver import latest_per_key
from tenantflow.schemas import TENANT, TENANT_INFO


def tenant_records(requests: DataFrame, today: date) -> DataFrame:
    """Registry records of provisioning requests: names, lifecycle defaults, audit dates."""
    tid = F.col("TenantId")
    day = F.lit(today).cast("date")
    return requests.select(
        tid,
        F.col("TenantName"),
        F.concat(F.lit("ws_"), tid).alias("WorkspaceName"),
        F.concat(F.lit("dw_"), tid).alias("WarehouseName"),
        F.lit(True).alias("IsActive"),
        F.lit(False).alias("DeletionFlag"),
        day.alias("DateCreated"),
        day.alias("LastUpdate"),
        F.col("request_id"),
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """One request per tenant: the latest ``requested_at``, ties to the largest ``request_id``."""
    return latest_per_key(requests, ["TenantId"], ["requested_at", "request_id"])


def tenant_upsert(registry: DataFrame, requests: DataFrame, today: date) -> DataFrame:
    """Upsert the latest request of each tenant into the registry.

    A known tenant keeps ``DateCreated``, ``WorkspaceId`` and ``WarehouseId``
    and takes every other column from the request, NULLs included (no
    ``coalesce``); a new tenant is created today. Rows without a request stay.
    Written as a full outer join with presence markers, so it works for any
    registry size.
    """
    src = latest_requests(requests)
    rec = tenant_records(src, today).join(
        src.select("TenantId", "CapacityId", "ConnectionId", "ConnectionString", "CreatedBy"), "TenantId"
    )
    t = registry.select(*TENANT_INFO.fieldNames()).withColumn("_t", F.lit(True))
    s = rec.select(
        "TenantId", "TenantName", "CapacityId", "ConnectionId", "WorkspaceName", "ConnectionString",
        "WarehouseName", "CreatedBy", "IsActive", "DeletionFlag", "LastUpdate", "DateCreated",
    )
    s = s.select(*[F.col(c).alias(f"s_{c}") if c != "TenantId" else F.col(c) for c in s.columns]).withColumn("_s", F.lit(True))
    j = t.join(s, "TenantId", "full_outer")
    has_s = F.coalesce(F.col("_s"), F.lit(False))
    has_t = F.coalesce(F.col("_t"), F.lit(False))
    kept = {"WorkspaceId", "WarehouseId", "DateCreated"}
    cols: list[Column] = []
    for f in TENANT_INFO.fields:
        name = f.name
        if name == "TenantId":
            c = F.col(name)
        elif name in kept:
            fresh = F.col("s_DateCreated") if name == "DateCreated" else F.lit(None)
            c = F.when(has_t, F.col(name)).otherwise(fresh)
        else:
            c = F.when(has_s, F.col(f"s_{name}")).otherwise(F.col(name))
        cols.append(c.cast(f.dataType).alias(name))
    return j.select(*cols)


def tenant_resolve(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Each (tenant, day) of ``rows`` with its row count and Gold destination.

    Rows are counted first, so only one row per slice meets the registry;
    ``IsActive`` is ignored and ids match exactly.
    """
    slices = rows.groupBy(TENANT, "ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
    reg = registry.select(
        F.col("TenantId").alias(TENANT), "WarehouseName", "WarehouseId", "ConnectionString", F.lit(True).alias("_known")
    )
    return slices.join(reg, TENANT, "left").select(
        TENANT, "ingestion_date", "rows", "WarehouseName", "WarehouseId", "ConnectionString",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def ordered_rank(df: DataFrame, column: str, partitions: int = 8) -> DataFrame:
    """Position from 1 of each row in ``column`` order (ties broken arbitrarily).

    A global ``row_number`` window would pull every row into one task;
    instead rows are range-partitioned, numbered within each partition, and
    shifted by the row counts of the partitions before it (one small count
    per partition reaches the driver).
    """
    ranged = df.repartitionByRange(partitions, F.col(column)).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for p in sorted(counts):
        offsets[p] = total
        total += counts[p]
    offset = F.lit(0)
    for p, off in offsets.items():
        offset = F.when(F.col("_part") == p, F.lit(off)).otherwise(offset)
    w = Window.partitionBy("_part").orderBy(F.col(column))
    return ranged.withColumn("rank", (F.row_number().over(w) + offset).cast("int")).drop("_part")


def active_tenants(registry: DataFrame) -> DataFrame:
    """Active, undeleted tenants in ``TenantId`` order with their rank; none is an error."""
    active = registry.where(flag("IsActive") & ~flag("DeletionFlag")).select("TenantId", "WarehouseName")
    ranked = ordered_rank(active, "TenantId")
    if ranked.isEmpty():
        raise ValueError("the registry has no active tenant")
    return ranked.select("rank", "TenantId", "WarehouseName").orderBy("rank")


def config_lookup(config: DataFrame, env: str) -> DataFrame:
    """One value per key for ``env`` (exact match): the greatest non-empty value.

    ``missing`` is true when every value of the key is NULL or empty.
    """
    rows = config.where(F.col("Environment") == env)
    value = F.max(F.nullif(F.col("config_value"), F.lit("")))
    return rows.groupBy("config_key").agg(value.alias("value")).withColumn("missing", F.col("value").isNull())


def config_value(config: DataFrame, key: str, env: str) -> str:
    """The value of ``key`` for ``env``; a missing or empty value is an error."""
    hit = config_lookup(config.where(F.col("config_key") == key), env).collect()
    if not hit or hit[0]["value"] is None:
        raise KeyError(f"config key {key!r} has no value for environment {env!r}")
    return hit[0]["value"]


def config_pivot(config: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per environment with a column per key: the greatest value, NULLs ignored."""
    return (
        config.where(F.col("Environment").isNotNull())
        .groupBy("Environment")
        .pivot("config_key", list(keys))
        .agg(F.max("config_value"))
        .select("Environment", *keys)
    )
