"""Gold jobs and reports: staging, the SCD merge and dimension checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tenantflow.operators import scd
from tenantflow.operators.replay import replay_days
from tenantflow.operators.mapping import (
    PRODUCT_SPEC,
    column_mapping_project as project_columns,
    flag,
    scd_column_roles as roles_of,
    spec_from_mapping,
)
from tenantflow.operators.silver import latest_per_key
from tenantflow.operators.staging import (
    gold_contract_check as contract_check,
    staging_latest_per_key as latest_staged,
    staging_type_conversion as to_staging_types,
)
from tenantflow.plans.inputs import (
    bronze_products,
    gold_products,
    silver_orders,
    silver_products,
    staged_products,
    table,
)
from tenantflow.schemas import DAY, GOLD_PRODUCTS, STAGING_PRODUCTS, TENANT
from tenantflow.session import work_dir
from tenantflow.sources.gold import read_dimension, write_dimension

#: Run date of the Gold merge when none is given: the day after the last drop day.
RUN_DATE = date(2026, 5, 29)
#: Load days replayed by ``gold_replay_daily``.
FIRST_DAY, LAST_DAY = date(2026, 5, 1), date(2026, 5, 28)

PRODUCTS_TARGET = "gold_dim_products"
ORDERS_TARGET = "gold_dim_orders"


# -- staging -----------------------------------------------------------------


def staging_type_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Bronze product rows converted by name to the staging types and lengths."""
    return to_staging_types(bronze_products(spark, root))


def staging_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Newest staged product row per tenant and product."""
    return staged_products(spark, root).select(TENANT, "product_id", "category_id", "cost_price", "list_price",
                                               "product_name", "brand", DAY)


def staging_reload(spark: SparkSession, root: str, tenant: str = "tenant7") -> DataFrame:
    """Replace ``tenant``'s staging table with its Silver product rows of all days.

    The staging folder is overwritten as a whole (emptied or created first);
    the result is read back from it.
    """
    rows = silver_products(spark, root).where(F.col(TENANT) == tenant)
    staged = to_staging_types(rows, STAGING_PRODUCTS)
    path = work_dir(spark, "staging_products")
    staged.write.mode("overwrite").parquet(path)
    return spark.read.schema(STAGING_PRODUCTS).parquet(path)


def gold_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged product rows breaking each Gold NOT NULL or length limit, per tenant."""
    return contract_check(bronze_products(spark, root))


def scd_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Key and SCD column lists per target table of the column mapping."""
    return roles_of(table(spark, root, "column_mapping"))


def column_mapping_project(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders under their mapped target names, with tenant and load day."""
    spec = spec_from_mapping(table(spark, root, "column_mapping"), ORDERS_TARGET)
    return project_columns(silver_orders(spark, root), spec)


# -- dimension reads ---------------------------------------------------------


def scd_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active product versions per tenant."""
    return scd.scd_current_rows(gold_products(spark, root))


def scd_as_of_snapshot(spark: SparkSession, root: str, day: date = date(2026, 4, 1)) -> DataFrame:
    """The product dimension as it stood on ``day``."""
    return scd.scd_as_of_snapshot(gold_products(spark, root), day)


def scd_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Product keys with other than one active row or with overlapping versions."""
    return scd.scd_integrity_check(gold_products(spark, root))


# -- merge steps -------------------------------------------------------------


def _staged_for_merge(spark: SparkSession, root: str) -> DataFrame:
    return staged_products(spark, root)


def scd_detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Staged products labelled New or Changed against the active rows."""
    return scd.scd_detect_changes(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC)


def scd2_expire(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """The dimension with rows superseded by a Type 2 change closed."""
    return scd.scd2_expire(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC, as_of)


def scd2_insert_changed(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """New versions for staged products whose tracked Type 2 columns changed."""
    return scd.scd2_insert_changed(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC, as_of)


def scd_insert_new(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """First versions for staged products with no active row."""
    return scd.scd_insert_new(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC, as_of)


def scd1_update(spark: SparkSession, root: str) -> DataFrame:
    """The dimension with Type 1 columns overwritten where a tracked one changed."""
    return scd.scd1_update(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC)


def scd_preview(spark: SparkSession, root: str) -> DataFrame:
    """What a product merge would do, counted per tenant and action."""
    return scd.scd_preview(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC)


def scd_apply_plan(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """The next product dimension as a plan, validated but not written."""
    nxt, _refused = scd.scd_merge_checked(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC, as_of)
    return nxt


def scd_apply(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Validate, merge and write the next product dimension; return it read back.

    Tenants with staged rows breaking the Gold contract keep their rows.
    """
    nxt, _refused = scd.scd_merge_checked(gold_products(spark, root), _staged_for_merge(spark, root), PRODUCT_SPEC, as_of)
    version = write_dimension(nxt, work_dir(spark, "gold_dim_products"))
    return read_dimension(spark, version, GOLD_PRODUCTS)


# -- whole loads -------------------------------------------------------------


def silver_to_gold_products(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Stage each tenant's Silver products and merge them into its product dimension.

    Staging keeps the newest row per (tenant, product) including a NULL-id
    group, so a tenant sending NULL ids is refused as a whole. A tenant that
    is not in the registry has no dimension to merge into and keeps its rows.
    Staging and the tenants left out, with the reason, are written next to the
    dimension; the dimension is returned.
    """
    registered = table(spark, root, "tenant_info").select(F.col("TenantId").alias(TENANT)).distinct()
    spec = spec_from_mapping(table(spark, root, "column_mapping"), PRODUCTS_TARGET)
    rows = project_columns(silver_products(spark, root), spec)
    latest = latest_per_key(rows, [TENANT, *spec.keys], [DAY, *_tie_order(spec)], drop_null_keys=False)
    out = work_dir(spark, "gold_dim_products")
    latest.hint("rebalance", TENANT).write.partitionBy(TENANT).parquet(f"{out}/staging")
    staging = spark.read.schema(latest.schema).parquet(f"{out}/staging").select(*latest.columns)
    staged = staging.join(registered, TENANT, "left_semi")
    unknown = staging.join(registered, TENANT, "left_anti").select(TENANT).distinct()
    nxt, broken = scd.scd_merge_checked(gold_products(spark, root), staged, spec, as_of)
    refused = broken.withColumn("reason", F.lit("breaks a Gold limit")).unionByName(
        unknown.withColumn("reason", F.lit("not in the registry")))
    version = write_dimension(nxt.select(*GOLD_PRODUCTS.fieldNames()), out)
    refused.write.mode("overwrite").parquet(f"{out}/refused_tenants")
    return read_dimension(spark, version, GOLD_PRODUCTS)


def _tie_order(spec) -> list[str]:
    """Tie-break columns after the day: Type 2 (prices first), then Type 1."""
    preferred = ["list_price", "cost_price", "category_id", "product_name", "brand"]
    rest = [c for c in spec.values if c not in preferred]
    return [c for c in preferred if c in spec.values] + rest


def replay_staged(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Per day of ``first``..``last``, that day's Silver products without NULL ids, one per key."""
    rows = silver_products(spark, root).where(F.col(DAY).between(F.lit(first), F.lit(last)))
    return latest_per_key(rows, [TENANT, "product_id", DAY], list(_tie_order(PRODUCT_SPEC)))


def gold_replay_daily(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Apply each day's product drops in day order, one merge per day, from current Gold.

    Each day's source is that day's Silver rows (NULL ids dropped), one per
    key, merged with ``as_of`` equal to the day. All days are replayed in
    one pass (one shuffle on the key) rather than one merge per day.
    """
    staged = replay_staged(spark, root, first, last)
    return replay_days(gold_products(spark, root), staged, PRODUCT_SPEC, DAY).select(*GOLD_PRODUCTS.fieldNames())


def _orders_staged(spark: SparkSession, root: str, *, transforms: bool):
    spec = spec_from_mapping(table(spark, root, "column_mapping"), ORDERS_TARGET)
    rows = project_columns(silver_orders(spark, root), spec, transforms=transforms)
    amount = spec.columns[spec.sources.index("amount")] if "amount" in spec.sources else spec.values[0]
    staged = latest_per_key(rows, [TENANT, *spec.keys], [DAY, amount])
    return spec, staged


def _empty_dimension(spark: SparkSession, staged: DataFrame, spec) -> DataFrame:
    fields = [staged.schema[TENANT]] + [staged.schema[c] for c in spec.columns] + [staged.schema[DAY]]
    return scd.empty_dimension(spark, StructType([StructField(f.name, f.dataType, True) for f in fields]))


def silver_to_gold_orders(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Merge each tenant's Silver orders into an order dimension through the column mapping."""
    spec, staged = _orders_staged(spark, root, transforms=False)
    nxt = scd.scd_apply(_empty_dimension(spark, staged, spec), staged, spec, as_of)
    version = write_dimension(nxt, work_dir(spark, "gold_dim_orders"))
    return read_dimension(spark, version, nxt.schema)


def dimension_build(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    """Apply each mapped column's transform to staged orders, then merge."""
    spec, staged = _orders_staged(spark, root, transforms=True)
    nxt = scd.scd_apply(_empty_dimension(spark, staged, spec), staged, spec, as_of)
    return nxt.select(TENANT, "order_id", "order_status", "order_amount", "valid_from", "valid_to", "is_active")


#: Limits of the next Gold product schema.
ROLLOUT_TEXT_LIMIT = 60
SMALLINT_RANGE = (-32768, 32767)


def gold_schema_rollout(spark: SparkSession, root: str) -> DataFrame:
    """Fit check of every active tenant's Gold rows against the next schema.

    Rows of tenants that fit are written in the new schema (``category_id``
    as SMALLINT, shorter text, a ``margin`` column); the report has one row
    per active tenant with Gold rows.
    """
    tenants = table(spark, root, "tenant_info").where(flag("IsActive")).select(F.col("TenantId").alias(TENANT))
    dim = gold_products(spark, root).join(tenants, TENANT, "left_semi")
    fits = (
        (F.char_length("product_name") <= ROLLOUT_TEXT_LIMIT)
        & (F.char_length("brand") <= ROLLOUT_TEXT_LIMIT)
        & F.col("category_id").between(*SMALLINT_RANGE)
    )
    report = dim.groupBy(TENANT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(fits, F.lit(False))).alias("rows_fit"),
    ).withColumn("fits", F.col("rows") == F.col("rows_fit"))
    report = report.checkpoint()
    ok = report.where("fits").select(TENANT)
    rolled = dim.join(ok, TENANT, "left_semi").select(
        TENANT, "product_id", F.col("category_id").cast("smallint").alias("category_id"), "cost_price", "list_price",
        "product_name", "brand", (F.col("list_price") - F.col("cost_price")).alias("margin"),
        DAY, "valid_from", "valid_to", "is_active",
    )
    rolled.hint("rebalance", TENANT).write.mode("overwrite").partitionBy(TENANT).parquet(work_dir(spark, "gold_dim_products_v2"))
    return report.select(TENANT, "rows", "rows_fit", "fits")


def day_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]
