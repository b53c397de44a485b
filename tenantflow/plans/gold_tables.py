"""Merges into lasting Gold tables that readers open under one name.

Each run merges staged rows into the current version and publishes the next one
only when all of it is written, with what it did to each tenant. A run that
fails, or a tenant that is refused, leaves the rows as they were, and running
again over the same rows changes none.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from tenantflow.functions.columns import parse_day
from tenantflow.operators import scd
from tenantflow.operators.history import REPAIRED, repaired_history
from tenantflow.operators.mapping import PRODUCT_SPEC, ScdSpec, column_mapping_project as project_columns, flag, spec_from_mapping
from tenantflow.operators.silver import latest_per_key
from tenantflow.operators.staging import PRODUCT_LATEST_ORDER, breaks_contract
from tenantflow.plans.gold import FIRST_DAY, LAST_DAY, PRODUCTS_TARGET, RUN_DATE, day_range
from tenantflow.plans.inputs import gold_products, silver_products, table
from tenantflow.schemas import DAY, GOLD_PRODUCTS, TENANT
from tenantflow.session import work_dir
from tenantflow.sources.gold import publish_gold, read_gold, read_runs
from tenantflow.sources.silver import path_exists
from tenantflow.sources.tables import read_table
from tenantflow.sources.versions import current_version

#: Which of a key's rows of one day is staged, by source table: the one with the largest of these values.
STAGED_FIRST = {"orders": ("amount",), "products": PRODUCT_LATEST_ORDER[1:]}

#: What a run did to a tenant, and with the day of the run.
OUTCOMES = (StructType().add(TENANT, "string").add("opened", "long").add("versioned", "long").add("overwritten", "long")
            .add("refused", "boolean").add("active_rows", "long"))
RUN_HISTORY = StructType([StructField("run_day", DateType()), *OUTCOMES.fields])


@dataclass(frozen=True)
class GoldTable:
    """A Gold table and how staged rows merge into it."""

    path: str
    schema: StructType
    spec: ScdSpec


#: Marks the staged rows of a tenant that has a row beyond the limits of its Gold table.
REFUSED = "refused"


def judged(staged: DataFrame, beyond: Column, *by: str) -> DataFrame:
    """Mark all staged rows that share ``by`` with one that is ``beyond`` the limits."""
    refused = staged.where(beyond).select(*by).distinct().withColumn(REFUSED, F.lit(True))
    return staged.join(refused, list(by), "left").select(*staged.columns, F.coalesce(REFUSED, F.lit(False)).alias(REFUSED))


def start_gold(spark: SparkSession, gold: GoldTable, rows: DataFrame) -> None:
    """Give a Gold table its first version; one that has a version stays as it is."""
    if current_version(spark, gold.path).number:
        return
    marked = rows.select(*gold.schema.fieldNames()).withColumn(scd.CHANGE, F.lit(None).cast("string"))
    publish_gold(spark, gold.path, marked, lambda _: spark.createDataFrame([], OUTCOMES))


def merge_into_gold(spark: SparkSession, gold: GoldTable, staged: DataFrame, as_of: date, **labels: object) -> None:
    """Merge one judged row per key into the current version and publish the next.

    A refused tenant keeps its rows; rows without a key are left out.
    ``labels`` mark the run's outcomes.
    """
    accepted = staged.where(~F.col(REFUSED)).drop(REFUSED).dropna(subset=[TENANT, *gold.spec.keys])
    active = read_gold(spark, gold.path, gold.schema, history=False)
    publish_gold(
        spark, gold.path, scd.scd_apply_marked(active, accepted, gold.spec, as_of),
        lambda written: scd.merge_outcomes(written, staged.groupBy(TENANT).agg(F.max(REFUSED).alias(REFUSED)), gold.spec).select(
            *[F.lit(value).alias(name) for name, value in labels.items()], *OUTCOMES.fieldNames()))


# -- all mapped tables --------------------------------------------------------


@dataclass(frozen=True)
class MappedTable:
    """What the mappings say of one Gold table; ``tenants`` is None if all tenants merge."""

    name: str
    silver: str
    staging: str
    source: str
    tenants: list[str] | None
    spec: ScdSpec


def mapped_tables(spark: SparkSession, root: str) -> list[MappedTable]:
    """The Gold tables of active mappings whose source has landed.

    Mappings are read and checked before any table is merged: a Gold table
    without a key column or with two sources is an error.
    """
    columns = table(spark, root, "column_mapping").where("source_column is not null and target_column is not null")
    rows = table(spark, root, "table_mapping").where(flag("is_active")).groupBy("gold_table").agg(
        F.collect_set("source_table").alias("sources"), F.max("staging_gold_table").alias("staging"), F.max("silver_table").alias("silver"),
        F.max(F.col(TENANT).isNull()).alias("everyone"), F.collect_set(TENANT).alias("tenants"))
    found = []
    for row in rows.orderBy("gold_table").collect():
        if len(row.sources) != 1:
            raise ValueError(f"Gold table {row.gold_table!r} has {len(row.sources)} sources")
        source = row.sources[0]
        if path_exists(spark, f"{root}/bronze_{source}.parquet"):
            found.append(MappedTable(row.gold_table, row.silver or f"silver_{source}", row.staging or f"staging_{row.gold_table}", source,
                                     None if row.everyone else row.tenants, spec_from_mapping(columns, row.gold_table)))
    return found


def stage(rows: DataFrame, mapped: MappedTable, path: str) -> DataFrame:
    """Write the newest row of each key under its mapped names, by tenant and judged; return what was written.

    Rows without a key are staged as one more key, to be judged by the merge.
    """
    first, spec = STAGED_FIRST.get(mapped.source, ()), mapped.spec
    keys = [source for source, target in zip(spec.sources, spec.columns, strict=True) if target in spec.keys]
    needed = dict.fromkeys([*spec.sources, *first, TENANT, DAY])
    newest = latest_per_key(rows.select(*needed), [TENANT, *keys], [DAY, *(name for name in first if name not in keys)], drop_null_keys=False)
    beyond = breaks_contract() if mapped.name == PRODUCTS_TARGET else F.lit(False)
    staged = judged(project_columns(newest, spec), beyond, TENANT)
    staged.hint("rebalance", TENANT).write.partitionBy(TENANT).parquet(path)
    return rows.sparkSession.read.schema(staged.schema).parquet(path).select(*staged.columns)


def merge_mapped(spark: SparkSession, mapped: MappedTable, staged: DataFrame, products: DataFrame, path: str, as_of: date) -> DataFrame:
    """Merge staged rows into the Gold table at ``path``; return what that did to each tenant.

    A new table starts empty, that of products as ``products``.
    """
    if mapped.name == PRODUCTS_TARGET:
        gold = GoldTable(path, GOLD_PRODUCTS, mapped.spec)
        start_gold(spark, gold, products)
    else:
        empty = scd.empty_dimension(spark, StructType([StructField(f.name, f.dataType) for f in staged.drop(REFUSED).schema]))
        gold = GoldTable(path, empty.schema, mapped.spec)
        start_gold(spark, gold, empty)
    merge_into_gold(spark, gold, staged, as_of, run_day=as_of)
    return read_runs(spark, path, OUTCOMES, last=True)


def silver_to_gold(spark: SparkSession, root: str, as_of: date = RUN_DATE, gold_root: str | None = None) -> DataFrame:
    """Merge the rows of every mapped source into its Gold table; return what that did to each tenant.

    ``gold_root`` holds the lasting Gold tables by name and defaults to a new
    folder, where ``gold_dim_products`` starts as the given product dimension
    and others start empty. Exact repeats can't change a key's newest row, so
    the drops are read as they are.
    """
    home, staging = gold_root or work_dir(spark, "gold"), work_dir(spark, "staging")
    registered = table(spark, root, "tenant_info").select(F.col("TenantId").alias(TENANT)).distinct()
    parts = []
    for mapped in mapped_tables(spark, root):
        tenants = registered if mapped.tenants is None else registered.where(F.col(TENANT).isin(mapped.tenants))
        rows = read_table(spark, root, f"bronze_{mapped.source}").withColumn(DAY, parse_day(DAY)).join(tenants, TENANT, "left_semi")
        staged = stage(rows, mapped, f"{staging}/{mapped.staging}")
        done = merge_mapped(spark, mapped, staged, gold_products(spark, root), f"{home}/{mapped.name}", as_of)
        parts.append(done.select(F.lit(mapped.name).alias("gold_table"), TENANT, "opened", "versioned", "overwritten", "refused"))
    return reduce(DataFrame.unionByName, parts)


# -- one product dimension, published daily -----------------------------------


def publish_days(spark: SparkSession, root: str, path: str, first: date, last: date) -> GoldTable:
    """Merge each day's product drops into the Gold table at ``path``, one version a day.

    Days that the table's run history holds are done and are skipped, so a
    stopped series goes on where it ended.
    """
    gold = GoldTable(path, GOLD_PRODUCTS, PRODUCT_SPEC)
    start_gold(spark, gold, gold_products(spark, root))
    done = {row.run_day for row in read_runs(spark, path, RUN_HISTORY).select("run_day").distinct().collect()}
    rows = silver_products(spark, root).where(F.col(DAY).between(F.lit(first), F.lit(last)))
    newest = latest_per_key(rows, [TENANT, "product_id", DAY], PRODUCT_LATEST_ORDER[1:], drop_null_keys=False)
    staging = work_dir(spark, "staging")
    newest = judged(newest, breaks_contract(), TENANT, DAY)
    newest.hint("rebalance", DAY).write.partitionBy(DAY).parquet(staging)
    staged = spark.read.schema(newest.schema).parquet(staging)
    for day in day_range(first, last):
        if day not in done:
            merge_into_gold(spark, gold, staged.where(F.col(DAY) == F.lit(day)), day, run_day=day)
    return gold


def gold_publish_history(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Publish the product dimension once a day; return what each run did to each tenant."""
    gold = publish_days(spark, root, work_dir(spark, "gold") + "/gold_dim_products", first, last)
    return read_runs(spark, gold.path, RUN_HISTORY)


def gold_replay_daily_contract_check(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """The product dimension after one merge a day that refuses tenants with rows beyond the Gold limits."""
    gold = publish_days(spark, root, work_dir(spark, "gold") + "/gold_dim_products", first, last)
    return read_gold(spark, gold.path, GOLD_PRODUCTS)


# -- repair -------------------------------------------------------------------

#: What a repair did to a tenant.
REPAIRS = StructType().add(TENANT, "string").add("repaired_keys", "long").add("active_rows", "long")


def repair_gold_products(spark: SparkSession, path: str) -> None:
    """Repair the history of the product table at ``path`` and publish it as the next version.

    Until all of it is written, readers see the version before.
    """
    def outcomes(written: DataFrame) -> DataFrame:
        keys = written.groupBy(TENANT, "product_id").agg(F.max(REPAIRED).alias(REPAIRED), F.count_if("is_active").alias("active"))
        return keys.groupBy(TENANT).agg(F.count_if(REPAIRED).alias("repaired_keys"), F.sum("active").alias("active_rows"))

    publish_gold(spark, path, repaired_history(read_gold(spark, path, GOLD_PRODUCTS)), outcomes, replace=True)


def repaired_products(spark: SparkSession, path: str) -> DataFrame:
    """The products whose history the last repair changed."""
    marked = StructType([*GOLD_PRODUCTS.fields, StructField(REPAIRED, BooleanType())])
    return read_gold(spark, path, marked).where(REPAIRED).select(TENANT, "product_id").distinct()


def gold_history_repair(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Give every product one active version and a history without overlaps or gaps; return the repaired dimension.

    ``path`` holds the lasting table and defaults to a new one that starts as the given dimension.
    """
    target = path or work_dir(spark, "gold") + "/gold_dim_products"
    start_gold(spark, GoldTable(target, GOLD_PRODUCTS, PRODUCT_SPEC), gold_products(spark, root))
    repair_gold_products(spark, target)
    return read_gold(spark, target, GOLD_PRODUCTS)
