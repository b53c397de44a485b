"""Mapping tables: column roles, renaming projection, per-tenant copies, lint.

Mapping tables are metadata: a few rows per entity. Only they are collected
to the driver, to build Column expressions; data rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.schemas import DAY, TENANT


def flag(name: str) -> Column:
    """A BIT-like flag column; NULL counts as false."""
    return F.coalesce(F.col(name), F.lit(False))


def active_column_mapping(mapping: DataFrame, target: str | None = None) -> DataFrame:
    """Active column-mapping rows, optionally of one target table."""
    rows = mapping.where(flag("is_active"))
    if target is not None:
        rows = rows.where(F.col("target_table") == target)
    return rows


def scd_column_roles(mapping: DataFrame) -> DataFrame:
    """Key, Type 1, tracked Type 1 and tracked Type 2 columns per target table.

    A column with both SCD flags is Type 2. Lists are sorted; ``has_key`` is
    false for a target that cannot be merged.
    """
    t1 = flag("is_scd_type1") & ~flag("is_scd_type2")
    t2 = flag("is_scd_type2")
    tracked = flag("track_changes")

    def listed(cond: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(cond, F.col("target_column"))))

    return (
        active_column_mapping(mapping)
        .groupBy("target_table")
        .agg(
            listed(flag("is_primary_key")).alias("key_columns"),
            listed(t1).alias("type1_columns"),
            listed(t1 & tracked).alias("tracked_type1"),
            listed(t2 & tracked).alias("tracked_type2"),
        )
        .withColumn("has_key", F.size("key_columns") > 0)
    )


@dataclass(frozen=True)
class ScdSpec:
    """Column roles of one dimension, by target column name.

    ``columns`` lists every mapped target column in mapping order;
    ``sources`` the source column (or SQL expression) of each.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    type1: tuple[str, ...]
    tracked_type1: tuple[str, ...]
    tracked_type2: tuple[str, ...]
    sources: tuple[str, ...] = ()
    transforms: tuple[str | None, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)


#: Roles of the Gold product dimension.
PRODUCT_SPEC = ScdSpec(
    keys=("product_id",),
    columns=("product_id", "category_id", "cost_price", "list_price", "product_name", "brand"),
    type1=("brand", "product_name"),
    tracked_type1=("product_name",),
    tracked_type2=("category_id", "cost_price", "list_price"),
    sources=("product_id", "category_id", "cost_price", "list_price", "product_name", "brand"),
    transforms=(None, None, None, None, None, None),
)


def spec_from_mapping(mapping: DataFrame, target: str) -> ScdSpec:
    """Build the ``ScdSpec`` of ``target`` from the column mapping.

    Raises ``ValueError`` when the target has no active rows or no key.
    """
    rows = (
        active_column_mapping(mapping, target)
        .select(
            "column_map_id", "source_column", "target_column", "transformation_logic",
            flag("is_primary_key").alias("pk"),
            (flag("is_scd_type1") & ~flag("is_scd_type2")).alias("t1"),
            flag("is_scd_type2").alias("t2"),
            flag("track_changes").alias("tracked"),
        )
        .orderBy("column_map_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"no active column mapping for target {target!r}")
    targets = [r.target_column for r in rows]
    if len(set(targets)) != len(targets):
        raise ValueError(f"target {target!r} maps a column twice")
    keys = tuple(r.target_column for r in rows if r.pk)
    if not keys:
        raise ValueError(f"target {target!r} has no key column and cannot be merged")
    return ScdSpec(
        keys=keys,
        columns=tuple(targets),
        type1=tuple(sorted(r.target_column for r in rows if r.t1)),
        tracked_type1=tuple(sorted(r.target_column for r in rows if r.t1 and r.tracked)),
        tracked_type2=tuple(sorted(r.target_column for r in rows if r.t2 and r.tracked)),
        sources=tuple(r.source_column for r in rows),
        transforms=tuple(r.transformation_logic for r in rows),
    )


def column_mapping_project(df: DataFrame, spec: ScdSpec, *, transforms: bool = False) -> DataFrame:
    """Mapped source columns under their target names, plus tenant and day.

    With ``transforms`` each column's SQL expression (when set) computes the
    target value; otherwise the source column is copied.
    """
    cols = []
    for src, dst, logic in zip(spec.sources, spec.columns, spec.transforms or [None] * len(spec.columns), strict=True):
        if src not in df.columns:
            raise ValueError(f"mapped source column {src!r} is not in the data")
        expr = F.expr(logic) if (transforms and logic) else F.col(src)
        cols.append(expr.alias(dst))
    return df.select(*cols, F.col(TENANT), F.col(DAY))


def mapping_sync(table_mapping: DataFrame, tenants: DataFrame) -> DataFrame:
    """Each active, undeleted tenant's own copy of the active table mappings.

    A mapping with a tenant applies to that tenant only and replaces, for it,
    the global mappings of the same source table. Global mappings are
    metadata: they are collected once and attached to every tenant row as a
    literal array, so no join pairs tenants with mappings.
    """
    active = tenants.where(flag("IsActive") & ~flag("DeletionFlag")).select(F.col("TenantId"))
    maps = table_mapping.where(flag("is_active"))
    cols = ["table_map_id", "source_table", "silver_table", "gold_table", "load_strategy", "watermark_column"]
    specific = maps.where(F.col("tenant_id").isNotNull()).join(
        active, F.col("tenant_id") == F.col("TenantId"), "inner"
    ).select("TenantId", *cols)
    global_rows = maps.where(F.col("tenant_id").isNull()).select(*cols).orderBy("table_map_id").collect()
    if not global_rows:
        return specific
    literal = F.array(*[
        F.struct(*[F.lit(r[c]).cast("string").alias(c) for c in cols]) for r in global_rows
    ])
    general = active.select("TenantId", F.inline(literal))
    overridden = general.join(specific.select("TenantId", "source_table").distinct(), ["TenantId", "source_table"], "left_anti")
    return overridden.unionByName(specific).select("TenantId", *cols)


def mapping_lint(table_mapping: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """Findings that would stop a load or merge.

    ``no_key``: a target with no key column; ``duplicate_target``: a target
    column mapped twice; ``orphan``: a column row of no active table mapping;
    ``inactive_table``: an inactive table mapping.
    """
    cols = active_column_mapping(column_mapping)
    no_key = (
        cols.groupBy("target_table")
        .agg(F.count_if(flag("is_primary_key")).alias("keys"))
        .where(F.col("keys") == 0)
        .select(F.lit("no_key").alias("check"), F.col("target_table").alias("object"))
    )
    dup = (
        cols.groupBy("target_table", "target_column")
        .count()
        .where(F.col("count") > 1)
        .select(F.lit("duplicate_target").alias("check"), F.concat_ws(".", "target_table", "target_column").alias("object"))
    )
    active_maps = table_mapping.where(flag("is_active")).select("table_map_id")
    orphan = cols.join(active_maps, "table_map_id", "left_anti").select(
        F.lit("orphan").alias("check"), F.col("table_map_id").alias("object")
    )
    inactive = table_mapping.where(~flag("is_active")).select(
        F.lit("inactive_table").alias("check"), F.col("table_map_id").alias("object")
    )
    return no_key.unionByName(dup).unionByName(orphan).unionByName(inactive).distinct()


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Small-table helper: first row per key by ``order`` (metadata only)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
