"""Slowly changing dimensions: Type 1 and Type 2 merge of staged rows.

The merge is a pure function ``(dimension, staged) -> next dimension``.
Active rows and staged rows are unioned and windowed by (tenant, key): one
shuffle, no join, and each input row emits at most one output row. Expired
history rows bypass the shuffle entirely.

Per key, with one staged row per key:

* no active row: the staged row opens a version ``[as_of, 9999-12-31]``;
* a tracked Type 2 column differs from an active row: every active row of
  the key closes at ``as_of`` and the staged row opens a new version;
* else a tracked Type 1 column differs: that active row takes all Type 1
  columns from the staged row, in place;
* else nothing. Keys missing from the staged rows stay as they are.

Comparison is typed and NULL-safe (NULL equals NULL). A NULL key never
matches, so a staged row with a NULL key is always new.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tenantflow.functions.columns import differs
from tenantflow.operators.mapping import ScdSpec
from tenantflow.operators.staging import breaks_contract
from tenantflow.schemas import DAY, OPEN_END, TENANT

VALID_FROM, VALID_TO, IS_ACTIVE = "valid_from", "valid_to", "is_active"
_HISTORY = (VALID_FROM, VALID_TO, IS_ACTIVE)


def _is_active() -> Column:
    return F.coalesce(F.col(IS_ACTIVE), F.lit(False))


def scd_current_rows(dim: DataFrame) -> DataFrame:
    """The active rows of a dimension (a key with two active rows keeps both)."""
    return dim.where(_is_active())


def scd_as_of_snapshot(dim: DataFrame, day: date) -> DataFrame:
    """Rows valid on ``day``: ``valid_from <= day < valid_to`` (half-open)."""
    d = F.lit(day).cast("date")
    return dim.where((F.col(VALID_FROM) <= d) & (d < F.col(VALID_TO)))


def _merge_frame(dim: DataFrame, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Union of active and staged rows with the per-key flags of the merge.

    Columns: the keys, ``_t`` (active row as a struct, NULL on staged rows),
    ``_s`` (staged row), ``_s_key`` (the key's staged row, NULL on NULL
    keys), ``_has_t``, ``_t2`` and ``_t1`` (this active row differs in a
    tracked column), ``_changed`` and ``_t1_any`` (per key).
    """
    keys = [TENANT, *spec.keys]
    staged_cols = [c for c in spec.columns if c not in spec.keys] + [DAY]
    dim_rest = [c for c in dim.columns if c not in keys]
    active = scd_current_rows(dim)
    t_struct = F.struct(*[F.col(c) for c in dim_rest])
    s_struct = F.struct(*[F.col(c) for c in staged_cols])
    s_type = staged.select(s_struct.alias("s")).schema["s"].dataType
    t_type = dim.select(t_struct.alias("t")).schema["t"].dataType
    t_side = active.select(*keys, t_struct.alias("_t"), F.lit(None).cast(s_type).alias("_s"))
    s_side = staged.select(*keys, F.lit(None).cast(t_type).alias("_t"), s_struct.alias("_s"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    w = Window.partitionBy(*keys)
    first = t_side.unionByName(s_side).select(
        "*",
        F.when(~null_key, F.max("_s").over(w)).alias("_s_key"),
        (F.when(~null_key, F.max(F.col("_t").isNotNull().cast("int")).over(w)) == 1).alias("_has_t"),
    )
    is_pair = F.col("_t").isNotNull() & F.col("_s_key").isNotNull()
    t2 = is_pair & differs([F.col("_t")[c] for c in spec.tracked_type2], [F.col("_s_key")[c] for c in spec.tracked_type2])
    t1 = is_pair & differs([F.col("_t")[c] for c in spec.tracked_type1], [F.col("_s_key")[c] for c in spec.tracked_type1])
    second = first.select("*", t2.alias("_t2"), t1.alias("_t1"))
    return second.select(
        "*",
        F.coalesce(F.max(F.col("_t2").cast("int")).over(w) == 1, F.lit(False)).alias("_changed"),
        F.coalesce(F.max(F.col("_t1").cast("int")).over(w) == 1, F.lit(False)).alias("_t1_any"),
        F.coalesce(F.col("_has_t"), F.lit(False)).alias("_has_t_any"),
    )


def _new_version(dim_schema: StructType, spec: ScdSpec, as_of: date) -> list[Column]:
    """Output columns for a staged row opening a version."""
    cols = []
    for f in dim_schema.fields:
        if f.name == TENANT or f.name in spec.keys:
            c = F.col(f.name)
        elif f.name in spec.values or f.name == DAY:
            c = F.col("_s")[f.name]
        elif f.name == VALID_FROM:
            c = F.lit(as_of)
        elif f.name == VALID_TO:
            c = F.lit(OPEN_END)
        elif f.name == IS_ACTIVE:
            c = F.lit(True)
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return cols


def _target_row(dim_schema: StructType, spec: ScdSpec, as_of: date, *, close: Column, overwrite: Column) -> list[Column]:
    """Output columns for an active row: closed, Type 1 overwritten or unchanged."""
    keys = [TENANT, *spec.keys]
    cols = []
    for f in dim_schema.fields:
        if f.name in keys:
            c = F.col(f.name)
        elif f.name == VALID_TO:
            c = F.when(close, F.lit(as_of)).otherwise(F.col("_t")[f.name])
        elif f.name == IS_ACTIVE:
            c = F.when(close, F.lit(False)).otherwise(F.col("_t")[f.name])
        elif f.name in spec.type1:
            c = F.when(overwrite, F.col("_s_key")[f.name]).otherwise(F.col("_t")[f.name])
        else:
            c = F.col("_t")[f.name]
        cols.append(c.cast(f.dataType).alias(f.name))
    return cols


def _empty_like(dim: DataFrame) -> DataFrame:
    return dim.where(F.lit(False))


def _history(dim: DataFrame) -> DataFrame:
    return dim.where(~_is_active())


def scd_apply(dim: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """The next dimension after merging ``staged`` (one row per key) at ``as_of``."""
    frame = _merge_frame(dim, staged, spec)
    is_t = F.col("_t").isNotNull()
    changed = F.col("_changed")
    targets = frame.where(is_t).select(
        *_target_row(dim.schema, spec, as_of, close=changed, overwrite=~changed & F.col("_t1"))
    )
    opened = frame.where(~is_t & (~F.col("_has_t_any") | changed)).select(*_new_version(dim.schema, spec, as_of))
    return _history(dim).unionByName(targets).unionByName(opened)


#: What a merge did to a row; NULL if it stayed as it was.
CHANGE = "change"


def scd_apply_marked(active: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """``scd_apply`` on active rows alone, with what happened to each row in ``change``.

    ``opened`` is a key's first version, ``versioned`` one that follows rows now
    ``closed``, and ``overwritten`` a row with new Type 1 values. The union is
    windowed once and read once.
    """
    frame = _merge_frame(active, staged, spec)
    changed, is_t = F.col("_changed"), F.col("_t").isNotNull()
    overwrite = ~changed & F.col("_t1")
    kept = _target_row(active.schema, spec, as_of, close=changed, overwrite=overwrite)
    new = _new_version(active.schema, spec, as_of)
    change = (F.when(is_t & changed, F.lit("closed")).when(is_t & overwrite, F.lit("overwritten"))
              .when(is_t, F.lit(None)).when(changed, F.lit("versioned")).otherwise(F.lit("opened")))
    return frame.where(is_t | ~F.col("_has_t_any") | changed).select(
        *[F.when(is_t, old).otherwise(opened).alias(name) for name, old, opened in zip(active.columns, kept, new, strict=True)],
        change.alias(CHANGE))


def merge_outcomes(written: DataFrame, tenants: DataFrame, spec: ScdSpec) -> DataFrame:
    """Per tenant of ``tenants``, beside whether it was ``refused``: keys opened, versioned and overwritten, and its active rows."""
    key = F.struct(*spec.keys)
    counted = written.groupBy(TENANT).agg(
        F.count_if(F.col(CHANGE) == "opened").alias("opened"), F.count_if(F.col(CHANGE) == "versioned").alias("versioned"),
        F.count_distinct(F.when(F.col(CHANGE) == "overwritten", key)).alias("overwritten"), F.count_if(_is_active()).alias("active_rows"))
    none = F.lit(0).cast("long")
    return tenants.join(counted, TENANT, "left").select(
        TENANT, *[F.coalesce(name, none).alias(name) for name in ("opened", "versioned", "overwritten")],
        "refused", F.coalesce("active_rows", none).alias("active_rows"))


def scd_detect_changes(dim: DataFrame, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Staged rows labelled ``New`` or ``Changed``; unchanged rows are dropped."""
    frame = _merge_frame(dim, staged, spec)
    label = F.when(~F.col("_has_t_any"), F.lit("New")).when(F.col("_changed"), F.lit("Changed"))
    values = [c for c in spec.columns if c not in spec.keys]
    return (
        frame.where(F.col("_t").isNull())
        .select(TENANT, *spec.keys, *[F.col("_s")[c].alias(c) for c in values], label.alias("change_type"))
        .where(F.col("change_type").isNotNull())
    )


def scd2_expire(dim: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """The dimension with every active row of a Type 2 changed key closed at ``as_of``."""
    frame = _merge_frame(dim, staged, spec)
    targets = frame.where(F.col("_t").isNotNull()).select(
        *_target_row(dim.schema, spec, as_of, close=F.col("_changed"), overwrite=F.lit(False))
    )
    return _history(dim).unionByName(targets)


def scd2_insert_changed(dim: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """New open versions for staged rows whose tracked Type 2 columns changed."""
    frame = _merge_frame(dim, staged, spec)
    return frame.where(F.col("_t").isNull() & F.col("_has_t_any") & F.col("_changed")).select(
        *_new_version(dim.schema, spec, as_of)
    )


def scd_insert_new(dim: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date) -> DataFrame:
    """First versions for staged rows with no active row (expired-only keys included)."""
    frame = _merge_frame(dim, staged, spec)
    return frame.where(F.col("_t").isNull() & ~F.col("_has_t_any")).select(*_new_version(dim.schema, spec, as_of))


def scd1_update(dim: DataFrame, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Active rows take all Type 1 columns from the staged row when a tracked one differs.

    Dates, flags and the other columns stay; expired rows are never touched.
    """
    frame = _merge_frame(dim, staged, spec)
    targets = frame.where(F.col("_t").isNotNull()).select(
        *_target_row(dim.schema, spec, date(1970, 1, 1), close=F.lit(False), overwrite=F.col("_t1"))
    )
    return _history(dim).unionByName(targets)


def scd_preview(dim: DataFrame, staged: DataFrame, spec: ScdSpec) -> DataFrame:
    """Staged rows per tenant and action (insert, version, overwrite, skip)."""
    frame = _merge_frame(dim, staged, spec)
    action = (
        F.when(~F.col("_has_t_any"), F.lit("insert"))
        .when(F.col("_changed"), F.lit("version"))
        .when(F.col("_t1_any"), F.lit("overwrite"))
        .otherwise(F.lit("skip"))
    )
    return (
        frame.where(F.col("_t").isNull())
        .groupBy(TENANT, action.alias("action"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def scd_merge_checked(
    dim: DataFrame, staged: DataFrame, spec: ScdSpec, as_of: date, **limits
) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing merge per tenant: ``(next dimension, refused tenants)``.

    A tenant with any staged row that breaks the Gold contract keeps its
    dimension rows unchanged. The refused set has one row per tenant, so
    adaptive execution broadcasts it into the anti-join.
    """
    bad = staged.where(breaks_contract(**limits)).select(TENANT).distinct()
    accepted = staged.join(bad, TENANT, "left_anti")
    return scd_apply(dim, accepted, spec, as_of), bad


def empty_dimension(spark, spec_schema: StructType) -> DataFrame:
    """An empty dimension with ``spec_schema`` plus the history columns."""
    fields = list(spec_schema.fields)
    names = {f.name for f in fields}
    from pyspark.sql.types import BooleanType, DateType

    for name, kind in ((VALID_FROM, DateType()), (VALID_TO, DateType()), (IS_ACTIVE, BooleanType())):
        if name not in names:
            fields.append(StructField(name, kind, True))
    return spark.createDataFrame([], StructType(fields))


def scd_integrity_check(dim: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Keys with other than one active row, or overlapping versions.

    Overlaps are counted without pairing rows: after sorting a key's
    versions by ``valid_from``, a version overlaps every earlier one whose
    ``valid_to`` lies beyond its start, so a running count of open ends gives
    the number of intersecting pairs in one window pass.
    """
    k = [TENANT, *keys]
    nonempty = F.col(VALID_FROM) < F.col(VALID_TO)
    v = dim.select(*k, VALID_FROM, VALID_TO, IS_ACTIVE)
    # Pairs (a, b) intersect iff a.from < b.to and b.from < a.to (both non-empty).
    # Count, for each row b, earlier-starting rows a (a.from < b.from, or equal
    # from with a tie order) with a.to > b.from: done via an event sweep.
    starts = v.where(nonempty).select(*k, F.col(VALID_FROM).alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("end_flag"))
    ends = v.where(nonempty).select(*k, F.col(VALID_TO).alias("at"), F.lit(-1).alias("kind"), F.lit(1).alias("end_flag"))
    w = Window.partitionBy(*k).orderBy(F.col("at"), F.col("end_flag").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sweep = starts.unionByName(ends).withColumn("open_before", F.coalesce(F.sum("kind").over(w), F.lit(0)))
    overlaps = sweep.where(F.col("kind") == 1).groupBy(*k).agg(F.sum("open_before").cast("long").alias("overlaps"))
    counts = v.groupBy(*k).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(F.col(IS_ACTIVE), F.lit(False))).alias("active_rows"),
    )
    out = counts.join(overlaps, k, "left").select(
        *k, "versions", "active_rows", F.coalesce(F.col("overlaps"), F.lit(0)).cast("long").alias("overlaps")
    )
    return out.where((F.col("active_rows") != 1) | (F.col("overlaps") > 0))
