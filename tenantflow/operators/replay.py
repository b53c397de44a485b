"""Replaying many days of staged rows into a dimension in one pass.

Applying day after day with one merge per day shuffles the dimension once
per day. Per key the days are independent of other keys, and the sequence of
merges reduces to comparisons with the previous day's staged row:

* day 1 opens a version when the key has no active row or any active row
  differs in a tracked Type 2 column; a later day opens one when its tracked
  Type 2 values differ from the previous staged day's (after any day the
  active values equal that day's staged values);
* a version (or the initial active rows, before the first opening) takes all
  Type 1 columns from a day whose tracked Type 1 values differ from the
  previous day's; the opening day sets them too;
* a version closes on the next opening day.

So one window over the staged rows per key, one aggregate per version and one
join of the initial active rows give the same dimension as the day-by-day
merges, with a single shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.functions.columns import differs
from tenantflow.operators.mapping import ScdSpec
from tenantflow.schemas import DAY, OPEN_END, TENANT

VALID_FROM, VALID_TO, IS_ACTIVE = "valid_from", "valid_to", "is_active"


def _all_equal(spec_cols: tuple[str, ...], prefix: str) -> Column:
    """All initial active rows of the key equal the staged row in ``spec_cols`` (NULL-safe)."""
    out = F.lit(True)
    for c in spec_cols:
        n, nulls, lo, hi = (F.col(f"{prefix}n"), F.col(f"{prefix}nulls_{c}"), F.col(f"{prefix}min_{c}"), F.col(f"{prefix}max_{c}"))
        same = F.when(F.col(c).isNull(), nulls == n).otherwise((nulls == 0) & (lo == F.col(c)) & (hi == F.col(c)))
        out = out & same
    return out


def replay_days(dim: DataFrame, staged: DataFrame, spec: ScdSpec, day_col: str = "as_of") -> DataFrame:
    """The dimension after merging each day's staged rows in day order.

    ``staged`` holds at most one row per (tenant, key, ``day_col``); a day's
    merge runs with ``as_of`` equal to that day. Expired rows and keys
    without staged rows pass through untouched.
    """
    keys = [TENANT, *spec.keys]
    t2, t1 = list(spec.tracked_type2), list(spec.tracked_type1)
    active = dim.where(F.coalesce(F.col(IS_ACTIVE), F.lit(False)))
    history = dim.where(~F.coalesce(F.col(IS_ACTIVE), F.lit(False)))

    # Per key, how the initial active rows compare: count, NULLs, min and max of each tracked Type 2 column.
    a_stats = active.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("a_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"a_nulls_{c}") for c in t2],
        *[F.min(c).alias(f"a_min_{c}") for c in t2],
        *[F.max(c).alias(f"a_max_{c}") for c in t2],
    )
    w = Window.partitionBy(*keys).orderBy(day_col)
    s = staged.join(a_stats, keys, "left")
    prev_t2 = [F.lag(c).over(w) for c in t2]
    prev_t1 = [F.lag(c).over(w) for c in t1]
    step = F.row_number().over(w)
    first_open = F.coalesce(F.col("a_n"), F.lit(0)).eqNullSafe(0) | ~_all_equal(tuple(t2), "a_")
    s = s.select(
        "*",
        step.alias("_step"),
        F.when(step == 1, first_open).otherwise(differs([F.col(c) for c in t2], prev_t2)).alias("_open"),
        F.when(step == 1, F.lit(False)).otherwise(differs([F.col(c) for c in t1], prev_t1)).alias("_t1"),
    )
    s = s.select(
        "*",
        F.sum(F.col("_open").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_g"),
        F.min(F.when(F.col("_open"), F.col(day_col))).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_next_open"),
    )
    type1 = list(spec.type1)
    values = [c for c in spec.columns if c not in spec.keys]
    t1_struct = F.struct(*[F.col(c) for c in type1])
    setter = F.col("_open") | F.col("_t1")

    # One row per opened version: values of its opening day, Type 1 of its latest setting day.
    opened = s.where(F.col("_g") > 0).groupBy(*keys, "_g").agg(
        F.min_by(F.struct(*[F.col(c) for c in values], F.col(DAY), F.col(day_col).alias("_from"), F.col("_next_open")), F.col(day_col)).alias("_o"),
        F.max_by(t1_struct, F.when(setter, F.col(day_col))).alias("_t1v"),
    )
    version_cols = []
    for f in dim.schema.fields:
        name = f.name
        if name in keys:
            c = F.col(name)
        elif name in type1:
            c = F.col("_t1v")[name]
        elif name in values or name == DAY:
            c = F.col("_o")[name]
        elif name == VALID_FROM:
            c = F.col("_o")["_from"]
        elif name == VALID_TO:
            c = F.coalesce(F.col("_o")["_next_open"], F.lit(OPEN_END).cast("date"))
        elif name == IS_ACTIVE:
            c = F.col("_o")["_next_open"].isNull()
        else:
            c = F.lit(None)
        version_cols.append(c.cast(f.dataType).alias(name))
    versions = opened.select(*version_cols)

    # Initial active rows of keys with staged rows: Type 1 updates before the first opening, then closed.
    pre = s.groupBy(*keys).agg(
        F.min(F.when(F.col("_open"), F.col(day_col))).alias("_close"),
        F.count_if(F.col("_g") == 0).alias("_pre_n"),
        F.max_by(F.struct(*[F.col(c) for c in type1]), F.when((F.col("_g") == 0), F.col(day_col))).alias("_last"),
        F.max_by(t1_struct, F.when((F.col("_g") == 0) & F.col("_t1"), F.col(day_col))).alias("_ow"),
        F.max_by(F.struct(*[F.col(c) for c in type1]), F.when(F.col("_step") == 1, F.col(day_col))).alias("_s1"),
    )
    a = active.join(pre, keys, "left")
    touched = F.col("_pre_n").isNotNull()
    step1_differs = differs([F.col(c) for c in t1], [F.col("_s1")[c] for c in t1])
    a_cols = []
    for f in dim.schema.fields:
        name = f.name
        c = F.col(name)
        if name in type1:
            from_days = F.when(F.col("_ow").isNotNull(), F.col("_ow")[name]).when(step1_differs, F.col("_s1")[name]).otherwise(c)
            # After the first staged day the tracked Type 1 values equal the latest staged day's.
            if name in t1:
                from_days = F.col("_last")[name]
            c = F.when(touched & (F.col("_pre_n") > 0), from_days).otherwise(c)
        elif name == VALID_TO:
            c = F.when(F.col("_close").isNotNull(), F.col("_close")).otherwise(c)
        elif name == IS_ACTIVE:
            c = F.when(F.col("_close").isNotNull(), F.lit(False)).otherwise(c)
        a_cols.append(c.cast(f.dataType).alias(name))
    initial = a.select(*a_cols)
    return history.unionByName(initial).unionByName(versions)
