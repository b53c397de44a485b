"""Staging operators: type conversion, latest row per key, Gold contract check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructType

from tenantflow.functions.columns import parse_day, text_length
from tenantflow.operators.silver import latest_per_key
from tenantflow.schemas import (
    DAY,
    GOLD_PRODUCTS_NOT_NULL,
    PRODUCT_TEXT_LIMITS,
    STAGING_PRODUCTS,
    TENANT,
)

#: Tie-break order of staged product rows: newest drop, then the largest values.
PRODUCT_LATEST_ORDER = (DAY, "list_price", "cost_price", "category_id", "product_name", "brand")


def staging_type_conversion(
    df: DataFrame,
    schema: StructType = STAGING_PRODUCTS,
    limits: Mapping[str, int] = PRODUCT_TEXT_LIMITS,
) -> DataFrame:
    """Convert columns by name to the staging types; text is cut to its limit.

    Columns are matched by name, not position. Booleans are not converted to
    numbers. A ``yyyyMMdd`` text day becomes a DATE. NULLs stay NULL and
    nothing is trimmed.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in source_types:
            raise ValueError(f"staging column {field.name!r} is missing from the source")
        src = source_types[field.name]
        c = F.col(field.name)
        if isinstance(src, BooleanType) and isinstance(field.dataType, NumericType):
            raise TypeError(f"column {field.name!r} is BOOLEAN and cannot be staged as a number")
        if isinstance(field.dataType, DateType) and isinstance(src, StringType):
            c = parse_day(c, field.name)
        elif src != field.dataType:
            c = c.cast(field.dataType)
        if field.name in limits:
            c = F.substring(c, 1, limits[field.name])
        cols.append(c.alias(field.name))
    return df.select(*cols)


def staging_latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (TENANT, "product_id"),
    order: Sequence[str] = PRODUCT_LATEST_ORDER,
) -> DataFrame:
    """Newest staged row per tenant and key; NULL keys are dropped.

    Ties on the drop day go to the largest values in ``order`` (NULL lowest,
    text in binary order).
    """
    return latest_per_key(df, keys, order)


def contract_violations(
    not_null: Sequence[str] = GOLD_PRODUCTS_NOT_NULL,
    limits: Mapping[str, int] = PRODUCT_TEXT_LIMITS,
) -> list[tuple[str, Column]]:
    """``(violation, condition)`` pairs for the Gold NOT NULL and length limits."""
    checks: list[tuple[str, Column]] = [(f"{c} null", F.col(c).isNull()) for c in not_null]
    checks += [(f"{c} length", text_length(c) > n) for c, n in limits.items()]
    return checks


def breaks_contract(
    not_null: Sequence[str] = GOLD_PRODUCTS_NOT_NULL,
    limits: Mapping[str, int] = PRODUCT_TEXT_LIMITS,
) -> Column:
    """True for a row that breaks any Gold limit."""
    out = F.lit(False)
    for _, cond in contract_violations(not_null, limits):
        out = out | F.coalesce(cond, F.lit(False))
    return out


def gold_contract_check(
    staged: DataFrame,
    not_null: Sequence[str] = GOLD_PRODUCTS_NOT_NULL,
    limits: Mapping[str, int] = PRODUCT_TEXT_LIMITS,
) -> DataFrame:
    """Rows breaking each Gold limit, per tenant; zero counts are left out.

    One aggregation counts every limit in a single scan (partial aggregation
    map-side); the per-limit columns are then unpivoted.
    """
    checks = contract_violations(not_null, limits)
    counts = staged.groupBy(TENANT).agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, cond) in enumerate(checks)]
    )
    pairs = F.array(*[F.struct(F.lit(name).alias("violation"), F.col(f"v{i}").alias("rows")) for i, (name, _) in enumerate(checks)])
    return (
        counts.select(TENANT, F.inline(pairs))
        .where(F.col("rows") > 0)
        .select(TENANT, "violation", "rows")
    )


def refused_tenants(staged: DataFrame, **limits) -> DataFrame:
    """Tenants with at least one staged row that breaks the Gold contract."""
    return staged.where(breaks_contract(**limits)).select(TENANT).distinct()
