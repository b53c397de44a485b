"""Bronze -> Silver row operators: parse the drop day, stamp, de-duplicate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from tenantflow.functions.columns import parse_day
from tenantflow.schemas import DAY, LOADED_AT, TENANT


def ingestion_date_parse(df: DataFrame, column: str = DAY) -> DataFrame:
    """Distinct drop days of ``column`` with the DATE they name and its ISO text.

    A blank value or one that is not a ``yyyyMMdd`` day raises when the
    result is computed.
    """
    days = df.select(column).distinct()
    parsed = parse_day(column, column)
    return days.select(
        F.col(column).alias(DAY),
        parsed.alias("day"),
        F.date_format(parsed, "yyyy-MM-dd").alias("day_iso"),
    )


def audit_columns(df: DataFrame, tenant: str, day: date, now: datetime) -> DataFrame:
    """Stamp rows of one drop with its tenant, day and load time.

    Columns of the same names are replaced, not duplicated, and the audit
    columns come last.
    """
    body = [c for c in df.columns if c not in (TENANT, DAY, LOADED_AT)]
    return df.select(
        *body,
        F.lit(tenant).cast("string").alias(TENANT),
        F.lit(now).cast("timestamp").alias(LOADED_AT),
        F.lit(day).cast("date").alias(DAY),
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column.

    Tenant and day are columns, so equal rows of different drops survive.
    Rows are shuffled before they are compared, so a task remembers those of
    one shuffle partition, not those of a whole file split as well. Floating
    point columns don't place rows: grouping takes 0.0 and -0.0 as equal, and
    would shuffle rows placed by them again.
    """
    placing = [f.name for f in df.schema if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, FractionalType)]
    return (df.repartition(*placing) if placing else df).dropDuplicates()


def to_silver(bronze: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Silver rows of Bronze drops: exact repeats per drop kept once, day parsed.

    With ``now`` the rows also get ``ingestion_timestamp``. De-duplicating the
    raw text before parsing is equivalent (the parse is one-to-one) and
    cheaper.
    """
    body = [c for c in bronze.columns if c not in (TENANT, DAY)]
    rows = dedup_exact(bronze.select(*body, TENANT, DAY))
    cols: list[Column | str] = [*body, TENANT, parse_day(DAY).alias(DAY)]
    if now is not None:
        stamp = now if isinstance(now, Column) else F.lit(now)
        cols.append(stamp.cast("timestamp").alias(LOADED_AT))
    return rows.select(*cols)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending, NULL lowest).

    Written as a hash aggregate of ``max(struct(order..., rest...))`` rather
    than a ``row_number`` window: the aggregate combines map-side, so a hot
    key never lands whole in one task. Remaining columns break full ties, so
    the pick is deterministic.
    """
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in (*order, *rest)]).select(*df.columns)
