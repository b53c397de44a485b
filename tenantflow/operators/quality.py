"""Data quality rules held in a table, evaluated as Spark aggregates.

Rules are metadata (a handful of rows) and are collected to build Column
expressions. Per entity, every row rule (``NOT_NULL``, ``ALLOWED_VALUES``)
is one ``count_if`` in a single aggregation per tenant, so all of them share
one scan; each ``UNIQUE`` column adds one grouped count. Results stay
DataFrames: one row per tenant and rule.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenantflow.operators.mapping import flag
from tenantflow.schemas import DAY, TENANT

NOT_NULL, UNIQUE, ALLOWED_VALUES = "NOT_NULL", "UNIQUE", "ALLOWED_VALUES"
KNOWN_TYPES = (NOT_NULL, UNIQUE, ALLOWED_VALUES)
PASSED, FAILED = "PASSED", "FAILED"


def allowed_items(csv_list: str | None, dtype: DataType) -> Column:
    """The comma list as an array of the column's type.

    Items are trimmed; items not readable as the type are dropped. A NULL
    list is an error.
    """
    if csv_list is None:
        raise ValueError("ALLOWED_VALUES rule has no list of values")
    items = [F.lit(item.strip()).try_cast(dtype) for item in csv_list.split(",")]
    return F.array_compact(F.array(*items))


def not_allowed(c: Column, items: Column) -> Column:
    """Non-NULL value outside the list (case and blanks count)."""
    return c.isNotNull() & ~F.array_contains(items, c)


def dq_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, per tenant."""
    return df.groupBy(TENANT).agg(F.count_if(F.col(column).isNull()).alias("failed_count"))


def dq_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` found in two or more rows, per tenant (NULL is one value).

    The grouped count combines map-side, so a hot value is pre-aggregated
    before the shuffle.
    """
    per_value = df.groupBy(TENANT, column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(TENANT).agg(F.count_if(F.col("n") > 1).alias("failed_count"))


def dq_allowed_values(df: DataFrame, column: str, csv_list: str) -> DataFrame:
    """Non-NULL rows whose ``column`` is not exactly one of the trimmed list items."""
    items = allowed_items(csv_list, df.schema[column].dataType)
    return df.groupBy(TENANT).agg(F.count_if(not_allowed(F.col(column), items)).alias("failed_count"))


def active_rules(rules: DataFrame) -> list[Row]:
    """Active rule rows, in a stable order (repeats kept)."""
    cols = ["entity_name", "rule_type", "column_name", "rule_value", "severity"]
    return rules.where(flag("is_active")).select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).collect()


def _entity_counts(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Per tenant, one ``f<i>`` failure count column per rule of this entity."""
    row_aggs: list[Column] = []
    unique_cols: dict[str, list[int]] = {}
    zero: list[int] = []
    for i, r in enumerate(rules):
        if r.rule_type == NOT_NULL:
            row_aggs.append(F.count_if(F.col(r.column_name).isNull()).alias(f"f{i}"))
        elif r.rule_type == ALLOWED_VALUES:
            items = allowed_items(r.rule_value, df.schema[r.column_name].dataType)
            row_aggs.append(F.count_if(not_allowed(F.col(r.column_name), items)).alias(f"f{i}"))
        elif r.rule_type == UNIQUE:
            unique_cols.setdefault(r.column_name, []).append(i)
        else:
            zero.append(i)
    out = df.groupBy(TENANT).agg(F.count(F.lit(1)).alias("_rows"), *row_aggs)
    for column, idx in unique_cols.items():
        dup = dq_unique(df, column)
        dup = dup.select(TENANT, *[F.col("failed_count").alias(f"f{i}") for i in idx])
        out = out.join(dup, TENANT, "left")
    for i in zero:
        out = out.withColumn(f"f{i}", F.lit(0).cast("long"))
    return out


def dq_run(
    entities: Mapping[str, DataFrame],
    rules: DataFrame,
    tenants: DataFrame,
    run_id: str,
    event_time: datetime,
    *,
    prefix: str = "sales.",
    strict: bool = False,
) -> DataFrame:
    """Evaluate every active rule for every tenant of ``tenants`` (column ``tenant_id``).

    A rule on a column that its entity lacks gives no results and a warning,
    so that it doesn't keep the others from being judged; with ``strict`` it is an error.

    One result row per tenant and rule row: ``failed_count``, and ``PASSED``
    only at zero. A tenant with no rows, an entity with no data and an
    unknown rule type all pass. No active rules gives an empty result.
    """
    rule_rows = active_rules(rules)
    tenant_ids = tenants.select(TENANT).distinct()
    parts: list[DataFrame] = []
    by_entity: dict[str | None, list[Row]] = {}
    for r in rule_rows:
        if r.rule_type in KNOWN_TYPES and r.entity_name in entities and r.column_name not in entities[r.entity_name].columns:
            message = f"rule column {r.column_name!r} is not in entity {r.entity_name!r}"
            if strict:
                raise ValueError(message)
            warnings.warn(message, stacklevel=2)
            continue
        by_entity.setdefault(r.entity_name, []).append(r)
    for entity, erules in by_entity.items():
        data = entities.get(entity) if entity is not None else None
        if data is None:
            counts = tenant_ids.select(TENANT, *[F.lit(0).cast("long").alias(f"f{i}") for i in range(len(erules))])
        else:
            scoped = data.join(tenant_ids, TENANT, "left_semi")
            counts = tenant_ids.join(_entity_counts(scoped, erules), TENANT, "left")
        results = F.array(*[
            F.struct(
                F.lit(r.rule_type).cast("string").alias("rule_type"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("long").alias("failed_count"),
                F.lit(r.severity).cast("string").alias("severity"),
            )
            for i, r in enumerate(erules)
        ])
        name = F.lit(f"{prefix}{entity}") if entity is not None else F.lit(None).cast("string")
        parts.append(counts.select(F.col(TENANT).alias("tenantId"), name.alias("entity_name"), F.inline(results)))
    if not parts:
        empty = tenant_ids.where(F.lit(False))
        return empty.select(
            F.lit(run_id).alias("runId"), F.col(TENANT).alias("tenantId"), F.lit("").alias("entity_name"),
            F.lit("").alias("rule_type"), F.lit("").alias("column_name"), F.lit(0).cast("long").alias("failed_count"),
            F.lit("").alias("status"), F.lit("").alias("severity"), F.lit(event_time).cast("timestamp").alias("event_time"),
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(run_id).alias("runId"),
        "tenantId",
        "entity_name",
        "rule_type",
        "column_name",
        "failed_count",
        F.when(F.col("failed_count") == 0, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        "severity",
        F.lit(event_time).cast("timestamp").alias("event_time"),
    )


def dq_failing_rows(df: DataFrame, rules: Sequence[Row], id_column: str) -> DataFrame:
    """Each row of ``df`` that breaks a rule, with its ``id_column`` as ``row_id`` and the rules it breaks.

    ``broken`` lists ``RULE_TYPE column`` texts in code-point order. Rules that
    can't be evaluated (unknown type or column, no list) are passed over.
    Repeated values come from a grouped count that is joined back, so that a
    value held by very many rows never has to fit one task.
    """
    checks: dict[str, Column] = {}
    unique: dict[str, str] = {}
    for r in rules:
        label = f"{r.rule_type} {r.column_name}"
        if r.column_name not in df.columns:
            continue
        if r.rule_type == NOT_NULL:
            checks[label] = F.col(r.column_name).isNull()
        elif r.rule_type == ALLOWED_VALUES and r.rule_value is not None:
            bad = not_allowed(F.col(r.column_name), allowed_items(r.rule_value, df.schema[r.column_name].dataType))
            checks[label] = checks[label] | bad if label in checks else bad
        elif r.rule_type == UNIQUE:
            unique[label] = r.column_name
    rows = df.select(
        TENANT, DAY, F.col(id_column).cast("long").alias("row_id"),
        *[F.when(check, F.lit(label)).alias(label) for label, check in checks.items()],
        *[F.col(column).alias(f"value of {label}") for label, column in unique.items()],
    )
    for label in unique:
        repeated = (rows.groupBy(F.col(TENANT).alias("_tenant"), F.col(f"`value of {label}`").alias("_value"))
                    .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_tenant", "_value", F.lit(label).alias(label)))
        same = (F.col(TENANT) == F.col("_tenant")) & F.col(f"`value of {label}`").eqNullSafe(F.col("_value"))
        rows = rows.join(repeated, same, "left").drop("_tenant", "_value")
    broken = F.concat_ws(", ", *[F.col(f"`{label}`") for label in sorted([*checks, *unique])])
    return rows.select(TENANT, DAY, "row_id", broken.alias("broken")).where("broken <> ''")


def dq_active_rules(rules: DataFrame) -> DataFrame:
    """Per entity: the number of active rules and their sorted ``type:column`` list."""
    active = flag("is_active")
    text = F.concat(F.coalesce(F.col("rule_type"), F.lit("")), F.lit(":"), F.coalesce(F.col("column_name"), F.lit("")))
    return rules.groupBy("entity_name").agg(
        F.count_if(active).alias("active_rules"),
        F.concat_ws(",", F.sort_array(F.collect_list(F.when(active, text)))).alias("rule_list"),
    )


def dq_rules_lint(rules: DataFrame, entities: Sequence[str] = ("orders", "products")) -> DataFrame:
    """Active rules that cannot be evaluated as written, one row per finding."""
    cols = ["entity_name", "rule_type", "column_name", "rule_value", "severity", "is_active"]
    active = rules.where(flag("is_active"))
    unknown = active.where(~F.coalesce(F.col("rule_type").isin(*KNOWN_TYPES), F.lit(False))).withColumn("finding", F.lit("unknown_type"))
    no_list = active.where((F.col("rule_type") == ALLOWED_VALUES) & F.col("rule_value").isNull()).withColumn("finding", F.lit("no_list"))
    dup = active.groupBy(*cols).count().where(F.col("count") > 1).withColumn("finding", F.lit("duplicate"))
    no_entity = active.where(~F.coalesce(F.col("entity_name").isin(*entities), F.lit(False))).withColumn("finding", F.lit("no_entity"))
    out = None
    for part in (unknown, no_list, dup, no_entity):
        p = part.select("entity_name", "rule_type", "column_name", "finding")
        out = p if out is None else out.unionByName(p)
    return out.distinct()


def dq_history(results: DataFrame) -> DataFrame:
    """Pass rate and failure totals by tenant, entity and severity.

    Exact repeated rows (appends stored twice) count once. The last status
    is that of the latest row; on a tie FAILED wins.
    """
    rows = results.distinct()
    failed = (F.col("status") == FAILED).cast("int")
    return rows.groupBy("tenantId", "entity_name", "severity").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == PASSED).alias("passed"),
        (F.count_if(F.col("status") == PASSED) / F.count(F.lit(1))).alias("pass_rate"),
        F.sum("failed_count").cast("long").alias("failed_total"),
        F.countDistinct("runId").alias("runs"),
        F.max_by("status", F.struct(F.col("event_time"), F.coalesce(failed, F.lit(0)))).alias("last_status"),
    )


#: Failure limits per severity for the Gold gate; other severities are unlimited.
GATE_LIMITS = {"HIGH": 0, "MEDIUM": 10}


def latest_dq_run(results: DataFrame) -> DataFrame:
    """The results of each tenant's latest run, exact repeats once.

    That is the ``runId`` holding the greatest ``event_time``, ties to the largest ``runId``.
    """
    rows = results.distinct()
    latest = rows.groupBy("tenantId").agg(F.max_by("runId", F.struct("event_time", "runId")).alias("runId"))
    return rows.join(latest, ["tenantId", "runId"], "left_semi")


def dq_gate(results: DataFrame, tenants: DataFrame, limits: Mapping[str, int] = GATE_LIMITS) -> DataFrame:
    """Tenants to hold back from Gold, judged on each tenant's latest DQ run.

    ``tenants`` has column ``tenant_id``.
    """
    sums = latest_dq_run(results).groupBy(F.col("tenantId").alias(TENANT)).agg(
        *[F.sum(F.when(F.col("severity") == sev, F.col("failed_count")).otherwise(0)).cast("long").alias(sev) for sev in limits]
    )
    out = tenants.select(TENANT).distinct().join(sums, TENANT, "left")
    held = F.lit(False)
    for sev, limit in limits.items():
        held = held | (F.coalesce(F.col(sev), F.lit(0)) > limit)
    return out.select(
        TENANT,
        F.coalesce(F.col("HIGH"), F.lit(0)).cast("long").alias("high_failed"),
        F.coalesce(F.col("MEDIUM"), F.lit(0)).cast("long").alias("medium_failed"),
        held.alias("held"),
    )


def append_dq_results(results: DataFrame, path: str) -> None:
    """Append a run's results to the DQ history with its fixed schema."""
    from tenantflow.schemas import DQ_RESULTS

    results.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DQ_RESULTS.fields]).write.mode("append").parquet(path)
