"""Data quality results kept up to date day by day, from new rows alone.

A lasting table holds, beside the results, what earlier rows add up to: each
tenant's failures per check, and for UNIQUE how often each value was met. A run
reads the rows that came since the last one, adds them up and publishes the
results, the sums and the values together, so a run that stops changes nothing
and days that are done stay as they are. Only a check that is new to the table
reads earlier rows, once.
"""

from __future__ import annotations

import json
import uuid
import warnings
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.operators.quality import ALLOWED_VALUES, FAILED, NOT_NULL, PASSED, UNIQUE, active_rules, allowed_items, not_allowed
from tenantflow.plans.gold import FIRST_DAY, LAST_DAY, day_range
from tenantflow.plans.inputs import silver_orders, silver_products, table
from tenantflow.plans.quality import active_tenant_ids
from tenantflow.schemas import DAY, LOADED_AT, TENANT
from tenantflow.session import work_dir
from tenantflow.sources.versions import current_version, publish

#: Days that one run of a longer series brings up to date.
DAYS_PER_RUN = 7

RESULTS = (StructType().add("run_day", "date").add("tenantId", "string").add("entity_name", "string").add("rule_type", "string")
           .add("column_name", "string").add("rule_value", "string").add("severity", "string").add("failed_count", "long")
           .add("status", "string"))
FAILURES = StructType().add(TENANT, "string").add("check", "string").add("failures", "long")
VALUES = StructType().add(TENANT, "string").add(DAY, "date").add("check", "string").add("value", "string").add("met", "long")


class Check(NamedTuple):
    """What a rule looks at; rules that differ in severity alone share one."""

    entity: str
    rule_type: str
    column: str
    allowed: str | None

    @property
    def key(self) -> str:
        return json.dumps(self)


def check_of(rule: Row) -> Check:
    return Check(rule.entity_name, rule.rule_type, rule.column_name, rule.rule_value if rule.rule_type == ALLOWED_VALUES else None)


def can_be_evaluated(rule: Row, entities: Mapping[str, DataFrame]) -> bool:
    """Whether the rule's entity and column exist and a list of values is there if needed."""
    known = rule.entity_name in entities and rule.column_name in entities[rule.entity_name].columns
    return known and not (rule.rule_type == ALLOWED_VALUES and rule.rule_value is None)


def failing_rows_by_day(rows: DataFrame, checks: Iterable[Check]) -> DataFrame | None:
    """How many rows of each tenant and day fail each check that looks at single rows."""
    counts = []
    for check in checks:
        value = F.col(check.column)
        if check.rule_type == NOT_NULL:
            failing = value.isNull()
        elif check.rule_type == ALLOWED_VALUES:
            failing = not_allowed(value, allowed_items(check.allowed, rows.schema[check.column].dataType))
        else:
            continue
        counts.append(F.struct(F.lit(check.key).alias("check"), F.count_if(failing).alias("failures")))
    if not counts:
        return None
    return rows.groupBy(TENANT, DAY).agg(F.array(*counts).alias("counts")).select(TENANT, DAY, F.inline("counts")).where("failures > 0")


def values_by_day(rows: DataFrame, checks: Iterable[Check]) -> DataFrame | None:
    """How often each tenant has each value of the UNIQUE checks' columns on each day."""
    counts = [rows.select(TENANT, DAY, F.col(check.column).alias("value")).groupBy(TENANT, DAY, "value").agg(F.count("*").alias("met"))
              .select(TENANT, DAY, F.lit(check.key).alias("check"), F.col("value").cast("string").alias("value"), "met")
              for check in checks if check.rule_type == UNIQUE]
    return reduce(DataFrame.union, counts) if counts else None


def newly_repeated(values: DataFrame, earlier: DataFrame) -> DataFrame:
    """How many values of each tenant and check were met a second time on each day of ``values``.

    ``earlier`` holds the values of days before. Each value has one row per day
    at most, so even one that most rows share is a short series.
    """
    same = [TENANT, "check"]
    met_again = values.select(*same, F.struct("value").alias("own")).distinct()
    before = earlier.withColumn("own", F.struct("value")).join(met_again, [*same, "own"], "left_semi").select(*same, "value", "met").groupBy(
        *same, "value").agg(F.sum("met").alias("met")).withColumn(DAY, F.lit(None).cast("date"))
    series = Window.partitionBy(*same, "value").orderBy(F.col(DAY).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = values.unionByName(before).withColumn("so_far", F.sum("met").over(series))
    repeated = counted.where(F.col(DAY).isNotNull() & (F.col("so_far") >= 2) & (F.col("so_far") - F.col("met") < 2))
    return repeated.groupBy(TENANT, DAY, "check").agg(F.count("*").alias("failures"))


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders]) if folders else spark.createDataFrame([], schema)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The results of all days so far."""
    return _read(spark, path, current_version(spark, path).parts.get("results", []), RESULTS)


def rules_passed_over(spark: SparkSession, path: str) -> list[str]:
    """The active rules that the last run couldn't evaluate."""
    return current_version(spark, path).parts.get("passed_over", [])


def bring_up_to_date(spark: SparkSession, path: str, entities: Mapping[str, DataFrame], rules: DataFrame, tenants: DataFrame,
                     days: Sequence[date]) -> None:
    """Add the results of ``days``, in order and without those that are done, to the table at ``path``.

    A day's results cover all rows up to it. ``entities`` need to hold the rows
    since the last run only, unless a rule is new. Every tenant of ``tenants``
    (column ``tenant_id``) gets a result per rule, repeated rules count once,
    and rules of unknown types pass. Sums are kept for all tenants, so one that
    becomes active later has its whole history counted.
    """
    version = current_version(spark, path)
    last = version.parts.get("last_day")
    days = [day for day in days if last is None or day > date.fromisoformat(last)]
    if not days:
        return
    active = list(dict.fromkeys(active_rules(rules)))
    usable = [rule for rule in active if can_be_evaluated(rule, entities)]
    passed_over = [json.dumps(rule.asDict()) for rule in active if rule not in usable]
    if passed_over:
        warnings.warn(f"rules that can't be evaluated: {', '.join(passed_over)}", stacklevel=2)
    known, checks = set(version.parts.get("checks", [])), dict.fromkeys(map(check_of, usable))

    failures, values = [], []
    for entity, rows in entities.items():
        until_now = rows.where(F.col(DAY) <= F.lit(days[-1]))
        for is_known in (True, False):
            own = [check for check in checks if check.entity == entity and (check.key in known) == is_known]
            new = until_now.where(F.col(DAY) > F.lit(last).cast("date")) if is_known else until_now
            new = new.withColumn(DAY, F.greatest(DAY, F.lit(days[0])))
            failures.append(failing_rows_by_day(new, own))
            values.append(values_by_day(new, own))
    run = f"{version.number + 1:012d}-{uuid.uuid4().hex[:8]}"
    parts = {kind: version.parts.get(kind, []) for kind in ("values", "results")}
    failures, values = [part for part in failures if part is not None], [part for part in values if part is not None]
    if values:
        reduce(DataFrame.union, values).write.parquet(f"{path}/values/{run}")
        failures.append(newly_repeated(_read(spark, path, [f"values/{run}"], VALUES), _read(spark, path, parts["values"], VALUES)))
        parts["values"] = [*parts["values"], f"values/{run}"]
    by_day = spark.createDataFrame([], StructType([*FAILURES.fields, VALUES[DAY]]))
    by_day = reduce(DataFrame.unionByName, failures, by_day).checkpoint()

    before = _read(spark, path, version.parts.get("sums", []), FAILURES)
    before.unionByName(by_day.drop(DAY)).groupBy(TENANT, "check").agg(F.sum("failures").alias("failures")).coalesce(1).write.parquet(
        f"{path}/sums/{run}")
    if usable:
        _results(before, by_day, usable, tenants, days).coalesce(1).write.parquet(f"{path}/results/{run}")
        parts["results"] = [*parts["results"], f"results/{run}"]
    publish(spark, path, version.next(**parts, sums=[f"sums/{run}"], last_day=days[-1].isoformat(), passed_over=passed_over,
                                      checks=sorted(known | {check.key for check in checks})))


def _results(before: DataFrame, by_day: DataFrame, rules: Sequence[Row], tenants: DataFrame, days: Sequence[date]) -> DataFrame:
    """One row per day, tenant and rule, with the failures of all rows up to that day."""
    listed = F.array(*[F.struct(F.lit(check_of(rule).key).alias("check"), F.lit(f"sales.{rule.entity_name}").alias("entity_name"), *[
        F.lit(rule[name]).cast("string").alias(name) for name in ("rule_type", "column_name", "rule_value", "severity")]) for rule in rules])
    grid = tenants.select(TENANT).distinct().select(TENANT, F.explode(F.array(*map(F.lit, days))).alias("run_day")).select(
        TENANT, "run_day", F.inline(listed))
    added = before.withColumn(DAY, F.lit(days[0])).unionByName(by_day).groupBy(TENANT, "check", F.col(DAY).alias("run_day")).agg(
        F.sum("failures").alias("added"))
    rule = [TENANT, "check", "rule_value", "severity"]
    so_far = F.sum(F.coalesce("added", F.lit(0))).over(Window.partitionBy(*rule).orderBy("run_day"))
    counted = grid.join(added, [TENANT, "check", "run_day"], "left").withColumn("failed_count", so_far)
    status = F.when(F.col("failed_count") == 0, PASSED).otherwise(FAILED)
    return counted.withColumnRenamed(TENANT, "tenantId").withColumn("status", status).select(*RESULTS.fieldNames())


def dq_daily_history(spark: SparkSession, root: str, first: date = FIRST_DAY, last: date = LAST_DAY, path: str | None = None) -> DataFrame:
    """Every active rule's result for every active tenant after each day's drops, so that it shows when a rule began to fail.

    ``path`` holds the lasting results table and defaults to a new folder.
    """
    target, staging = path or work_dir(spark, "quality_history"), work_dir(spark, "silver_days")
    entities = {}
    for name, rows in (("orders", silver_orders(spark, root)), ("products", silver_products(spark, root))):
        rows = rows.drop(LOADED_AT)
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{staging}/{name}")
        entities[name] = spark.read.schema(rows.schema).parquet(f"{staging}/{name}")
    days = day_range(first, last)
    for at in range(0, len(days), DAYS_PER_RUN):
        bring_up_to_date(spark, target, entities, table(spark, root, "dq_rules"), active_tenant_ids(spark, root), days[at : at + DAYS_PER_RUN])
    return read_results(spark, target)
