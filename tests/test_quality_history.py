"""Daily quality results from new rows alone against counts over all rows; all rows are made up for the tests."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tenantflow.plans.quality_history import bring_up_to_date, dq_daily_history, read_results, rules_passed_over

DAYS = [date(2026, 5, 1) + timedelta(days=n) for n in range(5)]
RULES = "entity_name string, rule_type string, column_name string, rule_value string, severity string, is_active boolean"
FIRST_RULES = [("orders", "NOT_NULL", "status", None, "HIGH", True), ("orders", "UNIQUE", "order_id", None, "LOW", True),
               ("orders", "UNIQUE", "order_id", None, "LOW", True), ("orders", "unique", "order_id", None, "LOW", True),
               ("orders", "UNIQUE", "order_id", None, "HIGH", True), ("orders", "ALLOWED_VALUES", "order_id", "1, 2,x", None, True),
               ("orders", "ALLOWED_VALUES", "status", None, "LOW", True), ("orders", "NOT_NULL", "missing", None, "LOW", True),
               ("other", "NOT_NULL", "status", None, "LOW", True), ("orders", "NOT_NULL", "order_id", None, "LOW", False)]
LATER_RULE = ("orders", "UNIQUE", "status", None, "LOW", True)


def failures(rows, rule):
    _, kind, column, allowed, *_ = rule
    values = [row[("order_id", "status").index(column)] for row in rows]
    if kind == "NOT_NULL":
        return values.count(None)
    if kind == "UNIQUE":
        return sum(met > 1 for met in Counter(values).values())
    return sum(value is not None and value not in (1, 2) for value in values) if allowed else 0


def test_new_rows_bring_results_up_to_date(spark, tmp_path):
    draw, path = random.Random(4), str(tmp_path / "history")
    rows = [(draw.choice([None, *range(30)]), draw.choice(["O", "F", None, f"s{n}"]), draw.choice("ab"), draw.choice([date(2026, 4, 9), *DAYS]))
            for n in range(120)]
    tenants = spark.createDataFrame([("a",), ("b",), ("none",)], "tenant_id string")

    def run(days, since, rules):
        given = [row for row in rows if since is None or row[3] > since]  # earlier rows aren't there to be read
        orders = spark.createDataFrame(given, "order_id long, status string, tenant_id string, ingestion_date date")
        with pytest.warns(UserWarning, match="missing"):
            bring_up_to_date(spark, path, {"orders": orders}, spark.createDataFrame(rules, RULES), tenants, days)

    run(DAYS[:2], None, FIRST_RULES)
    run(DAYS[2:3], DAYS[1], FIRST_RULES)
    run(DAYS[3:], None, [*FIRST_RULES, LATER_RULE])
    bring_up_to_date(spark, path, {}, spark.createDataFrame([], RULES), tenants, DAYS)  # all days are done
    found = {(r.run_day, r.tenantId, r.rule_type, r.column_name, r.rule_value, r.severity): (r.failed_count, r.status)
             for r in read_results(spark, path).collect()}
    expected = {}
    for day in DAYS:
        for tenant in ("a", "b", "none"):
            own = [row for row in rows if row[2] == tenant and row[3] <= day]
            for rule in [*FIRST_RULES[:6], *[LATER_RULE] * (day >= DAYS[3])]:
                failed = failures(own, rule) if rule[1] != "unique" else 0
                expected[(day, tenant, *rule[1:5])] = (failed, "FAILED" if failed else "PASSED")
    assert found == expected and read_results(spark, path).count() == len(expected)
    assert len(rules_passed_over(spark, path)) == 3


def test_history_of_the_tables_never_falls(spark, sf0001):
    rows = dq_daily_history(spark, sf0001, DAYS[0], DAYS[2]).collect()
    series = {}
    for row in sorted(rows, key=lambda row: row.run_day):
        series.setdefault(tuple(row[1:7]), []).append(row.failed_count)
    assert series and all(len(counts) == 3 and counts == sorted(counts) for counts in series.values())
