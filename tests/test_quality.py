"""Data quality counts on a hand-worked column and a whole rule run."""

from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from tenantflow.operators import quality as q

VALUES = ["A", "A", "A", "B", "b", None, None]


def frame(spark):
    return spark.createDataFrame([("t1", v) for v in VALUES], "tenant_id STRING, c STRING")


def test_rule_counts(spark):
    df = frame(spark)
    assert q.dq_not_null(df, "c").first().failed_count == 2
    assert q.dq_unique(df, "c").first().failed_count == 2
    assert q.dq_allowed_values(df, "c", "A, B").first().failed_count == 1


def test_run_covers_every_tenant_and_rule(spark):
    rules = spark.createDataFrame([
        ("e", "NOT_NULL", "c", None, "HIGH", True),
        ("e", "UNIQUE", "c", None, "HIGH", True),
        ("e", "ALLOWED_VALUES", "c", "A, B", "LOW", True),
        ("e", "RANGE", "c", "1,2", "LOW", True),
        ("e", "NOT_NULL", "c", None, "LOW", False),
        ("other", "NOT_NULL", "c", None, "LOW", True),
    ], "entity_name STRING, rule_type STRING, column_name STRING, rule_value STRING, severity STRING, is_active BOOLEAN")
    tenants = spark.createDataFrame([("t1",), ("t2",)], "tenant_id STRING")
    out = q.dq_run({"e": frame(spark)}, rules, tenants, "r1", datetime(2026, 5, 29))
    got = {(r.tenantId, r.entity_name, r.rule_type, r.failed_count, r.status) for r in out.collect()}
    assert ("t1", "sales.e", "NOT_NULL", 2, "FAILED") in got
    assert ("t1", "sales.e", "UNIQUE", 2, "FAILED") in got
    assert ("t1", "sales.e", "ALLOWED_VALUES", 1, "FAILED") in got
    assert ("t1", "sales.e", "RANGE", 0, "PASSED") in got
    assert ("t2", "sales.e", "NOT_NULL", 0, "PASSED") in got  # a tenant with no rows passes
    assert ("t1", "sales.other", "NOT_NULL", 0, "PASSED") in got  # an entity with no data passes
    assert out.count() == 10


def test_items_of_the_wrong_type_are_dropped(spark):
    df = spark.createDataFrame([("t1", 1), ("t1", 3), ("t1", None)], "tenant_id STRING, c INT")
    assert q.dq_allowed_values(df, "c", "1, 2, x").first().failed_count == 1


def test_failing_rows_name_the_rules_they_break(spark):
    rows = [("t1", 1, "A"), ("t1", 2, "A"), ("t1", 3, None), ("t1", 4, None), ("t1", 5, "x"), ("t1", 6, "B"), ("t2", 7, "A")]
    df = spark.createDataFrame(rows, "tenant_id STRING, id INT, c STRING").withColumn("ingestion_date", F.lit("2026-05-01").cast("date"))
    rules = [Row(rule_type=kind, column_name=column, rule_value=value) for kind, column, value in [
        ("UNIQUE", "c", None), ("UNIQUE", "c", None), ("NOT_NULL", "c", None), ("ALLOWED_VALUES", "c", "A, B"),
        ("ALLOWED_VALUES", "c", None), ("NOT_NULL", "missing", None), ("RANGE", "c", "1")]]
    got = {r.row_id: r.broken for r in q.dq_failing_rows(df, rules, "id").collect()}
    assert got == {1: "UNIQUE c", 2: "UNIQUE c", 3: "NOT_NULL c, UNIQUE c", 4: "NOT_NULL c, UNIQUE c", 5: "ALLOWED_VALUES c"}
    assert q.dq_failing_rows(df, [], "id").count() == 0
