"""The daily run of one tenant: what it loads, and what a stop changes."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tenantflow.operators import quality
from tenantflow.plans import jobs
from tenantflow.schemas import GOLD_PRODUCTS
from tenantflow.sources.gold import read_gold
from tenantflow.sources.silver import read_silver

NOW = datetime(2026, 5, 29, tzinfo=timezone.utc)


class Stopped(Exception):
    pass


def state(spark, home):
    """Silver orders, products in Gold and data quality results below ``home``."""
    return [Counter(map(tuple, df.collect())) for df in (
        read_silver(spark, f"{home}/silver_orders"), read_gold(spark, f"{home}/gold_dim_products", GOLD_PRODUCTS),
        spark.read.option("recursiveFileLookup", "true").parquet(f"{home}/data_quality_results"))]


def test_a_run_stopped_after_every_stage_ends_like_one_that_ran_through(spark, sf0001, tmp_path, monkeypatch):
    days = {"tenant": "tenant7", "day": date(2026, 5, 20), "now": NOW}
    through = jobs.tenant_daily_run(spark, sf0001, home=str(tmp_path / "a"), **days).collect()
    assert {row.stage.split()[0] for row in through} == {"load", "quality", "merge"}
    once, done = jobs.once, []

    def one_more(spark, mark, work):
        fresh = []
        once(spark, mark, lambda: (work(), fresh.append(mark)))
        if fresh:
            done.append(mark.rsplit("/", 1)[1])
            raise Stopped

    monkeypatch.setattr(jobs, "once", one_more)
    for _ in range(5):
        with pytest.raises(Stopped):
            jobs.tenant_daily_run(spark, sf0001, home=str(tmp_path / "b"), **days)
    assert done == ["load-silver_orders", "load-silver_products", "quality", "merge-gold_dim_orders", "merge-gold_dim_products"]
    assert sorted(jobs.tenant_daily_run(spark, sf0001, home=str(tmp_path / "b"), **days).collect()) == sorted(through)
    assert state(spark, str(tmp_path / "b")) == state(spark, str(tmp_path / "a"))


def test_only_the_days_drops_are_loaded_and_days_add_up(spark, sf0001, tmp_path):
    for day in (date(2026, 5, 1), date(2026, 5, 2)):
        jobs.tenant_daily_run(spark, sf0001, tenant="007", day=day, home=str(tmp_path), now=NOW).collect()
    held = read_silver(spark, f"{tmp_path}/silver_orders").select("tenant_id", "ingestion_date").distinct().collect()
    assert {tuple(row) for row in held} == {("007", date(2026, 5, 1)), ("007", date(2026, 5, 2))}


def test_an_unknown_tenant_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="registry"):
        jobs.tenant_daily_run(spark, sf0001, tenant="7")


def test_a_rule_on_an_unknown_column_stops_nothing(spark):
    orders = spark.createDataFrame([("t", None)], "tenant_id string, order_id long")
    rules = spark.createDataFrame([("orders", "NOT_NULL", column, None, "HIGH", True) for column in ("order_id", "product_id")],
                                  "entity_name string, rule_type string, column_name string, rule_value string, severity string, is_active boolean")
    with pytest.warns(UserWarning, match="product_id"):
        found = quality.dq_run({"orders": orders}, rules, orders.select(F.col("tenant_id")), "run", NOW).collect()
    assert [(row.column_name, row.failed_count) for row in found] == [("order_id", 1)]
    with pytest.raises(ValueError, match="product_id"):
        quality.dq_run({"orders": orders}, rules, orders.select("tenant_id"), "run", NOW, strict=True)
