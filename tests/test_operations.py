"""Repairs and reloads leave sound tables alone; the histories here are made up for the test."""

from datetime import date

from tenantflow.plans.gold_tables import REPAIRS, GoldTable, repair_gold_products, repaired_products, start_gold
from tenantflow.operators.mapping import PRODUCT_SPEC
from tenantflow.plans.operations import failed_drops_reload
from tenantflow.schemas import GOLD_PRODUCTS, SILVER_ORDERS
from tenantflow.sources.gold import read_gold, read_runs
from tenantflow.sources.silver import read_silver

OPEN = date(9999, 12, 31)


def day(n):
    return date(2026, 5, n)


def version(product, name, start, end, active):
    return ("a", product, 1, 1.0, 2.0, name, "brand", day(3), start, end, active)


def test_repair_joins_versions_end_to_end(spark, tmp_path):
    sound = [version(1, "old", day(1), day(4), False), version(1, "new", day(4), OPEN, True)]
    broken = [version(2, "gap", day(1), day(2), False), version(2, "late", day(5), day(6), False),  # none active
              version(3, "x", None, OPEN, True), version(3, "x", day(3), day(9), False), version(3, "y", day(3), OPEN, True)]
    path = str(tmp_path / "gold")
    start_gold(spark, GoldTable(path, GOLD_PRODUCTS, PRODUCT_SPEC), spark.createDataFrame([*sound, *broken], GOLD_PRODUCTS))
    repair_gold_products(spark, path)
    expected = [*sound, version(2, "gap", day(1), day(5), False), version(2, "late", day(5), OPEN, True),
                version(3, "x", day(3), day(3), False), version(3, "y", day(3), OPEN, True)]
    found = lambda: sorted(tuple(row) for row in read_gold(spark, path, GOLD_PRODUCTS).collect())
    assert found() == sorted(expected)
    assert {row.product_id for row in repaired_products(spark, path).collect()} == {2, 3}
    repair_gold_products(spark, path)
    assert found() == sorted(expected)
    assert [tuple(row) for row in read_runs(spark, path, REPAIRS, last=True).collect()] == [("a", 0, 3)]


def test_reloading_drops_again_leaves_the_same_rows(spark, sf0001, tmp_path):
    home, rows = str(tmp_path / "silver"), []
    for _ in range(2):
        report = failed_drops_reload(spark, sf0001, silver=home).where("source_table = 'orders'")
        stored = read_silver(spark, f"{home}/silver_orders", SILVER_ORDERS).drop("ingestion_timestamp")
        assert stored.count() == report.groupBy().sum("rows_loaded").first()[0]
        rows.append(sorted(map(str, stored.collect())))
    assert rows[0] == rows[1]
