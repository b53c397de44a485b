"""Lasting Gold tables: mapped merges, daily runs against a plain model, reruns and failures. Hand-made rows are made up for the tests."""

import tempfile
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tenantflow.plans import gold_tables
from tenantflow.plans.gold_tables import GoldTable, gold_publish_history, merge_into_gold, publish_days, silver_to_gold, start_gold
from tenantflow.operators.mapping import PRODUCT_SPEC
from tenantflow.plans.oracle import reference_sql
from tenantflow.schemas import GOLD_PRODUCTS, STAGING_PRODUCTS
from tenantflow.sources.gold import read_gold, read_runs
from tenantflow.sources.versions import Version, current_version, publish
from tests.compare import assert_same

FIRST, LAST = date(2026, 5, 1), date(2026, 5, 6)
OPEN_END = date(9999, 12, 31)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def low(value):
    return (value is not None, value if value is not None else 0)


def plain_runs(spark, root):
    """The daily runs row by row: the dimension after them and what each did."""
    names = ["product_id", "category_id", "cost_price", "list_price", "product_name", "brand"]
    gold = [r.asDict() for r in spark.read.parquet(f"{root}/gold_products.parquet").collect()]
    drops = defaultdict(dict)
    for row in spark.read.parquet(f"{root}/bronze_products.parquet").collect():
        row = row.asDict()
        order = [low(row[c]) for c in ("list_price", "cost_price", "category_id")] + [low((row[c] or "").encode() if row[c] is not None else None) for c in ("product_name", "brand")]
        held = drops[row["ingestion_date"], row["tenant_id"]]
        if row["product_id"] not in held or order > held[row["product_id"]][0]:
            held[row["product_id"]] = order, row
    done = []
    for day in [date(2026, 5, d) for d in range(FIRST.day, LAST.day + 1)]:
        for tenant in sorted(t for d, t in drops if d == f"{day:%Y%m%d}"):
            source = [row for _, row in drops[f"{day:%Y%m%d}", tenant].values()]
            refused = len(tenant) > 50 or any(row[c] is None for row in source for c in names) or any(
                len(row[c]) > 100 for row in source for c in ("product_name", "brand"))
            counts = Counter()
            for row in [] if refused else source:
                active = [g for g in gold if g["is_active"] and g["tenant_id"] == tenant and g["product_id"] == row["product_id"]]
                if active and all(g[c] == row[c] for g in active for c in names[1:4]):
                    renamed = [g for g in active if g["product_name"] != row["product_name"]]
                    counts["overwritten"] += bool(renamed)
                    for g in renamed:
                        g.update(product_name=row["product_name"], brand=row["brand"])
                    continue
                counts["versioned" if active else "opened"] += 1
                for g in active:
                    g.update(valid_to=day, is_active=False)
                gold.append(row | {"ingestion_date": day, "valid_from": day, "valid_to": OPEN_END, "is_active": True})
            still = sum(bool(g["is_active"]) and g["tenant_id"] == tenant for g in gold)
            done.append((day, tenant, counts["opened"], counts["versioned"], counts["overwritten"], refused, still))
    return Counter(tuple(g[c] for c in GOLD_PRODUCTS.fieldNames()) for g in gold), Counter(done)


def test_daily_runs_equal_a_plain_model_and_go_on_after_a_stop(spark, sf001):
    path = tempfile.mkdtemp() + "/gold"
    publish_days(spark, sf001, path, FIRST, date(2026, 5, 3))
    publish_days(spark, sf001, path, FIRST, LAST)
    dimension, runs = plain_runs(spark, sf001)
    assert rows_of(read_gold(spark, path, GOLD_PRODUCTS)) == dimension
    assert rows_of(read_runs(spark, path, gold_tables.RUN_HISTORY)) == runs
    assert current_version(spark, path).number == 7


def test_mapped_merges_match_reference_sql_and_change_nothing_again(spark, sf001):
    home = tempfile.mkdtemp() + "/gold"
    assert_same(silver_to_gold(spark, sf001, gold_root=home), sf001, reference_sql("silver_to_gold"))
    before = rows_of(read_gold(spark, f"{home}/gold_dim_products", GOLD_PRODUCTS))
    again = silver_to_gold(spark, sf001, gold_root=home).agg(F.sum(F.expr("opened + versioned + overwritten"))).first()[0]
    assert again == 0 and rows_of(read_gold(spark, f"{home}/gold_dim_products", GOLD_PRODUCTS)) == before


@pytest.fixture
def small_gold(spark):
    gold = GoldTable(tempfile.mkdtemp() + "/gold", GOLD_PRODUCTS, PRODUCT_SPEC)
    start_gold(spark, gold, spark.createDataFrame([("007", 1, 1, 1.0, 2.0, "cup", "b", FIRST, FIRST, OPEN_END, True)], GOLD_PRODUCTS))
    return gold


def test_a_failed_run_leaves_the_last_version_current(spark, small_gold):
    before = rows_of(read_gold(spark, small_gold.path, GOLD_PRODUCTS))
    staged = spark.createDataFrame([(1, 1, 1.0, 9.0, "cup", "b", "007", LAST)], STAGING_PRODUCTS).withColumn("refused", F.lit(False))
    broken = staged.withColumn("list_price", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        merge_into_gold(spark, small_gold, broken, LAST)
    assert rows_of(read_gold(spark, small_gold.path, GOLD_PRODUCTS)) == before
    merge_into_gold(spark, small_gold, staged, LAST)
    assert read_gold(spark, small_gold.path, GOLD_PRODUCTS).count() == 2


def test_a_half_written_version_is_no_version(spark, small_gold):
    number = current_version(spark, small_gold.path).number
    with open(f"{small_gold.path}/_versions/{number + 1:012d}", "w") as file:
        file.write('{"open": ["run')
    assert current_version(spark, small_gold.path).number == number


def test_two_writers_cannot_publish_the_same_version(spark, small_gold):
    with pytest.raises(Exception, match="exist"):
        publish(spark, small_gold.path, Version(1, {}))


def test_a_table_without_a_key_is_rejected_before_any_merge(spark, sf0001, tmp_path):
    for name in ("table_mapping", "tenant_info", "bronze_orders", "bronze_products", "gold_products"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    columns = spark.read.parquet(f"{sf0001}/column_mapping.parquet")
    columns.withColumn("is_primary_key", F.col("is_primary_key") & (F.col("target_table") != "gold_dim_products")).write.parquet(
        str(tmp_path / "column_mapping.parquet"))
    with pytest.raises(ValueError, match="no key column"):
        silver_to_gold(spark, str(tmp_path), gold_root=str(tmp_path / "gold"))
    assert not (tmp_path / "gold").exists()


def test_the_history_query_covers_its_days(spark, sf0001):
    found = gold_publish_history(spark, sf0001, FIRST, date(2026, 5, 2))
    assert {row.run_day for row in found.select("run_day").distinct().collect()} == {FIRST, date(2026, 5, 2)}
