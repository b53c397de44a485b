"""Physical plans: filters reach the scan, no Python UDFs, one shuffle for the merge."""

import pytest

from tenantflow.plans import gold, quality, silver
from tenantflow.schemas import BRONZE_ORDERS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenant_filter_reaches_the_scan(spark, sf0001):
    text = plan(silver.tenant_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tenant_id), EqualTo(tenant_id,007)]" in text


def test_no_python_udfs_in_core_plans(spark, sf0001):
    for df in (gold.scd_apply_plan(spark, sf0001), silver.silver_orders_current(spark, sf0001)):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        schema = plan(silver.silver_orders_current(spark, sf0001)).split("ReadSchema:")[1].split("\n")[0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "notes" not in schema and "customer_id" in schema and "..." not in schema


@pytest.fixture
def order_tables(spark, tmp_path):
    """An order table and the mapping of its key, made up for the test."""
    spark.createDataFrame([], BRONZE_ORDERS).write.parquet(f"{tmp_path}/bronze_orders.parquet")
    spark.sql("""SELECT 'CM-1' column_map_id, 'order_id' source_column, 'order_id' target_column, 'gold_dim_orders' target_table,
        CAST(NULL AS STRING) transformation_logic, true is_primary_key, false is_scd_type1, false is_scd_type2, false track_changes,
        true is_active""").write.parquet(f"{tmp_path}/column_mapping.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("report", [
    gold.column_mapping_project,
    quality.dq_unique_approx,
    silver.silver_late_orders,
])
def test_order_rows_are_shuffled_before_they_are_compared(spark, order_tables, report):
    scan = plan(report(spark, order_tables)).split("Exchange")[-1]
    assert "Scan parquet" in scan and "Aggregate" not in scan
