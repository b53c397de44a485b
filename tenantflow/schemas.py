"""Declared schemas of the Bronze, Silver, Gold and control tables.

Bronze CSV files are read with these schemas instead of inferring types, so
one pass reads each file and every drop of a table gets the same types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TENANT = "tenant_id"
DAY = "ingestion_date"
LOADED_AT = "ingestion_timestamp"

#: Open end of a dimension version.
OPEN_END = "9999-12-31"


def _fields(spec: str) -> StructType:
    types = {
        "BIGINT": LongType(),
        "INT": IntegerType(),
        "DOUBLE": DoubleType(),
        "STRING": StringType(),
        "TIMESTAMP": TimestampType(),
        "DATE": DateType(),
        "BOOLEAN": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


#: Columns of one order CSV line.
ORDER_FIELDS = _fields(
    "order_id BIGINT, customer_id BIGINT, status STRING, amount DOUBLE, currency STRING, order_ts TIMESTAMP, "
    "order_priority STRING, sales_channel STRING, discount DOUBLE, notes STRING"
)

#: Columns of one product CSV line.
PRODUCT_FIELDS = _fields(
    "product_id INT, category_id INT, cost_price DOUBLE, list_price DOUBLE, product_name STRING, brand STRING"
)

SLICE_FIELDS = _fields("tenant_id STRING, ingestion_date STRING")
SILVER_AUDIT_FIELDS = _fields("tenant_id STRING, ingestion_date DATE, ingestion_timestamp TIMESTAMP")

BRONZE_ORDERS = StructType(ORDER_FIELDS.fields + SLICE_FIELDS.fields)
BRONZE_PRODUCTS = StructType(PRODUCT_FIELDS.fields + SLICE_FIELDS.fields)
SILVER_ORDERS = StructType(ORDER_FIELDS.fields + SILVER_AUDIT_FIELDS.fields)
SILVER_PRODUCTS = StructType(PRODUCT_FIELDS.fields + SILVER_AUDIT_FIELDS.fields)

#: Staging: Silver columns without the load time; every column nullable.
STAGING_PRODUCTS = _fields(
    "product_id INT, category_id INT, cost_price DOUBLE, list_price DOUBLE, product_name STRING, brand STRING, "
    "tenant_id STRING, ingestion_date DATE"
)

#: Length limits of the staging and Gold text columns (characters).
PRODUCT_TEXT_LIMITS = {"product_name": 100, "brand": 100, "tenant_id": 50}

#: Gold product dimension, in output order.
GOLD_PRODUCTS = _fields(
    "tenant_id STRING, product_id INT, category_id INT, cost_price DOUBLE, list_price DOUBLE, product_name STRING, "
    "brand STRING, ingestion_date DATE, valid_from DATE, valid_to DATE, is_active BOOLEAN"
)

#: Gold columns that must not be NULL.
GOLD_PRODUCTS_NOT_NULL = ("product_id", "category_id", "cost_price", "list_price", "product_name", "brand", "tenant_id")

DQ_RESULTS = _fields(
    "runId STRING, tenantId STRING, entity_name STRING, rule_type STRING, column_name STRING, failed_count BIGINT, "
    "status STRING, severity STRING, event_time TIMESTAMP"
)

LOG_EVENT = _fields(
    "event_id STRING, run_id STRING, tenant_id STRING, event_type STRING, component STRING, details STRING, "
    "status STRING, message STRING, duration_seconds DOUBLE, event_time TIMESTAMP"
)

TENANT_INFO = _fields(
    "TenantId STRING, TenantName STRING, CapacityId STRING, ConnectionId STRING, WorkspaceId STRING, "
    "WorkspaceName STRING, WarehouseId STRING, ConnectionString STRING, WarehouseName STRING, CreatedBy STRING, "
    "IsActive BOOLEAN, DeletionFlag BOOLEAN, DateCreated DATE, LastUpdate DATE"
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
