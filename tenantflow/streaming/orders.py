"""Order drops as they arrive: Silver slices and running data quality counts.

The source is a folder of landed drops in Parquet, laid out as
``delivery=/ingestion_date=/tenant_id=``; ``delivery`` tells apart the times that
a tenant's day was delivered, the newest having the greatest value.

The stream carries names of new files, not their rows. For each slice Spark's
state store remembers the newest delivery and its files. A slice that gets a
file is loaded whole from these, so neither a drop that is spread over several
micro-batches nor a corrected one loses or doubles rows, and no file of any
other slice is opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tenantflow.operators.quality import allowed_items, not_allowed
from tenantflow.operators.silver import to_silver
from tenantflow.schemas import BRONZE_ORDERS, DAY, SILVER_ORDERS, TENANT
from tenantflow.sources.silver import read_silver, write_slices

#: Allowed order statuses for the streaming counts.
ORDER_STATUSES = "O, F, P"

#: Landed drops: the order columns and the delivery they came with.
DELIVERY = "delivery"
LANDED_ORDERS = StructType([*BRONZE_ORDERS.fields]).add(DELIVERY, "string")


#: Name, age and size of a file; its content is never asked for.
FILES = "path string, modificationTime timestamp, length long, content binary"
KNOWN = "delivery string, files array<string>"


def _folder_value(name: str) -> Column:
    """The value in a ``name=value`` folder of a file's path, as it was before it was escaped."""
    escaped = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))).alias(name)


def _remember(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The files of a slice's newest delivery, if new ones have come; older deliveries that come late are left out."""
    delivery, files = state.get if state.exists else (None, [])
    known = delivery, len(files)
    for part in parts:
        for arrived, path in zip(part[DELIVERY], part["path"], strict=True):
            if delivery is None or arrived > delivery:
                delivery, files = arrived, []
            if arrived == delivery and path not in files:
                files = [*files, path]
    if (delivery, len(files)) != known:
        state.update((delivery, files))
        yield pd.DataFrame({TENANT: [key[0]], DAY: [key[1]], "files": [files]})


def slice_stream(spark: SparkSession, source: str, files_per_batch: int = 256) -> DataFrame:
    """Stream the slices whose newest delivery has new files, each with all files of that delivery."""
    files = (spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", files_per_batch).load(source))
    named = files.select(_folder_value(TENANT), _folder_value(DAY), _folder_value(DELIVERY), "path")
    return named.groupBy(TENANT, DAY).applyInPandasWithState(
        _remember, f"{TENANT} string, {DAY} string, files array<string>", KNOWN, "update", GroupStateTimeout.NoTimeout)


def _in_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """The slices of a micro-batch as rows of ``spark``, the session that started the stream.

    A stream's own session runs without adaptive execution, and so without the
    rebalancing that keeps each slice in few files: every task would write a file into every slice.
    """
    return spark.createDataFrame(batch.collect(), batch.schema)


def read_drops(slices: DataFrame, source: str) -> DataFrame:
    """The rows of all files that ``slices`` lists."""
    paths = [row.path for row in slices.select(F.explode("files").alias("path")).collect()]
    spark = slices.sparkSession
    if not paths:
        return spark.createDataFrame([], BRONZE_ORDERS)
    return spark.read.schema(LANDED_ORDERS).option("basePath", source).parquet(*paths).select(*BRONZE_ORDERS.fieldNames())


def load_orders_stream(spark: SparkSession, source: str, silver: str, checkpoint: str, *, files_per_batch: int = 256) -> None:
    """Load every landed drop into its Silver slice, then stop (restartable)."""

    def load(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc)
        write_slices(to_silver(read_drops(_in_session(spark, batch), source), now), silver)

    q = (
        slice_stream(spark, source, files_per_batch).writeStream.outputMode("update").foreachBatch(load)
        .option("checkpointLocation", f"{checkpoint}/silver_orders")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_streamed_silver(spark: SparkSession, silver: str) -> DataFrame:
    return read_silver(spark, silver).select(*SILVER_ORDERS.fieldNames())


def dq_count_stream(spark: SparkSession, source: str, target: str, checkpoint: str, *, files_per_batch: int = 256) -> None:
    """Keep NOT_NULL(customer_id) and ALLOWED_VALUES(status) failure counts per drop.

    Counts are stored per (tenant, day) slice and replaced when a drop
    arrives again, so the running totals count each drop once.
    """
    items = allowed_items(ORDER_STATUSES, BRONZE_ORDERS["status"].dataType)

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = to_silver(read_drops(_in_session(spark, batch), source))
        per_slice = rows.groupBy(TENANT, DAY).agg(
            F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
            F.count_if(not_allowed(F.col("status"), items)).alias("bad_status"),
        )
        write_slices(per_slice, target)

    q = (
        slice_stream(spark, source, files_per_batch).writeStream.outputMode("update").foreachBatch(count)
        .option("checkpointLocation", f"{checkpoint}/dq_counts")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_dq_counts(spark: SparkSession, target: str) -> DataFrame:
    """Running failure counts per tenant: the sum over stored slices."""
    slices = read_silver(spark, target)
    return slices.groupBy(TENANT).agg(
        F.sum("null_customer").cast("long").alias("null_customer"),
        F.sum("bad_status").cast("long").alias("bad_status"),
    )
