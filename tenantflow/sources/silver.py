"""The shared Silver tables: Parquet partitioned by tenant and drop day.

Writes replace whole (tenant, day) slices, so reruns are idempotent and other
slices stay untouched. The table's schema is kept beside its slices and grows
when a new column starts to arrive, which reads as NULL in older slices; so no load
opens files of other slices. A table without a stored schema is read for one once.

Plain Parquet has no transactions: readers may see a slice half replaced
while a write is in flight. Run one writer per table, as a daily load does.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tenantflow.sources.paths import slice_path
from tenantflow.sources.versions import current_version, publish
from tenantflow.schemas import DAY, TENANT


def _rebalanced(df: DataFrame) -> DataFrame:
    # Cluster rows by slice for few, well-sized files; adaptive execution
    # splits a hot slice over several tasks and merges small ones.
    return df.hint("rebalance", TENANT, DAY)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def write_slices(df: DataFrame, path: str) -> None:
    """Replace every (tenant, day) slice present in ``df``; leave the rest.

    Dynamic partition overwrite rewrites only the slices that receive rows.
    A table that does not exist yet is written directly, which skips the
    staging-and-rename commit of dynamic overwrite.
    """
    writer = _rebalanced(df).write.partitionBy(TENANT, DAY)
    if path_exists(df.sparkSession, path):
        store_schema(df, path, table_schema(df.sparkSession, path))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("errorifexists").parquet(path)
        store_schema(df, path, StructType([]))


def silver_partition_overwrite(df: DataFrame, path: str, tenant: str, day: date) -> None:
    """Replace exactly one (tenant, day) slice with ``df``'s rows.

    The slice folder itself is overwritten, so an empty load empties the
    slice. Rows of other tenants or days in ``df`` are an error.
    """
    body = [c for c in df.columns if c not in (TENANT, DAY)]
    checked = df
    if TENANT in df.columns and DAY in df.columns:
        wrong = ~(F.col(TENANT).eqNullSafe(F.lit(tenant)) & F.col(DAY).eqNullSafe(F.lit(day).cast("date")))
        message = F.lit(f"row outside slice ({tenant}, {day})")
        checked = df.where(F.when(wrong, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    checked = checked.select(*body)
    if path_exists(df.sparkSession, path):
        store_schema(checked, path, table_schema(df.sparkSession, path))
    target = slice_path(path, [(TENANT, tenant), (DAY, day.isoformat())])
    checked.hint("rebalance").write.mode("overwrite").parquet(target)


def _with_slice(fields: list[StructField]) -> StructType:
    """Data columns, then tenant (text) and day (DATE)."""
    body = [f for f in fields if f.name not in (TENANT, DAY)]
    return StructType([*body, StructField(TENANT, StringType(), True), StructField(DAY, DateType(), True)])


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of a Silver table: data columns, then tenant (text) and day (DATE)."""
    stored = current_version(spark, path).parts.get("schema")
    if stored:
        return StructType.fromJson(stored)
    return _with_slice(spark.read.option("mergeSchema", "true").parquet(path).schema.fields)


def store_schema(df: DataFrame, path: str, known: StructType) -> None:
    """Keep the ``known`` columns of a table and those that ``df`` adds as its schema."""
    version = current_version(df.sparkSession, path)
    added = [StructField(f.name, f.dataType, True) for f in df.schema if f.name not in known.fieldNames()]
    schema = _with_slice([*known.fields, *added]).jsonValue()
    if version.parts.get("schema") != schema:
        publish(df.sparkSession, path, version.next(schema=schema))


def read_silver(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Silver table; partition values keep their text (``007`` stays ``007``)."""
    return spark.read.schema(schema or table_schema(spark, path)).parquet(path)


def silver_schema_merge(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Align ``df`` to the Silver table at ``path`` and widen it with new columns.

    Known columns are cast to the table's types (Parquet cannot merge, say,
    INT with DOUBLE); new columns go last. Returns the aligned rows; writing
    them lets readers see the widened schema.
    """
    if not path_exists(spark, path):
        return df
    current = table_schema(spark, path)
    known = {f.name: f.dataType for f in current.fields}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in known and df.schema[name].dataType != known[name]:
            c = c.cast(known[name])
        cols.append(c.alias(name))
    return df.select(*cols)
