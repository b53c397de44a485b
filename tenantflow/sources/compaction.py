"""Packs the small files of a partitioned table into fewer large ones, in place.

A slice is a ``tenant_id=/ingestion_date=`` folder. Slices with more files than
their size calls for are written anew below ``_compaction``, which readers
of the table don't see, and then swapped in one by one: the slice's folder moves to
``replaced``, the packed one into its place. A swap begins only when all packed
slices are complete, and a packed slice that is still there has yet to be
swapped. So a compaction that stopped at any point is finished by ``settle``,
which the next compaction and ``read_compacted`` call first.

What was replaced stays below ``_compaction/replaced`` until the table's owner
removes it. Like any write to plain Parquet slices, run it while nothing else writes or reads.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantflow.schemas import DAY, TENANT
from tenantflow.sources.silver import path_exists, read_silver, table_schema
from tenantflow.sources.versions import file_system

WORK, REPLACED, READY = "_compaction", "replaced", "_ready"

#: Folders moved at once.
MOVES = 16

#: What a folder name holds in place of NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

#: The slice folder within a file's path, as it is named on disk.
SLICE_FOLDER = rf"/({TENANT}=[^/]*/{DAY}=[^/]*)/[^/]*$"


def scattered_slices(spark: SparkSession, table: str, target_bytes: int) -> DataFrame:
    """Slices with more files than their size in ``target_bytes`` calls for, by folder name, and the ``wanted`` number.

    Only names and sizes of files are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table)
    sizes = files.select(F.regexp_extract("path", SLICE_FOLDER, 1).alias("slice"), "length").where("slice != ''").groupBy("slice").agg(
        F.count(F.lit(1)).alias("files"), F.greatest(F.ceil(F.sum("length") / target_bytes), F.lit(1)).alias("wanted"))
    return sizes.where("files > wanted")


def _slices_below(spark: SparkSession, folder: str) -> list[str]:
    """Names of the slice folders below a folder."""
    path, files = file_system(spark, folder)
    tenants = [status.getPath() for status in files.listStatus(path) if status.getPath().getName().startswith(f"{TENANT}=")]
    return [f"{tenant.getName()}/{day.getPath().getName()}" for tenant in tenants for day in files.listStatus(tenant)]


def _move(spark: SparkSession, source: str, target: str) -> None:
    (old, files), (new, _) = file_system(spark, source), file_system(spark, target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def _swap(spark: SparkSession, table: str, run: str, name: str) -> None:
    """Put one packed slice into its place; a slice already moved out is not moved again."""
    live, old = f"{table}/{name}", f"{table}/{WORK}/{REPLACED}/{run}/{name}"
    if path_exists(spark, live):
        _move(spark, live, old)
    _move(spark, f"{table}/{WORK}/{run}/{name}", live)


def settle(spark: SparkSession, table: str) -> None:
    """Finish the swaps of compactions that stopped; without any this only looks at one folder."""
    path, files = file_system(spark, f"{table}/{WORK}")
    if not files.exists(path):
        return
    for status in files.listStatus(path):
        run = status.getPath().getName()
        if run == REPLACED or not path_exists(spark, f"{table}/{WORK}/{run}/{READY}"):
            continue
        with ThreadPoolExecutor(MOVES) as pool:
            list(pool.map(lambda name, run=run: _swap(spark, table, run, name), _slices_below(spark, f"{table}/{WORK}/{run}")))
        _move(spark, f"{table}/{WORK}/{run}", f"{table}/{WORK}/{REPLACED}/{run}/_done")


def _folder_value(column: str) -> Column:
    """The value of a partition column that a slice's folder name stands for; a plus sign stands for itself there."""
    text = F.regexp_extract("slice", rf"(?:^|/){column}=([^/]*)", 1)
    return F.url_decode(F.replace(F.nullif(text, F.lit(NULL_FOLDER)), F.lit("+"), F.lit("%2B")))


def packed_rows(rows: DataFrame, scattered: DataFrame) -> DataFrame:
    """The rows of scattered slices, those of one new file together.

    The slices to pack are sent to all tasks: they are fewer than the files that the
    driver lists to read the table. So rows are shuffled once, and a large slice never meets in one task.
    """
    slices = scattered.select(_folder_value(TENANT).alias("_tenant"), _folder_value(DAY).cast(rows.schema[DAY].dataType).alias("_day"), "wanted")
    chosen = rows.join(F.broadcast(slices), F.col(TENANT).eqNullSafe(F.col("_tenant")) & F.col(DAY).eqNullSafe(F.col("_day")))
    spread = chosen.select(*rows.columns, F.pmod(F.xxhash64(*rows.columns), "wanted").alias("_file"))
    return spread.repartition(TENANT, DAY, "_file").select(*rows.columns)


def _pack(spark: SparkSession, table: str, scattered: DataFrame, path: str) -> None:
    """Write the rows of scattered slices anew, each slice in at most its wanted number of files."""
    rows = read_silver(spark, table, table_schema(spark, table))
    packed_rows(rows, scattered).write.partitionBy(TENANT, DAY).parquet(path)


def compact(spark: SparkSession, table: str, target_bytes: int = 256 << 20) -> int:
    """Pack all scattered slices of a table, each row as often as before; return the number of slices."""
    settle(spark, table)
    scattered = scattered_slices(spark, table, target_bytes).checkpoint()
    count = scattered.count()
    if count:
        run = f"{table}/{WORK}/{uuid.uuid4().hex[:12]}"
        _pack(spark, table, scattered, run)
        ready, files = file_system(spark, f"{run}/{READY}")
        files.create(ready, False).close()
        settle(spark, table)
    return count


def read_compacted(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """Read a Silver table that may have been compacted, after finishing a compaction that stopped."""
    settle(spark, table)
    return read_silver(spark, table, schema)
