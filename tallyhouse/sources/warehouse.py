"""The date-partitioned warehouse tables in Spark's catalog.

Tables are Parquet, partitioned by ``txn_date`` (ISO text). A date is
replaced with a static ``INSERT OVERWRITE ... PARTITION (txn_date = ...)``:
exactly that partition is rewritten, an empty input leaves it empty, and
every other partition is untouched. (A dynamic overwrite would leave a date
whose new rollup is empty holding stale rows.)
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import PARTITION_COLUMN


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _holds_files(spark: SparkSession, location: str, schema: StructType) -> bool:
    try:
        return bool(spark.read.schema(schema).parquet(location).inputFiles())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def ensure_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_col: str = PARTITION_COLUMN,
    location: str | None = None,
) -> DataFrame:
    """Create the table if absent (an existing one and its rows are left alone).

    A table created over a ``location`` that already holds partitions takes
    them over, so a catalog that starts empty sees what earlier runs stored.

    Returns the table's columns: position from 1, Spark type name and whether
    the column is the partition column.
    """
    known = spark.catalog.tableExists(name)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet PARTITIONED BY (`{partition_col}`){where}"
    )
    if location and not known and _holds_files(spark, location, schema):
        spark.catalog.recoverPartitions(name)
    return describe_columns(spark, name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns as a DataFrame: position, column_name, data_type, is_partition."""
    cols = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def _view(df: DataFrame) -> str:
    name = f"rows_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    return name


def overwrite_partition(spark: SparkSession, df: DataFrame, table: str, day: str) -> None:
    """Replace exactly the ``txn_date = day`` partition of ``table`` with ``df``'s rows.

    ``df`` has the table's data columns (its own ``txn_date``, if any, is
    ignored: the partition value is ``day``). The date is bound as a
    parameter, never formatted into the statement.
    """
    data_cols = [f.name for f in spark.table(table).schema.fields if f.name != PARTITION_COLUMN]
    view = _view(df.select(*data_cols))
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION_COLUMN} = :day) SELECT * FROM {view}",
            args={"day": day},
        )
    finally:
        spark.catalog.dropTempView(view)


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows (with their ``txn_date``) into their partitions, creating partitions as needed."""
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).repartition(PARTITION_COLUMN).write.insertInto(table, overwrite=False)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, days: Sequence[str]) -> None:
    """Replace the partitions ``days`` of ``table`` with the rows of ``df`` in one job.

    Partitions present in ``df`` are rewritten by a dynamic overwrite; any of
    ``days`` that ``df`` has no rows for is dropped, so it ends up empty just
    as a static overwrite with no rows would leave it. Rows are clustered by
    date first, so each partition is written by one task as one file: the
    rollups are small, and one file per date keeps later scans cheap.

    An emptied partition is overwritten before it is dropped, because dropping
    one from a table at a fixed location leaves its files behind.
    """
    cols = [f.name for f in spark.table(table).schema.fields]
    rows = df.select(*cols).where(F.col(PARTITION_COLUMN).isin(list(days))).repartition(PARTITION_COLUMN)
    view = _view(rows)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    try:
        spark.conf.set(mode, "dynamic")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION_COLUMN}) SELECT * FROM {view}")
    finally:
        spark.conf.set(mode, before)
        spark.catalog.dropTempView(view)
    written = {r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()}
    stored = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in sorted((set(days) - written) & stored):
        overwrite_partition(spark, rows.limit(0), table, day)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = '{day}')")


def scan_partitions(spark: SparkSession, table: str, start: str, end: str | None = None) -> DataFrame:
    """Stored rows with ``start <= txn_date`` (and ``<= end`` when given); only those partitions are read."""
    df = spark.table(table).where(F.col(PARTITION_COLUMN) >= F.lit(start))
    return df.where(F.col(PARTITION_COLUMN) <= F.lit(end)) if end is not None else df


def copy_unpartitioned(spark: SparkSession, src: str, dst: str, location: str | None = None) -> DataFrame:
    """Copy ``src`` to a flat table ``dst`` in which ``txn_date`` is an ordinary column."""
    writer = spark.table(src).write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(dst)
    return spark.table(dst)


def load_summary(spark: SparkSession, tables: Sequence[str], day: str, labels: Sequence[str] | None = None) -> DataFrame:
    """Rows now stored in partition ``day`` of each table (one row per table)."""
    names = list(labels) if labels is not None else list(tables)
    parts = [
        spark.table(t).where(F.col(PARTITION_COLUMN) == F.lit(day)).agg(
            F.lit(label).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for t, label in zip(tables, names, strict=True)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
