"""CSV in and out of the raw zone, the quarantine and reports.

Database extracts land as headerless comma-separated text with ``\\N`` as the
NULL marker, the convention of database bulk exports. To keep NULL distinct
from a text that happens to read ``\\N``, backslashes inside text are doubled
on writing. Line breaks are written as ``\\n`` and ``\\r``, so that a row is
always one line and large files can be read in parts. Quoting follows RFC 4180
(quotes are doubled), and surrounding white space is never trimmed, so commas,
quotes, spaces, line breaks and empty text survive the round trip.

Every read declares its schema, names columns by position and fails on a
line with the wrong number of fields instead of cutting or padding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_MARKER = "\\N"

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "mode": "FAILFAST",
    "multiLine": "false",
    "enforceSchema": "true",
    # Spark otherwise cuts only the columns that a query reads, and misses lines with too many or too few fields.
    "columnPruning": "false",
}


def _all_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


#: What stands for a line break inside a written field. Doubled backslashes are told apart first.
LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}


def _escape(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, StringType):
            text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
            for char, written in LINE_BREAKS.items():
                text = F.replace(text, F.lit(char), F.lit(written))
        cols.append(text.alias(f.name))
    return df.select(*cols)


def _unescaped(text: Column) -> Column:
    def with_breaks(part: Column) -> Column:
        for char, written in LINE_BREAKS.items():
            part = F.replace(part, F.lit(written), F.lit(char))
        return part

    between_backslashes = F.transform(F.split(text, r"\\\\"), with_breaks)
    return F.when(text.contains("\\"), F.array_join(between_backslashes, "\\")).otherwise(text)


def land_extract(df: DataFrame, path: str) -> None:
    """Write a snapshot as headerless CSV with the NULL marker, replacing ``path``."""
    (
        _escape(df)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
        .option("header", "false")
        .csv(path)
    )


def read_headerless_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a landed extract, naming columns by position and casting to ``schema``.

    The NULL marker reads as NULL in every column; a line with a different
    field count fails the read.
    """
    text = _all_text(schema)
    raw = (
        spark.read.schema(text)
        .options(**CSV_READ_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("header", "false")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(_unescaped(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_header_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, replacing ``path``; NULL is an empty field, empty text is ``""``."""
    out = df.repartition(1) if single_file else df
    (
        _escape(out)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )


def read_header_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read what ``write_header_csv`` wrote, naming columns by position, every field as text.

    Whatever the header says, fields are named ``columns`` in file order. An
    empty field is NULL, a quoted empty one is empty text; surrounding spaces
    are kept; a line with a different field count fails the read.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    options = {**CSV_READ_OPTIONS, "header": "true", "nullValue": NULL_MARKER, "emptyValue": ""}
    rows = spark.read.schema(schema).options(**options).csv(path)
    return rows.select(*[_unescaped(F.col(c)).alias(c) for c in columns])


def read_delivered_csv(spark: SparkSession, path: str, columns: tuple[str, ...], line_breaks: bool = True) -> DataFrame:
    """Read a CSV file that others wrote, with a header, by position and as text; empty fields are NULL.

    With ``line_breaks``, quoted fields may hold some; each file is then read
    by one task. Turn it off for large files without such fields.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    options = {**CSV_READ_OPTIONS, "header": "true", "multiLine": str(line_breaks).lower()}
    return spark.read.schema(schema).options(**options).csv(path)


def export_report(df: DataFrame, path: str, order_by: list) -> None:
    """Write a small rollup as exactly one CSV file with a header, rows in ``order_by`` order.

    The rows are moved to one task and sorted there, so the file order is the
    sort order; upstream stages keep their parallelism.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report back with ``line_no`` counting data lines from 1 in file order."""
    raw = (
        spark.read.schema(_all_text(schema))
        .options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("multiLine", "true")
        .csv(path)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    line = F.row_number().over(Window.orderBy("_pos"))
    return raw.select(line.cast("int").alias("line_no"), *typed)
