"""Configuration of a batch run: zones, warehouse tables, sources and the gate threshold."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.schemas import FILE_DROP_COLUMNS, FILE_DROP_SCHEMA, ORDER_SOURCE_COLUMNS
from tallyhouse.sources.text_files import read_delivered_csv
from tallyhouse.sources.zones import Zones

DEFAULT_MAX_REJECT_PCT = 5.0
REGION_TABLE = "region_daily"
REGION_PRODUCT_TABLE = "region_product_daily"


@dataclass(frozen=True)
class Warehouse:
    """The two warehouse tables, optionally inside a catalog database.

    With a ``location``, the tables' files lie in folders of that path, where
    later applications find them whether or not the catalog outlives this one.
    """

    database: str | None = None
    region: str = REGION_TABLE
    region_product: str = REGION_PRODUCT_TABLE
    location: str | None = None

    def folder(self, table: str) -> str | None:
        return f"{self.location.rstrip('/')}/{table}" if self.location else None

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    @property
    def region_table(self) -> str:
        return self.qualified(self.region)

    @property
    def region_product_table(self) -> str:
        return self.qualified(self.region_product)


@dataclass(frozen=True)
class Sources:
    """Where a run date's input comes from.

    ``orders(spark, day)`` returns the database table's snapshot with the eight
    source columns; ``drops(spark, day)`` returns the day's CSV drop as seven
    text columns. A missing drop is an empty DataFrame, not an error.
    """

    orders: Callable[[SparkSession, dt.date], DataFrame]
    drops: Callable[[SparkSession, dt.date], DataFrame]


def csv_drop_source(path_for_day: Callable[[dt.date], str]) -> Callable[[SparkSession, dt.date], DataFrame]:
    """Reads the day's CSV drop from ``path_for_day(day)``, by position, all text.

    A day without a file gives an empty drop, so the run goes on with the
    database channel alone.
    """

    def read(spark: SparkSession, day: dt.date) -> DataFrame:
        try:
            return read_delivered_csv(spark, path_for_day(day), FILE_DROP_COLUMNS)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], FILE_DROP_SCHEMA)

    return read


def archived_sources(orders: DataFrame, drops: DataFrame) -> Sources:
    """Replays run dates from archives of both channels.

    ``orders`` holds every landed database extract with its ``run_date``;
    ``drops`` every file drop with its ``drop_date``. A run date sees exactly
    the rows archived for it, as if they were that day's table and file.
    """
    return Sources(
        orders=lambda spark, day: orders.where(F.col(DATABASE.date_column) == F.lit(day)).select(*ORDER_SOURCE_COLUMNS),
        drops=lambda spark, day: drops.where(F.col(FILE.date_column) == F.lit(day)).select(*FILE_DROP_COLUMNS),
    )


@dataclass(frozen=True)
class BatchConfig:
    """Zones, warehouse tables and the quality gate of a batch.

    With ``enforce_gate`` off, validation still computes and logs the gate
    but writes the valid rows and carries on whatever the reject rate, so a
    single stage can be run on any date (to inspect a failing day's
    conformed rows, for example). The daily run keeps it on.
    """

    zones: Zones
    warehouse: Warehouse = field(default_factory=Warehouse)
    max_reject_pct: float = DEFAULT_MAX_REJECT_PCT
    enforce_gate: bool = True


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job scratch data: the session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex[:12]}"
