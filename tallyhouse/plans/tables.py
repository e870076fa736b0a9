"""Access to a folder of exported tables, and restoring the warehouse from it.

A folder holds one Parquet export per table (``order_extract.parquet``,
``file_drop.parquet``, ``region_daily.parquet``, ...). The raw channels are
read as they are; the warehouse exports are restored into date-partitioned
catalog tables so that date predicates prune partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.config import BatchConfig, Sources, Warehouse, archived_sources, new_run_folder
from tallyhouse.plans.daily import ensure_tables
from tallyhouse.sources import warehouse
from tallyhouse.sources.zones import Zones

ORDER_EXTRACT = "order_extract"
FILE_DROP = "file_drop"
REGION_DAILY = "region_daily"
REGION_PRODUCT_DAILY = "region_product_daily"
CUSTOMER_PROFILE = "customer_profile"


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDER_EXTRACT)

    @property
    def drops(self) -> DataFrame:
        return self.read(FILE_DROP)

    @property
    def region_daily(self) -> DataFrame:
        return self.read(REGION_DAILY)

    @property
    def region_product_daily(self) -> DataFrame:
        return self.read(REGION_PRODUCT_DAILY)

    @property
    def profiles(self) -> DataFrame:
        return self.read(CUSTOMER_PROFILE)

    def sources(self) -> Sources:
        return archived_sources(self.orders, self.drops)

    def latest_loaded_date(self) -> dt.date:
        """The last run date in the warehouse history: the date a re-run would replace."""
        latest = self.region_daily.agg(F.max("txn_date")).first()[0]
        if latest is None:
            raise ValueError("the warehouse history is empty")
        return dt.date.fromisoformat(latest)


def restore_warehouse(spark: SparkSession, tables: TableFolder, root: str) -> BatchConfig:
    """A fresh batch configuration under ``root`` whose warehouse holds the folder's history.

    Creates a catalog database located under ``root`` and loads both
    warehouse exports into its partitioned tables, rows exactly as stored
    (repeats included).
    """
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/warehouse'")
    cfg = BatchConfig(zones=Zones(f"{root.rstrip('/')}/zones"), warehouse=Warehouse(database=database))
    ensure_tables(spark, cfg)
    warehouse.append_rows(spark, tables.region_daily, cfg.warehouse.region_table)
    warehouse.append_rows(spark, tables.region_product_daily, cfg.warehouse.region_product_table)
    return cfg


def fresh_run(spark: SparkSession, tables_dir: str) -> tuple[TableFolder, BatchConfig]:
    """The folder's tables and a batch configuration in a new folder of the shared scratch area."""
    tables = TableFolder(spark, tables_dir)
    return tables, restore_warehouse(spark, tables, new_run_folder(spark))
