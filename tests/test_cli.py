"""The command line runs stages and whole dates, and exits with 1 on a failing gate."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from pathlib import Path

from tallyhouse import cli
from tests import fixtures
from tests.test_jobs import GOOD, GOOD_ROWS


def test_run_and_gate_exit_codes(spark, tmp_path):
    orders = fixtures.orders(spark).unionByName(fixtures.orders(spark, GOOD_ROWS, GOOD))
    orders.write.parquet(str(tmp_path / "orders"))
    fixtures.drops(spark).write.parquet(str(tmp_path / "drops"))
    database = f"cli_{uuid.uuid4().hex[:8]}"
    common = ["--zones", str(tmp_path / "zones"), "--database", database,
              "--orders-archive", str(tmp_path / "orders"), "--drops-archive", str(tmp_path / "drops")]
    assert cli.main(["run", "--date", GOOD.isoformat(), *common]) == 0
    assert sorted(r["region"] for r in spark.table(f"{database}.region_daily").collect()) == ["North", "South"]
    assert cli.main(["land", "--date", fixtures.RUN.isoformat(), *common]) == 0
    assert cli.main(["validate", "--date", fixtures.RUN.isoformat(), *common]) == 1
    assert cli.main(["backfill", "--date", fixtures.RUN.isoformat(), "--end", GOOD.isoformat(), *common]) == 0


def test_days_loaded_by_separate_applications(spark, tmp_path):
    """Each process starts with an empty catalog and must keep the days that earlier ones stored."""
    days = [GOOD, GOOD.replace(day=GOOD.day + 1)]
    first, second = (fixtures.orders(spark, GOOD_ROWS, day) for day in days)
    first.unionByName(second).write.parquet(str(tmp_path / "orders"))
    fixtures.drops(spark).limit(0).write.parquet(str(tmp_path / "drops"))
    root = str(Path(cli.__file__).parents[1])
    env = os.environ | {"PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    for day in days:
        command = [sys.executable, "-m", "tallyhouse.cli", "run", "--date", day.isoformat(), "--zones", str(tmp_path / "zones"),
                   "--database", "sales", "--orders-archive", str(tmp_path / "orders"), "--drops-archive", str(tmp_path / "drops")]
        done = subprocess.run(command, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-3000:]
    for table in ("region_daily", "region_product_daily"):
        stored = spark.read.option("basePath", str(tmp_path / "zones/warehouse" / table)).parquet(str(tmp_path / "zones/warehouse" / table))
        assert {str(r[0]) for r in stored.select("txn_date").distinct().collect()} == {day.isoformat() for day in days}
    later = f"later_{uuid.uuid4().hex[:8]}"
    cli.main(["load", "--date", days[1].isoformat(), "--zones", str(tmp_path / "zones"), "--database", later,
              "--orders-archive", str(tmp_path / "orders"), "--drops-archive", str(tmp_path / "drops")])
    assert spark.table(f"{later}.region_daily").select("txn_date").distinct().count() == 2
