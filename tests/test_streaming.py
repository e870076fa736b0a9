"""Streaming jobs on hand-made landing files: results equal the batch operators, restarts add nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.operators import conform, quality, rollups
from tallyhouse.streaming import jobs
from tests import fixtures

DAY2 = fixtures.RUN + dt.timedelta(days=6)


def _drops(spark):
    return fixtures.drops(spark).unionByName(fixtures.drops(spark, fixtures.FILE_ROWS[:3], DAY2))


def _orders(spark):
    return fixtures.orders(spark).unionByName(fixtures.orders(spark, fixtures.ORDER_ROWS[:4], DAY2))


def _arrivals(df, column):
    """Three arrivals: part of both days, then the later day's rest, then the earlier day's rest, six days late."""
    rows = df.withColumn("_n", F.pmod(F.monotonically_increasing_id(), F.lit(2))).persist()
    early = F.col(column) == F.lit(fixtures.RUN)
    return [x.drop("_n") for x in (rows.where("_n = 0"), rows.where(~early & (F.col("_n") == 1)), rows.where(early & (F.col("_n") == 1)))]


def _land(df, path):
    df.repartition(2).write.mode("append").parquet(path)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_file_drop_validation_survives_restart(spark, tmp_path):
    landing, out, quarantine, ckpt = (str(tmp_path / p) for p in ("landing", "out", "quarantine", "ckpt"))
    drops = _drops(spark)
    for part in _arrivals(drops, FILE.date_column):
        _land(part, landing)
        jobs.validate_file_drops(spark, landing, out, quarantine, ckpt).awaitTermination()
    jobs.validate_file_drops(spark, landing, out, quarantine, ckpt).awaitTermination()
    expected = conform.dedupe_by_key(conform.conform_file_channel(quality.unique_key_rows(drops, FILE)))
    assert _sorted(jobs.read_conformed_drops(spark, out)) == _sorted(expected.select(*conform.FACT_COLUMNS))


def test_sales_that_later_rows_invalidate_are_withdrawn(spark, tmp_path):
    """The second copy of a date's only sale makes both copies invalid."""
    sale = fixtures.drops(spark, fixtures.FILE_ROWS[:1])
    landing, out, quarantine, partials = (str(tmp_path / p) for p in ("landing", "out", "quarantine", "partials"))
    fixtures.orders(spark, []).write.parquet(f"{partials}/mysql")
    for _ in range(2):
        sale.write.mode("append").parquet(landing)
        jobs.validate_file_drops(spark, landing, out, quarantine, str(tmp_path / "ckpt1")).awaitTermination()
        jobs.region_revenue_partials(spark, FILE, landing, partials, str(tmp_path / "ckpt2")).awaitTermination()
    assert jobs.read_conformed_drops(spark, out).count() == 0
    assert spark.read.parquet(quarantine).count() == 1
    assert spark.read.schema(jobs.REGION_PARTIAL_SCHEMA).parquet(f"{partials}/csv").count() == 0


def test_running_region_revenue_equals_batch(spark, tmp_path):
    partials = str(tmp_path / "partials")
    orders, drops = _orders(spark), _drops(spark)
    for some_orders, some_drops in zip(_arrivals(orders, DATABASE.date_column), _arrivals(drops, FILE.date_column), strict=True):
        _land(some_orders, str(tmp_path / "landing/mysql"))
        _land(some_drops, str(tmp_path / "landing/csv"))
        for ch in (DATABASE, FILE):
            jobs.region_revenue_partials(
                spark, ch, str(tmp_path / f"landing/{ch.name}"), partials, str(tmp_path / f"ckpt/{ch.name}")
            ).awaitTermination()
    expected = rollups.sales_by_region(conform.conformed_sales(orders, drops))
    assert _sorted(jobs.running_region_revenue(spark, partials)) == _sorted(expected)


def test_live_gate_equals_batch(spark, tmp_path):
    partials = str(tmp_path / "partials")
    orders, drops = _orders(spark), _drops(spark)
    for some_orders, some_drops in zip(_arrivals(orders, DATABASE.date_column), _arrivals(drops, FILE.date_column), strict=True):
        _land(some_orders, str(tmp_path / "landing/mysql"))
        _land(some_drops, str(tmp_path / "landing/csv"))
        for ch in (DATABASE, FILE):
            jobs.gate_partials(
                spark, ch, str(tmp_path / f"landing/{ch.name}"), partials, str(tmp_path / f"ckpt/{ch.name}")
            ).awaitTermination()
    summary = quality.validation_summary(
        [quality.channel_summary(quality.classify(orders, DATABASE), DATABASE),
         quality.channel_summary(quality.classify(drops, FILE), FILE)]
    )
    assert _sorted(jobs.live_quality_gate(spark, partials)) == _sorted(quality.quality_gate_by_date(summary))


def test_transaction_dedup_never_repeats_a_key(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    drops = _drops(spark)
    for part in _arrivals(drops, FILE.date_column):
        _land(part, landing)
        jobs.dedupe_transactions(spark, landing, out, ckpt).awaitTermination()
    rows = jobs.read_deduped_transactions(spark, out).collect()
    keys = [(r["drop_date"], r["txn_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r["drop_date"], r["txn_id"]) for r in drops.collect() if r["txn_id"] is not None}


def test_kept_rows_are_spread_by_date_not_by_landed_file(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), tmp_path / "ckpt"
    fixtures.drops(spark).repartition(8).write.parquet(landing)
    jobs.dedupe_transactions(spark, landing, str(tmp_path / "out"), str(ckpt)).awaitTermination()
    kept = list((tmp_path / "ckpt-arrived").glob("drop_date=*/*/*.parquet"))
    assert len(kept) == 1
    assert spark.read.parquet(str(tmp_path / "ckpt-arrived")).count() == fixtures.drops(spark).count()


def test_a_date_of_results_is_not_scattered_over_files(spark, tmp_path):
    """However many tasks work a date out, few files hold it; the other date loses its rows."""
    path, dates = str(tmp_path / "out"), [fixtures.RUN, DAY2]
    jobs._overwrite_dates(_drops(spark).repartition(8), path, FILE.date_column, dates)
    assert [len(list((tmp_path / "out").glob(f"drop_date={day}/*.parquet"))) for day in dates] == [1, 1]
    jobs._overwrite_dates(fixtures.drops(spark).repartition(8), path, FILE.date_column, dates)
    assert spark.read.parquet(path).where(F.col(FILE.date_column) == F.lit(DAY2)).isEmpty()
    assert spark.read.parquet(path).count() == fixtures.drops(spark).count()


def test_a_batch_is_worked_out_in_partitions_of_bounded_size(spark, tmp_path):
    """The settings hold for the stream's work alone, not for the session that started it."""
    seen, before = {}, {name: spark.conf.get(name, None) for name in jobs.PARTITIONING}
    fixtures.drops(spark).write.parquet(str(tmp_path / "landing"))
    stream = jobs.channel_stream(spark, FILE, str(tmp_path / "landing"))

    def process(batch, dates):
        seen.update({name: batch.sparkSession.conf.get(name) for name in jobs.PARTITIONING})

    jobs._run(FILE, stream, process, str(tmp_path / "ckpt"), True).awaitTermination()
    assert seen == jobs.PARTITIONING
    assert {name: spark.conf.get(name, None) for name in jobs.PARTITIONING} == before
