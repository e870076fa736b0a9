"""SQL-text helpers quote names and literals so any text survives."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.functions.sql import ident, literal
from tallyhouse.functions.text import is_null_sentinel, nulls_last_key, strip_white_space, trim_to_null


def test_literal_round_trips_awkward_text(spark):
    texts = ["plain", "it's", "back\\slash", "\\N", "quote\"d", "", "tab\tand\nnewline"]
    got = spark.range(1).select(*[F.expr(literal(t)).alias(f"c{i}") for i, t in enumerate(texts)]).first()
    assert list(got) == texts


def test_ident_quotes_odd_names(spark):
    df = spark.createDataFrame([(1,)], "`odd name` int")
    assert df.selectExpr(f"{ident('odd name')} + 1 AS x").first()["x"] == 2


def test_text_helpers(spark):
    df = spark.createDataFrame([(" Null ",), ("\\N",), ("nu ll",), (None,), ("  ",), ("\tEast \n",)], "t string")
    rows = df.select(
        "t",
        is_null_sentinel("t").alias("s"),
        trim_to_null("t").alias("trimmed"),
        strip_white_space("t").alias("stripped"),
    ).collect()
    got = {r["t"]: (r["s"], r["trimmed"], r["stripped"]) for r in rows}
    assert got[" Null "] == (True, "Null", "Null")
    assert got["\\N"][0] is True and got["nu ll"][0] is False and got[None][0] is False
    assert got["  "][1] is None
    assert got["\tEast \n"] == (False, "\tEast \n", "East")


def test_nulls_last_key_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (1, "b"), (1, "a")], "k int, v string")
    first = df.groupBy("k").agg(F.min(nulls_last_key(["v"])).alias("m")).first()["m"]
    assert first["v0"] == "a"
