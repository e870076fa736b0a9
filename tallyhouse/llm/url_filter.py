"""Accepting or blocking URLs by rules and, where no rule fits, by how the URL is spelled.

Two smoothed Markov models over characters are counted from the URLs that
rules decide: one from the accepted, one from the blocked. Each predicts a
character from the two before it and backs off to shorter contexts where
those are rare. The mean difference of the log-likelihoods per character
judges every other URL against a threshold calibrated on both groups.

Everything is SQL functions. URLs that are null or lack ``://`` have an empty
host and path, fit no rule and are judged by the method like the rest: an
empty spelling scores 0. If rules decide no URL of one kind, all others get
the verdict ``allow``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import saved, unused_name

#: Characters with a symbol of their own, from 1; a 9 stands for any digit. 0 is any other, START precedes the text.
ALPHABET = string.ascii_lowercase + "9./-"
START = len(ALPHABET) + 1
SYMBOLS = START + 1
GRAMS = SYMBOLS**3
SMOOTHING = 5.0

ALLOW, BLOCK = "allow", "block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty unless the URL has a ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The verdict and text of the longest rule that fits, as a struct; null if none does.

    A rule's text is a host and the beginning of a path, as in
    ``example.net/en/``; it fits the host and its subdomains.
    """
    fitting = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def spelling(host: Column, path: Column) -> Column:
    """Number of every three symbols in a row, one per character."""
    text = F.translate(F.lower(F.concat(host, path)), "012345678", "9" * 9)
    symbols = F.when(text == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    )
    start = F.array(F.lit(START))
    before, last = F.concat(start, start, symbols), F.concat(start, symbols)
    pairs = F.zip_with(before, last, lambda a, b: a * SYMBOLS + b)
    return F.filter(F.zip_with(pairs, symbols, lambda ab, c: ab * SYMBOLS + c), lambda g: g.isNotNull())


def log_ratios(known: DataFrame) -> DataFrame:
    """One row with the array ``ratios``: how much likelier accepted URLs are to continue so, for every three symbols.

    ``known`` has ``verdict`` and ``grams``. The array's length depends on the
    alphabet alone.
    """
    spark = known.sparkSession
    counts = known.select("verdict", F.explode("grams").alias("gram")).groupBy("gram")
    counts = counts.agg(*[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in (ALLOW, BLOCK)])
    grid = spark.range(GRAMS).select(F.col("id").cast("int").alias("gram")).join(counts, "gram", "left").na.fill(0)
    last, middle = F.col("gram") % SYMBOLS, F.floor(F.col("gram") / SYMBOLS) % SYMBOLS
    context = F.floor(F.col("gram") / SYMBOLS)
    grid = grid.select("gram", ALLOW, BLOCK, last.alias("last"), middle.alias("middle"), context.alias("context"))

    def summed(by: list[str]) -> DataFrame:
        return grid.groupBy(by).agg(*[F.sum(v).alias(f"{v}_{'_'.join(by)}") for v in (ALLOW, BLOCK)])

    for by in (["last"], ["middle"], ["middle", "last"], ["context"]):
        grid = grid.join(F.broadcast(summed(by)), by)
    total = {v: F.sum(v).over(Window.partitionBy()) for v in (ALLOW, BLOCK)}

    def likely(v: str) -> Column:
        single = (F.col(f"{v}_last") + 1) / (total[v] + SYMBOLS)
        double = (F.col(f"{v}_middle_last") + SMOOTHING * single) / (F.col(f"{v}_middle") + SMOOTHING)
        return (F.col(v) + SMOOTHING * double) / (F.col(f"{v}_context") + SMOOTHING)

    ratio = grid.select("gram", F.log(likely(ALLOW) / likely(BLOCK)).cast("float").alias("ratio"))
    return ratio.agg(F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``url_score``, replacing columns of these names."""
    host, path = url_parts(F.col(url))
    split = pages.withColumns({"host": host, "path": path})
    fit, spelled, model = (unused_name(split, x) for x in ("_fit", "_grams", "_ratios"))
    ruled = split.withColumn(fit, longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn(spelled, spelling(F.col("host"), F.col("path")))
    known = ruled.where(F.col(fit).isNotNull()).select(F.col(f"{fit}.verdict").alias("verdict"), F.col(spelled).alias("grams"))
    ratios = F.broadcast(saved(log_ratios(known), "url-model").withColumnRenamed("ratios", model))

    def scored(df: DataFrame, grams: str) -> DataFrame:
        size = F.greatest(F.size(grams), F.lit(1))
        with_model = df.crossJoin(ratios)  # a single row
        total = F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.col(model)[g])
        return with_model.withColumn("url_score", total / size).drop(model)

    by = {v: F.when(F.col("verdict") == v, F.col("url_score")) for v in (ALLOW, BLOCK)}
    spread = {v: F.coalesce(F.stddev_pop(x), F.lit(0.0)) + 1e-6 for v, x in by.items()}
    middle = (F.avg(by[ALLOW]) * spread[BLOCK] + F.avg(by[BLOCK]) * spread[ALLOW]) / (spread[ALLOW] + spread[BLOCK])
    threshold = scored(known, "grams").agg(middle.alias("threshold")).first()[0]
    by_method = F.when(F.col("url_score") >= F.lit(threshold), ALLOW).otherwise(BLOCK) if threshold is not None else F.lit(ALLOW)
    judged = scored(ruled, spelled).withColumns({"rule": F.col(f"{fit}.rule"), "verdict": F.coalesce(F.col(f"{fit}.verdict"), by_method)})
    return judged.drop(fit, spelled)
