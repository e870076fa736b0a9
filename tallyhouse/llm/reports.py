"""Each operator applied to a folder of exported tables, in the form other tools consume."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    decontamination,
    knn,
    language,
    near_duplicates,
    periodic_runs,
    quality,
    secrets,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from tallyhouse.llm.store import saved_texts
from tallyhouse.plans.config import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold, by a checksum of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in four is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; one fold in five is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit(docs, table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    scores = saved_texts(scored.select("doc_id", "held_out", "score"), "toxicity")
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``vocabulary`` is the path of a byte-level BPE file; by default the
    50k one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return saved_texts(token_digests(bpe.decode(bpe.encode(docs, path).drop("text"), path)), "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, from a new ledger."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_in_versions(docs, new_run_folder(spark, "ledger"))

    def listed(spans: Column) -> Column:
        texts = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"]))
        return F.coalesce(F.array_join(texts, ","), F.lit(""))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = [F.coalesce(F.size(of_kind(kind)), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    base = F.sha2(listed(of_kind(*secrets.BASE_KINDS)).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, listed(F.col("spans")).alias("spans"))


#: Verdict and rule, a host and the beginning of a path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is accepted, by rule or by its spelling."""
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it that the document holds."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    found = knn.top_matches(vectors, F.col("vec_id") % 20 == 0, k=20, key="vec_id", vector="embedding")
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a newly written web archive."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return warc.archive_and_read(pages, new_run_folder(spark, "warc")).drop("payload")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; one fold in five is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit(docs, table(spark, folder, "labels"), ~held_out)
    scored = quality.score(docs.select("doc_id", "text", "source", "lang", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among those it is linked to."""
    found = simhash.similar_documents(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document how many passages repeat back to back, the longest of them, and digests of all and of the collapsed text."""
    found = periodic_runs.collapse_repetition(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"], x.alias("run")))
    longest = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        *[F.col(f"run.{x}").alias(x) for x in ("start", "length", "period")],
        F.floor(1000 * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
