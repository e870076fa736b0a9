"""From raw web documents to token ids, in five stages.

Each stage takes the documents its predecessor kept, as (spark, docs, sf_dir),
where ``sf_dir`` is the folder with the ``labels`` and ``benchmark`` tables.
All but the last return the columns of ``documents``. Null and empty texts
pass through; documents with a null id are never removed, except that equal
rows count as copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from tallyhouse.llm.reports import table
from tallyhouse.llm.store import broadcast_if_small, saved, saved_texts
from tallyhouse.plans.config import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that are more likely toxic than not."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return saved_texts(docs.where(toxicity.scorer(spark, model)("text") < 0.5), "clean")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates."""
    others = near_duplicates.duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(docs.columns)
    ids_repeat = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if ids_repeat else kept


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    found = decontamination.contained_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials inside the texts and keeps every document."""
    masked = secrets.redact(docs, new_run_folder(spark, "ledger")).withColumn("n_chars", F.length("text").cast("long"))
    return saved_texts(masked, "masked")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it again.

    The ids are written before they are decoded: a task that did both would
    keep two worker processes, each with an encoder's memory.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), path)
    encoded = saved_texts(encoded.withColumn("digest", digest(F.coalesce("text", F.lit("")))).drop("text"), "encoded")
    tokens = bpe.decode(encoded, path)
    intact = digest(F.col("decoded")) == F.col("digest")
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return saved_texts(tokens.select("doc_id", "lang", "source", n_tokens, "ids", intact.alias("intact")), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each from the written result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
