"""Secret scanning of many versions of many files, each distinct content scanned once.

The ledger is a table of findings keyed by the SHA-256 digest of a content
("blob") and the version of the rules that scanned it. A run adds rows only
for pairs of blob and rule version that the ledger lacks, so a new crawl costs
its new texts, and a new rule version costs one pass. Findings are then joined
back to every path and version that holds the blob.

A null text counts as empty. Repeated rows share one scan and are all
reported. Offsets count characters (code points), ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import unused_name

RULES_VERSION = "4"
ASCII = re.IGNORECASE | re.ASCII
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", ASCII)
#: A run that a longer minimum rejects holds no shorter one that it would accept, so the length is part of the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A private key up to its END line. Without one, up to the last base64 that follows: runs that are no plain word, and lines of nothing else.
PRIVATE_KEY = re.compile(
    r"""
    -----BEGIN\ [A-Z ]*PRIVATE\ KEY-----
    (?: [^-]*+ (?:-(?!----)[^-]*+)*+ -----END\ [A-Z ]*PRIVATE\ KEY-----
      | (?: (?:\\+[nrt]|[\s"'`,>\#*|])*+
            (?: (?:Proc-Type|DEK-Info):\ [A-Z0-9,-]++
              | (?!(?:[A-Za-z][a-z]*+|[A-Z]++)(?![A-Za-z0-9+/=]))[A-Za-z0-9+/=]++
              | [A-Za-z0-9+/=]++(?=["'`]?[^\S\n]*(?:\\+[nr]|\n|\Z))
            )
        )*+
    )
    """,
    re.VERBOSE,
)
#: Further credential forms, by kind: a text that the pattern needs, and the pattern.
MORE = {
    "private_key": ("PRIVATE KEY-----", PRIVATE_KEY),
    "bearer": ("earer ", re.compile(r"\b[Bb]earer [A-Za-z0-9._~+/-]{20,}=*")),
    "jwt": ("eyJ", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    "url_login": ("://", re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/:@]{3,}@")),
}
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, *MORE)
#: Findings are sent to every executor while they hold at most so many spans.
BROADCAST_SPANS = 500_000
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start and then in the order of ``KINDS``."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for kind, (needed, pattern) in MORE.items():
        if needed in text:
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """The rows at ``path``, none if it does not exist yet."""
    schema = f"blob string, spans {SPANS}, rules string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # An empty list of Python rows would start worker processes of its own kind, which then stay.
        return spark.range(0).selectExpr("cast(null as string) blob", f"cast(null as {SPANS}) spans", "cast(null as string) rules")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "stop"), x, strict=True)) for x in find_secrets(t.as_py())] for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["blob", "spans"])


def update_ledger(versions: DataFrame, ledger: str, text: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """Scans the blobs of ``versions`` that rule version ``rules`` has not seen and appends them to the ledger.

    ``versions`` holds one row per path and version. Returns the rows of the
    ledger for this rule version. A blob without secrets has an empty list.
    """
    spark = versions.sparkSession
    seen = _ledger(spark, ledger).where(F.col("rules") == rules)
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("_text"))
    unseen = blobs.dropDuplicates(["blob"]).join(seen.select("blob"), "blob", "left_anti")
    scanned = unseen.select("blob", "_text").mapInArrow(_scan, f"blob string, spans {SPANS}").withColumn("rules", F.lit(rules))
    scanned.write.mode("append").parquet(ledger)
    return _ledger(spark, ledger).where(F.col("rules") == rules).select("blob", "spans")


def find_in_versions(versions: DataFrame, ledger: str, text: str = "text", rules: str = RULES_VERSION) -> DataFrame:
    """``versions`` without their text, with ``blob`` and the ``spans`` of its secrets (null if there are none).

    Columns that already have these names are replaced.
    """
    findings = update_ledger(versions, ledger, text, rules).where(F.size("spans") > 0).dropDuplicates(["blob"])
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return versions.withColumn("blob", F.sha2(content, 256)).drop("spans", text).join(findings, "blob", "left")


def redact(docs: DataFrame, ledger: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; secrets that overlap are masked as one."""
    findings = update_ledger(docs, ledger, text).where(F.size("spans") > 0).dropDuplicates(["blob"])
    key, places = unused_name(docs, "blob"), unused_name(docs, "spans")
    findings = findings.select(F.col("blob").alias(key), F.col("spans").alias(places))
    spans = findings.agg(F.sum(F.size(places))).first()[0] or 0
    findings = F.broadcast(findings) if spans <= BROADCAST_SPANS else findings
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    found = docs.withColumn(key, blob).join(findings, key, "left").drop(key)

    def mask_all(value: str, spans: list) -> str:
        out, end = [], 0
        for span in spans:
            if span["start"] >= end:
                out += [value[end : span["start"]], mask]
            end = max(end, span["stop"])
        return "".join([*out, value[end:]])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts, spans = batch.schema.get_field_index(text), batch.column(text), batch.column(places)
            clean = [mask_all(x.as_py(), y.as_py()) if y.is_valid and x.is_valid else x.as_py() for x, y in zip(texts, spans, strict=True)]
            yield batch.set_column(at, text, pa.array(clean, pa.string())).drop_columns([places])

    return found.mapInArrow(masked, docs.schema)
