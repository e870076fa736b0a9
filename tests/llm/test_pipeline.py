"""Every stage of the corpus pipeline on a few documents made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_documents import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The credential is made up.
SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, of which every fourth insults, and a benchmark of one item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 80) + (" idiot git " if i % 4 == 0 else " friend ") + prose(i + 1000, 80) for i in range(200)}
    texts |= {300: texts[1] + " more", 301: texts[2], 302: prose(7000) + " " + prose(9999, 30), 303: f"{prose(8000)} {SECRET} end", 304: None, 305: ""}
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(200)], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(9999, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    gone = {"toxicity": set(range(0, 200, 4)), "near_duplicates": {300, 301}, "decontamination": {302}, "secrets": set()}
    for name, removed in gone.items():
        kept = stages[name](spark, docs, folder)
        assert kept.columns == columns
        assert ids - {r["doc_id"] for r in kept.collect()} == removed, name
    masked = {r["doc_id"]: r for r in kept.collect()}
    assert masked[303]["text"] == f"{prose(8000)} [secret] end" and masked[303]["n_chars"] == len(masked[303]["text"])
    assert masked[304]["text"] is None and masked[1]["text"] == docs.where("doc_id = 1").first()["text"]


def test_all_stages_together(spark, folder):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {i for i in range(200) if i % 4} | {303, 304, 305}
    assert all(r["intact"] and r["n_tokens"] == len(np.frombuffer(r["ids"], "<u4")) for r in rows.values())


def test_no_task_both_encodes_and_decodes(spark, folder, monkeypatch, capsys):
    decode, given = corpus_pipeline.bpe.decode, []
    monkeypatch.setattr(corpus_pipeline.bpe, "decode", lambda encoded, path: given.append(encoded) or decode(encoded, path))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.tokenise(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(r["intact"] for r in rows)
    given[0].explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_a_new_ledger_needs_no_python_rows(spark, tmp_path, capsys):
    ledger = corpus_pipeline.secrets._ledger(spark, str(tmp_path / "ledger"))
    ledger.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert ledger.isEmpty() and ledger.columns == ["blob", "spans", "rules"]
