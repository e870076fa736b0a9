"""Worker processes serve many jobs; what one remembers must not take memory from the next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm import bpe, near_duplicates, toxicity
from tallyhouse.llm.letters import LETTERS
from tallyhouse.llm.lexicon import compile_lexicon


def _encoder(folder, monkeypatch):
    np.save(folder / "words.npy", compile_lexicon([b"a"], [[1]]))
    monkeypatch.setattr(bpe.SparkFiles, "get", lambda name: str(folder / name))
    return bpe.shared_encoder(None, "words.npy")


def _restorer():
    return toxicity.Restorer(np.zeros((LETTERS**3, LETTERS), np.float32))


def test_tasks_of_one_job_share_what_they_learn(tmp_path, monkeypatch):
    assert _encoder(tmp_path, monkeypatch) is _encoder(tmp_path, monkeypatch)
    first = _restorer()
    first("plain words")
    assert _restorer().known == first.known != {}


def test_another_kind_of_work_does_not_keep_the_encoder(tmp_path, monkeypatch):
    before = _encoder(tmp_path, monkeypatch)
    _restorer()
    assert _encoder(tmp_path, monkeypatch) is not before


def test_near_duplicates_start_with_free_memory():
    restorer = _restorer()
    restorer("plain words")
    ids, bags = pa.array([1]), pa.array([[1, 2, 3]], pa.list_(pa.int64()))
    assert len(list(near_duplicates._as_sets(iter([pa.RecordBatch.from_arrays([ids, bags], ["node", "shingles"])])))) == 1
    assert restorer.known == {}
