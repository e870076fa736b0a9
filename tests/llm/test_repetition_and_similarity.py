"""Periodic runs, SimHash components and hard negatives against plain versions over all pairs."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import hard_negatives, periodic_runs, reports, simhash


def runs_by_definition(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        for start in range(len(same)):
            if same[start] and (start == 0 or not same[start - 1]):
                stop = next((i for i in range(start, len(same)) if not same[i]), len(same)) + period
                run = words[start:stop]
                smaller = any(run[q:] == run[:-q] for q in range(1, period))
                if len(run) >= max(least, 2 * period) and not smaller:
                    found.append((start, len(run), period))
    return sorted(found, key=lambda x: (x[0], x[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), st.integers(1, 9), st.integers(1, 5), st.sampled_from([2, 5, 12]))
def test_runs_match_their_definition(words, period, times, least):
    words = words + words[-period:] * times
    assert periodic_runs.find_runs(words, least) == runs_by_definition(words, least)


def test_collapsing_keeps_one_period_and_all_other_rows(spark):
    line = "one two three four five six"
    rows = [(1, f"start {line} {line}\n{line}  end", "x"), (2, None, "x"), (3, " \t", "x"), (4, "a " * 30, "x"), (4, "a " * 30, "x"), (5, "no repeats here", "x")]
    docs = spark.createDataFrame(rows, "id long, text string, runs string")
    found = periodic_runs.collapse_repetition(docs).orderBy("id").collect()
    assert [r["collapsed"] for r in found] == [f"start {line} end", "", "", "a", "a", "no repeats here"]
    assert [[tuple(x) for x in r["runs"]] for r in found] == [[(1, 18, 6)], [], [], [(0, 30, 1)], [(0, 30, 1)], []]


def test_run_report_names_the_longest_run(spark):
    words = " ".join("abcdefg") + " " + "x " * 12 + "y " * 13
    report = reports.document_runs(spark.createDataFrame([(1, words), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in report] == [(2, 19, 13, 1, 13000), (0, None, None, None, None)]
    assert all(len(r["runs_sha256"]) == len(r["collapsed_sha256"]) == 64 for r in report)


def components_by_definition(prints: np.ndarray, ids: list[int], radius: int) -> list[int]:
    bits = prints.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= radius
    smallest = np.array(ids)
    while True:
        lower = np.array([smallest[row].min() for row in near])
        if (lower == smallest).all():
            return lower.tolist()
        smallest = lower


def test_fingerprint_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.int64)
    flips = [1 << int(x) for x in rng.integers(0, 62, 600)]
    prints = np.unique([int(seeds[i % 40]) ^ flips[i] ^ flips[i - 1] * (i % 3 > 0) ^ flips[i - 2] * (i % 5 > 2) for i in range(600)] + [-1, 0, 1, 15, 31])
    table = spark.createDataFrame([(int(x),) for x in prints], "fingerprint long")
    for radius in (0, 2, 4):
        roots = {int(x): int(x) for x in prints}

        def root(x, roots=roots):
            while roots[x] != x:
                x = roots[x]
            return x

        for a, b in simhash.linked_fingerprints(table, radius).collect():
            low, high = sorted((root(a), root(b)))
            roots[high] = low
        assert [root(int(x)) for x in prints] == components_by_definition(prints, prints.tolist(), radius)


def test_similar_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper().replace(" ", "\n")), (9, text + " more"), (8, None), (2, ""), (5, "a different text altogether here"), (5, "a different text altogether here"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit(1), "fingerprint": F.lit("x"), "cell": F.lit(0)})
    found = simhash.similar_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 3), (2, 2), (3, 3), (5, 5), (5, 5), (7, 3), (8, 2), (9, 3)]
    assert simhash.similar_documents(docs.limit(0)).collect() == []


def negatives_by_definition(rows: dict, anchors: list[int], positives: int, negatives: int) -> list[tuple]:
    found = []
    for a in anchors:
        scores = sorted(((-sum(x * y for x, y in zip(rows[a][1], v, strict=True)), i) for i, (_, v) in rows.items()))
        for best, p in [(-s, i) for s, i in scores if i != a and rows[i][0] == rows[a][0]][:positives]:
            hard = [(-s, i) for s, i in scores if rows[i][0] != rows[a][0] and 30 * best <= -100 * s <= 90 * best]
            found += [(a, p, rank, i, best, s) for rank, (s, i) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = {i: (i % 3, (centres[i % 6] + rng.normal(size=8) / 9).tolist()) for i in range(300)}
    odd = [(1000, None, [1.0] * 8), (1001, 1, None), (1002, 1, [float("nan")] * 8), (1003, 1, [None] * 8), (1004, 1, [1.0]), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(i, *x) for i, x in vectors.items()] + odd + [(5, *vectors[5])] * 12, "id long, label int, vector array<double>")
    table = table.withColumns({"v": F.lit(0), "cell": F.lit(0), "piece": F.lit(0)})
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, (label, v) in vectors.items()}
    found = hard_negatives.mine(table, F.col("id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == negatives_by_definition(whole, list(range(0, 300, 10)), 3, 4)
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).collect() == []


def test_blocks_meet_without_a_copy_of_all_anchors_in_one_process(spark):
    """Small blocks too: by size alone Spark would broadcast them after they were copied for every group."""
    blocks = spark.range(3).selectExpr("id", "id AS label", "id AS v", "id AS positives")
    packs = spark.range(300).selectExpr("id", "CAST(id AS INT) AS piece")
    met = hard_negatives.block_pairs(blocks, packs)
    assert sorted((r["a_id"], r["piece"]) for r in met.collect()) == [(a, p) for a in range(3) for p in range(300)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_tree_bounds_spare_most_scores_of_close_anchors():
    rng = np.random.default_rng(4)
    anchors = np.floor(256 * (rng.normal(size=32) + rng.normal(size=(200, 32)) / 100))
    others = np.floor(256 * rng.normal(size=(1000, 32)))
    exact = anchors @ others.T
    low, high = np.sort(exact, axis=1)[:, -20], np.full(200, np.inf)
    found, worked = hard_negatives.AnchorTree.of(anchors).scores(others, low, high)
    inside = exact >= low[:, None]
    assert (found[inside] == exact[inside]).all()
    assert worked < 0.3 * exact.size
