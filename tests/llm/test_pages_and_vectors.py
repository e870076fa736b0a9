"""Web archives, URL verdicts and vector search, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import knn, url_filter, warc

RULES = (("block", "net/"), ("allow", "example.net/en/"))


def test_archive_returns_every_page(spark, tmp_path):
    big = "é" * 80
    html = [None, "", "short", "short", big, big, big, "<p>\r\n\r\nWARC/1.1\r\n</p>" * 20, "x" * 3_000_000]
    urls = [None, "", "no scheme", "http://A.example.org/x?y#z", "http://b.example.org/", "http://b.example.org/", "https://c.net", "http://u:p@d.org:80/a b\n", "ftp://é.org/ü"]
    pages = spark.createDataFrame([(9 - i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string, key string")
    found = {r["page_id"]: r for r in warc.archive_and_read(pages, str(tmp_path / "warc")).collect()}
    for i, text in enumerate(html):
        raw, row = (text or "").encode(), found[9 - i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert row["refers_to"] == (3 if 9 - i in (4, 5) else None)
        assert row["record_type"] == ("revisit" if row["refers_to"] else "response")
        assert row["payload"] == (None if row["refers_to"] else raw)
    assert warc.archive_and_read(pages.limit(0), str(tmp_path / "none")).isEmpty()


def test_captures_that_share_page_and_url_are_read_apart(spark, tmp_path):
    rows = [(page, url, f"{html} of {page}") for page in (None, -1, 0, 5) for url in (None, "http://a.net/x y") for html in ("first", "second", "third")]
    rows += [(page, "http://a.net/", "shared " * 50) for page in (None, -1, -2, 5, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.archive_and_read(pages, str(tmp_path / "warc")).collect()
    kept = [(r["page_id"], r["payload_digest"], r["refers_to"]) for r in found]
    want = [(page, hashlib.sha256(html.encode()).hexdigest(), -2 if html[:6] == "shared" and page in (-1, 5) else None) for page, _, html in rows]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_url_rules_and_odd_urls(spark):
    urls = {
        "http://WWW.a.net/x?q": ("www.a.net", "/x", "net/", "block"), "http://example.net/en/1#y": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"), "http://a.net": ("a.net", "", None, None), "a.net/": ("", "", None, None), "": ("", "", None, None),
    }
    rows = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, verdict string")
    for r in url_filter.judge_urls(rows, RULES).collect():
        host, path, rule, verdict = urls.get(r["url"], ("", "", None, None))
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(rows.limit(0), RULES).isEmpty()


def test_url_verdicts_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([("http://a.net/x", "1", "2", "3", "4")], "url string, _fit string, _grams string, ratios string, _ratios string")
    found = url_filter.judge_urls(rows, RULES).first()
    assert (found["_fit"], found["_grams"], found["ratios"], found["_ratios"], found["rule"]) == ("1", "2", "3", "4", "net/")


def test_url_spelling_decides_where_no_rule_fits(spark):
    good, bad = [f"http://example.net/en/garden-{i}" for i in range(60)], [f"http://x{i}.net/zzqq-xxkk-{i}" for i in range(60)]
    tried = ["http://other.org/garden-7", "http://other.org/zzqq-xxkk-7"]
    rows = spark.createDataFrame([(u,) for u in good + bad + tried], "url string")
    found = {r["url"]: r["url_score"] for r in url_filter.judge_urls(rows, RULES).collect()}
    assert found[tried[0]] > found[tried[1]]


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    vectors += [(300 + i, [1.0] * 8) for i in range(40)]
    odd = [(400, None), (401, [None] * 8), (402, [math.nan] * 8), (403, [math.inf] * 8), (420, [1.0]), (440, [])]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>").repartition(5)
    found = {tuple(r) for r in knn.top_matches(table, F.col("id") % 20 == 0, k=7).collect()}
    whole, want = {i: np.floor(64 * np.array(v)) for i, v in vectors}, set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == want
    assert knn.top_matches(table.limit(0), F.lit(True), k=3).isEmpty()


def test_repeated_vectors_take_one_rank(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    vectors += [(i, [3 * x for x in v]) for i, v in vectors[1::9]]
    rows = [r for i, r in enumerate(vectors) for _ in range(30 if i % 5 < 2 else 1)]
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)
    found = sorted(tuple(r) for r in knn.top_matches(table, F.col("id") % 20 == 0, k=7).collect())
    whole, want = [(i, np.floor(64 * np.array(v))) for i, v in vectors], []
    for q in range(0, 300, 20):
        best = sorted({(-int(own @ v), i) for j, own in whole if j == q for i, v in whole if i != q})[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == want


def test_clustered_vectors_are_mostly_skipped(spark):
    """Ten tight groups: the matches equal brute force, and few candidates are copied to each cell of queries."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(10, 16))
    v = centres[np.arange(3000) % 10] + 0.02 * draw.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id long, vector array<double>").repartition(4)
    is_query = F.col("id") % 100 < 10
    found = {tuple(r) for r in knn.top_matches(table, is_query, k=5).collect()}
    whole, want = np.floor(64 * v).astype(int), set()
    for q in (i for i in range(3000) if i % 100 < 10):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == want
    rows = knn.quantised(table.withColumn("is_query", is_query), "id", "vector", 64)
    pivots = knn.far_apart(np.array([r["v"] for r in rows.limit(500).collect()], float), knn.PIVOTS)
    cells = knn._bounds(knn._with_cells(rows, pivots), pivots, 5)
    own = knn._nearest(whole.astype(float), pivots)[0]
    copied = sum(len(cells.needed(c, whole.astype(float), own)) for c in range(len(pivots)))
    assert copied < 0.3 * len(pivots) * len(v)


def test_records_have_the_mandatory_fields():
    digest = hashlib.sha256(b"<p>").hexdigest()
    response, payload = warc.parse_record(warc.record(1, "http://a.net/", b"<p>", digest, None, "2026-01-02T03:04:05Z"))
    revisit, nothing = warc.parse_record(warc.record(2, "http://a.net/", b"<p>", digest, 1, "2026-01-02T03:04:05Z"))
    for fields in (response, revisit):
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "Content-Type"} <= set(fields)
        assert fields["WARC-Date"] == "2026-01-02T03:04:05Z"
    assert "WARC-Profile" not in response and revisit["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert (payload, nothing) == (b"<p>", b"")
