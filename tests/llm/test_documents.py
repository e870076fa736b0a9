"""Operators on documents, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, language, near_duplicates, quality, secrets, toxicity

WORDS = "river stone cloud green paper window silver garden market winter summer bridge yellow candle forest".split()
SCHEMA = "doc_id long, text string, lang string, source string, score double, ids string"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing"]) for _ in range(words))


def documents(spark, texts):
    """Documents with columns that clash with the operators' own and null metadata."""
    return spark.createDataFrame([(i, t, None, None, 7.0, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "!!!", "a", "🙂 é", "x" * 50_000]


def test_near_duplicates_links_copies_and_leaves_others(spark):
    base = prose(1, 200).split(" ")
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), prose(2, 200), None, None, "", "", "one two", "one two", "one three"]
    found = near_duplicates.duplicate_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10}
    assert {r["doc_id"]: r["class_size"] for r in found}[1] == 3


def test_near_duplicates_count_repeats(spark):
    """The same shingles in very different numbers are not alike."""
    once = prose(3, 40)
    found = near_duplicates.duplicate_classes(documents(spark, [once, " ".join([once] * 6)])).collect()
    assert len({r["class_id"] for r in found}) == 2


def test_near_duplicates_around_a_common_passage_equal_brute_force(spark):
    """Many texts share a long passage; only some pairs of them are similar enough."""
    draw, passage = random.Random(4), [f"common{i}" for i in range(100)]
    own = [[f"own{i // 2}x{j}" for j in range(draw.randint(18, 45))] for i in range(120)]
    texts = [" ".join(passage + words + ["odd"] * (i % 2)) for i, words in enumerate(own)]
    bags = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (t.split(" ") for t in texts)]
    root = list(range(len(bags)))
    for a, x in enumerate(bags):
        for b, y in enumerate(bags[:a]):
            if len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    assert 10 < len(set(root)) < 115 and found == dict(enumerate(root))


def test_contained_items_equal_brute_force(spark):
    """Items cut from the documents, whole or in part, and phrases of one to four words."""
    draw = random.Random(6)
    texts = [prose(i, draw.randint(1, 400)) for i in range(60)] + ODD
    cut = [texts[i].split(" ")[3 : 3 + n] + prose(i + 500, more).split(" ") for i, n, more in [(1, 30, 1), (2, 30, 30), (3, 9, 1), (4, 60, 9), (5, 50, 1)]]
    items = [*map(" ".join, cut), *[" ".join(texts[i].split(" ")[:n]) for i, n in [(6, 4), (7, 3), (8, 2)]], "Zebra", None, "", "!"]

    def shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    expected = {}
    for n, item in enumerate(items):
        width = min(5, len(re.findall(r"[^\W_]+", item or "")))
        own = shingles(item, width) if width else set()
        for d, text in enumerate(texts):
            if own and len(own & shingles(text, width)) >= 0.8 * len(own):
                expected[d, n] = len(own & shingles(text, width)) / len(own)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), table).collect()
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == pytest.approx(expected)
    assert {item for _, item in expected} >= {0, 4, 5, 6, 7}


def test_tokens_equal_the_library_and_decode_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    draw = random.Random(5)
    noise = ["".join(draw.choice(" \n\ta'sté²1.🙂\x1c\x85") for _ in range(30)) for _ in range(200)]
    texts = [*ODD, "a<|endoftext|> b", "it's  two \n lines ", prose(1), *noise]
    docs = documents(spark, texts).withColumn("ids", F.lit("clash"))
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert len(rows) == len(texts)


# The credentials below are made up for the tests.
def test_frequent_words_are_counted_in_every_document(spark):
    word = "translate(CAST(id AS STRING), '0123456789', 'abcdefghij')"
    docs = spark.range(30_000).selectExpr(f"concat('and ', {word}, if(id < 5, ' or', '')) AS text")
    assert len(bpe.frequent_words(docs)) == 30_002
    assert sorted(bpe.frequent_words(docs, words=10)) == ["and", "or"]
    assert bpe.frequent_words(docs.limit(0)) == []


def test_words_merged_together_get_the_ids_of_single_ones():
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(5)
    words = [rng.choice(list(b" aehinorst\0\xc3\xa9"), n).astype(np.uint8).tobytes() for n in range(80) for _ in range(20)]
    assert vocabulary.merge_all(words) == [np.array(vocabulary.merge(w), "<u4").tobytes() for w in words]


def test_secrets_are_found_once_per_blob_and_masked(spark, tmp_path):
    token, access = "token = 'abcdef123456'", "AKIA" + "A1B2C3D4E5F6G7H8"
    texts = [f"é {token} end", f"é {token} end", f"{access} and {'ab' * 16}", "token=short", *ODD]
    docs, ledger = documents(spark, texts), str(tmp_path / "ledger")
    found = {r["doc_id"]: [tuple(x) for x in r["spans"] or []] for r in secrets.find_in_versions(docs, ledger).collect()}
    assert found[0] == found[1] == [("assign", 2, 2 + len(token) - 1)]
    assert found[2] == [("access", 0, 20), ("hex", 25, 57)]
    assert all(not found[i] for i in range(3, len(texts)))
    blobs = {hashlib.sha256((t or "").encode()).hexdigest() for t in texts}
    assert spark.read.parquet(ledger).count() == len(blobs)
    secrets.find_in_versions(docs.union(documents(spark, ["new"])), ledger)
    assert spark.read.parquet(ledger).count() == len(blobs) + 1
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, ledger).collect()}
    assert clean[0] == "é [secret]' end" and clean[2] == "[secret] and [secret]" and clean[4] is None


# Random characters in the form of private keys, made up for the tests.
def test_private_keys_are_masked_whole(spark, tmp_path):
    draw = random.Random(5)
    lines = ["".join(draw.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 21)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n"
    keys = [between.join([begin, *lines, *last]) for between in ("\n", "\r\n", r"\n", " ") for last in ([end], [])]
    keys += ["\n".join([begin, headers, *lines, *last]) for last in ([end], [])] + [begin]
    docs = documents(spark, [f"before {key} after it" for key in keys] + ["\n".join([begin, *lines, keys[0], "after it"])])
    clean = [r["text"] for r in secrets.redact(docs, str(tmp_path / "ledger")).orderBy("doc_id").collect()]
    assert clean == ["before [secret] after it"] * len(keys) + ["[secret]\n[secret]\nafter it"]


# Logins made up for the tests.
def test_long_logins_in_urls_are_masked(spark, tmp_path):
    docs = documents(spark, [f"see https://{'u' * n}:{'p' * n}@example.org/x" for n in (3, 200, 5000)])
    assert {r["text"] for r in secrets.redact(docs, str(tmp_path / "ledger")).collect()} == {"see [secret]example.org/x"}


# Mild insults and their disguised spellings, made up for the tests.
def test_toxicity_sees_through_disguises(spark):
    texts = [prose(i) + (" idiot " if i % 4 == 0 else " friend ") + prose(i + 1000) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), labels, F.lit(True))
    tried = ["you 1d10t there", "you i d i o t there", "you idiiiiot there", "you friend there", *ODD]
    scores = [r["score"] for r in toxicity.score(documents(spark, tried), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:]) and all(0 <= x <= 1 for x in scores)


# A mild insult in disguised spellings, made up for the test.
@pytest.mark.parametrize("insult", ["g\u0142upek", "\u0434\u0443\u0440\u0430\u043a", "\U0001d41d\U0001d428\U0001d41f\U0001d41e"])
def test_toxicity_reads_letters_of_all_scripts(spark, insult):
    """Made-up insults in Polish, Cyrillic and mathematical letters, learned from labels."""
    texts = [prose(i) + f" {insult if i % 4 == 0 else 'friend'} " + prose(i + 1000) for i in range(240)]
    docs, labels = documents(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.lit(True))
    found = toxicity.score(documents(spark, [f"you {insult} there", "you friend there", "\u0434\u0440\u0443\u0433 \u043c\u043e\u0439"]), model)
    assert [r["score"] > 0.5 for r in found.orderBy("doc_id").collect()] == [True, False, False]


def test_doubled_letters_are_read_as_the_lattice_reads_them():
    rng, draw = np.random.default_rng(1), random.Random(1)
    model = memoryview(np.log(rng.dirichlet(np.ones(27), 27**3)).astype(np.float32))
    words = ["".join(draw.choice("abcdE\u00e9") * draw.choice([1, 1, 1, 2, 3]) for _ in range(draw.randint(1, 9))) for _ in range(3000)]
    read = [(toxicity.decode_doubled(word, model), toxicity.decode(word, model)) for word in words]
    assert sum(quick is not None for quick, _ in read) > 1000
    assert all(quick in (None, full) for quick, full in read)


def test_toxicity_sees_through_slight_disguises(spark):
    texts = [prose(i) + (" idiot git " if i % 4 == 0 else " friend ") + prose(i + 1000) for i in range(240)]
    docs, labels = documents(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    tried = [f"you {x} there" for x in ("iidiot", "idiott", "idIiIot", "i  d  i  o  t", "i\td\ti\to\tt", "i\nd\n\ni\r\no\nt", "i--d--i--o--t")]
    model = toxicity.fit(docs, labels, F.lit(True))
    assert all(r["score"] > 0.5 for r in toxicity.score(documents(spark, tried), model).collect())
    assert model.restore("you g i t there") == "you git there"


def test_languages_of_held_out_texts(spark):
    common = {
        "en": "the and with this that from have which there would", "de": "der und nicht eine auch sich werden über durch schon",
        "fr": "les des dans pour cette avec leur mais être toujours", "es": "los las para esta pero como entre cuando también siempre",
    }
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(common[x].split(), k=30)), x) for i, x in enumerate(list(common) * 40)]
    docs = spark.createDataFrame([*rows, *[(1000 + i, t, None) for i, t in enumerate(ODD)]], "doc_id long, text string, lang string")
    model = language.fit(docs, F.col("doc_id") < 100)
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == x for i, _, x in rows)
    assert [found[1000 + i]["lang_pred"] == "und" for i in range(len(ODD))] == [True, True, True, True, False, False, False]
    nothing = language.fit(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    junk = ["".join(random.Random(i).choice("#$%&* Z9") for _ in range(300)) for i in range(100)]
    texts = [x for i in range(100) for x in (prose(i), junk[i])]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)], "doc_id long, quality int")
    docs = documents(spark, [*texts, *ODD])
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.fit(docs, labels, F.lit(True))).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(100, 200))
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == len(texts) + len(ODD)


def test_empty_tables(spark, tmp_path):
    none, path = documents(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.duplicate_classes(none).isEmpty()
    assert decontamination.contained_items(none, items).isEmpty()
    assert bpe.encode(none, path).isEmpty()
    assert secrets.find_in_versions(none, str(tmp_path / "ledger")).isEmpty()
    assert toxicity.score(none, toxicity.fit(none, labels, F.lit(True))).isEmpty()
    assert quality.score(none, quality.fit(none, labels, F.lit(True))).isEmpty()
