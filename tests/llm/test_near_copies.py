"""Near-copy groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from settlekit.llm.near_copies import BINS, _compare_blocks, drop_near_copies, near_copy_groups, rows_per_band, sketch, word_set

SCHEMA = "doc_id long, text string"


def brute_force(rows, words, percent):
    """Smallest reachable id per row, by comparing every pair of word sets."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(words, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
                    changed = True
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)]


def made_up_rows():
    """Invented texts: prose, copies with a few changed words, chains of copies, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 12])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append(" ".join(text))
            base = text if rng.random() < 0.3 else base
    rows += ["", None, " \t\n", "one", "ONE", "one two", "É é", "é é", "one two", "x " * 30000]
    return [(1000 - i, t) for i, t in enumerate(rows)] + [(1000, rows[0]), (None, rows[0]), (None, "alone and unnamed")]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_rows()
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA), words, percent / 100).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(brute_force(rows, words, percent), key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_clashing_columns(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b c d e f", 7, "x"), (2, "a b c d e f", 8, "y")], "doc_id long, text string, kept long, bucket string")
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == [(1, "a b c d e f", 7, "x")]


def test_sketch_fills_every_bin_and_estimates_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 5000):
        assert (sketch(rng.integers(0, 2**63, size, dtype=np.uint64)) != np.iinfo(np.uint64).max).all()
    common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    agree = (sketch(np.concatenate([common, a])) == sketch(np.concatenate([common, b]))).mean()
    assert abs(agree - 0.8) < 5 * (0.16 / BINS) ** 0.5
    assert rows_per_band(0.85) == 6


@pytest.mark.parametrize(("first_keys", "found"), [((1, 2), 2), ((1, 1), 0)])
def test_pairs_are_skipped_only_if_an_earlier_bucket_held_both(first_keys, found):
    """The short values of the two sketches agree everywhere; the keys of the first band tell whether it was shared."""
    rows = [
        {"bucket": 9, "left": 0, "right": 0, "side": 0, "band": 1, "set_id": name, "root": name, "sketch": bytes(2 * BINS), "bands": [key, 9]}
        for name, key in zip((b"a", b"b"), first_keys)
    ]
    compared = _compare_blocks(0.85, exact=False)(iter([pa.RecordBatch.from_pylist(rows)]))
    assert sum(batch.num_rows for batch in compared) == found


def test_similar_sets_of_one_bucket_are_linked():
    """Invented texts of 200 words, each beside a copy with four changed words: 186 of 210 word runs are shared."""
    rng = random.Random(4)
    for _ in range(10):
        text = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        changed = rng.sample(range(5, 195, 5), 4)
        copy = ["new" if i in changed else w for i, w in enumerate(text)]
        rows = [
            {"bucket": 9, "left": 0, "right": 0, "side": 0, "band": 0, "set_id": name, "root": name, "sketch": bytes(2 * BINS), "bands": [9], "elements": word_set(" ".join(words), 3).view(np.int64).tolist()}
            for name, words in ((b"a", text), (b"b", copy))
        ]
        links = _compare_blocks(0.85, exact=True)(iter([pa.RecordBatch.from_pylist(rows)]))
        assert [tuple(r.values()) for batch in links for r in batch.to_pylist()] == [(b"a", b"b")]
