"""Repeated passages against a search over all windows of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from settlekit.llm.repeats import remove_repeats

LAST = float("inf")


def expected_rows(rows, length):
    """Row per row: words, repeats and the other words, by looking up every window in a table of its first document."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    place = [LAST if r[0] is None else r[0] for r in rows]
    first = {}
    for p, w in zip(place, words):
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(p, first.get(key, LAST))
    found = Counter()
    for r, p, w in zip(rows, place, words):
        hit = [False] * len(w)
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < p:
                hit[i : i + length] = [True] * length
        found[r[0], len(w), sum(hit), " ".join(x for x, h in zip(w, hit) if not h)] += 1
    return found


def rows_of(df):
    return Counter((r.doc_id, r.n_words, sum(b - a for a, b in r.repeats), r.kept_text) for r in df.collect())


@pytest.mark.parametrize("length", [1, 2, 3, 7, 50])
def test_odd_rows(docs, rows, length):
    assert rows_of(remove_repeats(docs, length)) == expected_rows(rows, length)


def test_passages_that_start_and_end_anywhere(spark):
    """Made-up texts: pieces of three shared passages, some changed in one word, between words of their own; one text has thousands of copies of a window."""
    rng = random.Random(5)
    passages = [[f"w{rng.randrange(400)}" for _ in range(200)] for _ in range(3)] + [["same"] * 200]
    rows = []
    for doc in range(400):
        words = []
        for _ in range(rng.randrange(5)):
            start, piece = rng.randrange(150), rng.choice(passages)
            piece = piece[start : start + rng.choice([40, 50, 51, 80, 150])]
            if piece and rng.random() < 0.3:
                piece = [*piece]
                piece[rng.randrange(len(piece))] = "changed"
            words += [f"own{doc}"] * rng.randrange(3) + piece
        rows.append((doc * 3 % 400, " ".join(words), "s", "l"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, anchor string, runs string")
    assert rows_of(remove_repeats(frame, 50)) == expected_rows(rows, 50)


def test_repeats_are_as_long_as_they_can_be(spark):
    text = " ".join(f"w{i}" for i in range(300))
    frame = spark.createDataFrame([(1, text), (2, "a b " + text + " c")], "doc_id long, text string")
    assert {r.doc_id: r.repeats for r in remove_repeats(frame).collect()} == {1: [], 2: [[2, 302]]}


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0
