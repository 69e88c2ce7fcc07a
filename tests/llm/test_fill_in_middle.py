"""Documents with gaps against a plain rewrite of single texts, and the compressed set of token ends."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm.fill_in_middle import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, fill_in_middle, restored_text, token_ends

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def expected_row(doc_id, text):
    text = text or ""
    tokens = re.findall(TOKEN, text)
    n, digest = len(tokens), hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), output


def test_rows(spark, docs, no_docs, rows):
    odd = [(i, t, None, None) for i, t in enumerate(["a <P> b", "<S", "x <", "> y <M", " a\x0b\x0cb c ", "<S>", " "] * 12)]
    frame = docs.union(spark.createDataFrame(odd, docs.schema))
    found = fill_in_middle(frame).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(expected_row(r[0], r[1]) for r in rows + odd)
    assert Counter((r.doc_id, r.restored) for r in found) == Counter((r[0], r[1] or "") for r in rows + odd)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (np.arange(5, 60000, 300), ArrayContainer),
        (np.arange(100, 60000), RunContainer),
        (np.flatnonzero(np.random.default_rng(1).random(1 << 16) < 0.4), BitmapContainer),
    ],
)
def test_containers(values, kind):
    values = np.concatenate([values, values + (3 << 16), [9 << 16]])
    found = BoundarySet(values)
    assert isinstance(found._containers[0], kind)
    assert len(found) == len(values)
    assert [found.select(i) for i in range(len(values))] == values.tolist()


def test_token_ends_of_long_texts():
    text = "a " * 70000 + "word " * 20000 + " \n"
    ends = token_ends(text)
    expected = [m.end() for m in re.finditer(TOKEN, text)]
    assert [ends.select(i) for i in range(len(ends))] == expected
