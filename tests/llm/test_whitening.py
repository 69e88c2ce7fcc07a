"""Whitened embeddings against numpy over all distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from settlekit.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<double>, x string, weight string"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.2, 0.1])).tolist()
    rows = [(i, v, "x", "w") for i, v in enumerate(vectors + vectors[:40] + [vectors[0]] * 60)]
    odd = [None, [], [None] * 6, [1.0] * 5 + [math.nan], [1.0] * 5 + [-math.inf], [1.0] * 5, [-0.0] * 6]
    return rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[1], None, None), rows[2]]


@pytest.mark.parametrize("weigh_rows", [False, True])
def test_equals_numpy(spark, weigh_rows):
    rows = made_up_vectors()
    valid = [(i, tuple(math.floor(256 * c) for c in v)) for i, v, *_ in rows if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array([x for _, x in valid] if weigh_rows else sorted({x for _, x in valid}))
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4), weigh_rows=weigh_rows).collect()
    assert len(found) == 4 * len(valid)
    by_id = {}
    for r in found:
        by_id.setdefault((r.vec_id, r.component), r)
    signs = {}
    for vec_id, x in valid:
        for k in range(1, 5):
            r = by_id[vec_id, k]
            expected = (np.array(x) - sums / n) @ axes[:, -k] / math.sqrt(variances[-k])
            sign = signs.setdefault(k, math.copysign(1, expected * r.whitened))
            assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
            assert (r.n, r.deviation) == (n, sum(int(n * a - s) ** 2 for a, s in zip(x, sums)))
            assert r.explained == pytest.approx(variances[-k] / variances.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_vectors_without_variance_or_of_any_size(spark):
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).count() == 0
    huge = whiten_embeddings(spark.createDataFrame([(1, [1e15, 2.0], "", ""), (2, [-1e15, 2.0], "", ""), (3, [0.0, 2.0], "", "")], SCHEMA)).collect()
    assert sorted((r.vec_id, int(r.deviation)) for r in huge) == [(1, (3 * 256 * 10**15) ** 2), (2, (3 * 256 * 10**15) ** 2), (3, 0)]
