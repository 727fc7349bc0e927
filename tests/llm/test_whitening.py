"""Whitening against a direct computation with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from streamtally.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, index string, x int"


def _rows():
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(k, v, "other", 1) for k, v in enumerate(mixed.astype("f4").tolist())]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] + [0.0] * 5, [float("inf")] * 6]
    rows += [(5000 + k, v, None, None) for k, v in enumerate(odd)]
    return rows + rows[:200] + [(None, rows[0][1], None, None)]


def test_whitening_matches_numpy(spark):
    rows = _rows()
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    kept = [(i, np.floor(np.array(v, "f8") * 256)) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    fit = np.unique(np.array([v for _, v in kept]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(kept)
    want = {i: v for i, v in kept}
    for r in got:
        at = -r.component
        expected = (want[r.id] - sums / n) @ vectors[:, at] / np.sqrt(values[at])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(want[r.id], sums))
        assert r.n == n and r.explained == pytest.approx(values[at] / values.sum()) and r.identity_error < 1e-9
    first = np.array([[r.whitened for r in got if r.id == i and r.component == 1][0] for i in range(50)])
    direct = np.array([(want[i] - sums / n) @ vectors[:, -1] for i in range(50)])
    assert abs(np.corrcoef(first, direct)[0, 1]) > 0.999999  # one sign for all rows


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, None, None)], [(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
    flat = [(k, [float(k), 7.0], None, None) for k in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
