"""Whitening against a dense computation."""

from __future__ import annotations

import numpy as np
import pytest

from gleaner.llm.whitening import query_whitened_embeddings, whiten
from gleaner.sources.tables import read_table

SCHEMA = "i long, v array<long>, n string, other int"


def test_stored_embeddings(spark, sf01):
    x = {r.vec_id: [int(np.floor(np.float64(c) * 64)) + 1_000_000 for c in r.embedding]
         for r in read_table(spark, sf01, "embeddings").collect()}
    ids, x = list(x), np.array(list(x.values()))
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    white = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1]
    rows = query_whitened_embeddings(spark, sf01).toPandas()
    assert len(rows) == n * 32 and set(rows.n) == {n} and rows.identity_error.nunique() == 1
    assert rows.identity_error.max() < 1e-8
    found = rows.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    signs = np.sign((found * white[:, :32]).sum(axis=0))
    np.testing.assert_allclose(found * signs, white[:, :32], atol=1e-7)
    explained = rows.drop_duplicates("component").sort_values("component").explained
    np.testing.assert_allclose(explained, values[::-1][:32] / values.sum(), rtol=1e-9)
    deviation = rows.drop_duplicates("vec_id").set_index("vec_id").deviation
    assert [deviation[i] for i in ids] == [int(((n * row - sums) ** 2).sum()) for row in x]


def test_odd_rows(table):
    rows = [(1, [1, 2, 3]), (2, [2, 4, 0]), (2, [2, 4, 0]), (None, [5, 10, 1]), (3, None), (4, [1, None, 2]), (5, [1]), (6, [])]
    found = whiten(table([(*r, "x", 7) for r in rows], SCHEMA), "v")
    assert found.columns == ["i", "other", "n", "deviation", "whitened", "explained", "identity_error"]
    found = found.collect()
    # The second dimension is twice the first, so two components are left.
    assert sorted(r.i or 0 for r in found) == [0, 1, 2, 2] and {len(r.whitened) for r in found} == {2} and found[0].n == 4
    assert np.cov(np.array([r.whitened for r in found]).T, bias=True) == pytest.approx(np.eye(2), abs=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_to_tell_rows_apart(table, rows):
    assert whiten(table([(*r, "x", 7) for r in rows], SCHEMA), "v").collect() == []
