"""Whitening against numpy's eigenvectors, on made-up vectors."""

import math

import numpy as np
import pytest

from larkspur.llm.whitening import components, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def test_rows_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(60, 7)) * [3, 2, 1.5, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    good += [good[0]] * 25  # copies weigh no more than one
    rows = [(i, v, "a", None) for i, v in enumerate(good)] + [(None, good[1], None, None), (3, good[3], None, None)]
    bad = [None, [], [1.0] * 6, [*good[0][:6], None], [*good[0][:6], math.nan], [*good[0][:6], -math.inf]]
    found = whiten(spark.createDataFrame(rows + [(500 + i, v, None, None) for i, v in enumerate(bad)], SCHEMA).repartition(3)).collect()
    assert len(found) == 4 * len(rows)
    assert {r.id for r in found} == {r[0] for r in rows}

    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums, centred = len(fitted), fitted.sum(axis=0), fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(4):
        own = {r.id: r for r in found if r.component == k + 1}
        white = (x - sums / n) @ vectors[:, -1 - k] / values[-1 - k] ** 0.5
        sign = np.sign(own[0].whitened * white[0])
        for (id_, *_), w, deviation in zip(rows, white, np.square(n * x - sums).sum(axis=1).tolist()):
            assert own[id_].whitened == pytest.approx(sign * w, abs=1e-9)
            assert (own[id_].deviation, own[id_].n) == (deviation, n)
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9


def test_tables_without_any_variance_have_no_components(spark):
    same = [(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)]
    for rows in ([], same[:1], same, [(1, None, None, None)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([*same, (3, [3.0, 2.0], None, None)], SCHEMA)).collect()
    assert sorted((r.id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]


@pytest.mark.parametrize("deviations", [[5, 5, 5, 3, 3, 1], [1, 1, 1, 1, 1], [4, 2], [1, 0.1, 1e-2, 1e-3, 1e-4], [7, 7, 0, 0]])
def test_equal_and_missing_deviations(deviations):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(len(deviations),) * 2))[0]
    x = np.diag(deviations) @ turn
    values, vectors = components(lambda v: (x.T @ (x @ v), float(np.square(x @ v).sum())), len(deviations), 4)
    expected = [d for d in deviations if d][:4]
    assert values == pytest.approx(expected, rel=1e-9)
    assert np.linalg.norm(x @ vectors.T, axis=0) == pytest.approx(expected, rel=1e-9)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(expected)), abs=1e-12)
