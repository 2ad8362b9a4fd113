"""Whitening against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from hirestar.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n bigint"


def _plain(vectors):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    distance = len(x) * x - x.sum(axis=0)
    return centred @ axes / np.sqrt(values), values / values.sum(), (distance**2).sum(axis=1)


@pytest.mark.parametrize(("rows", "width"), [(400, 40), (90, 5)])
def test_equals_plain_eigendecomposition(spark, rows, width):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((rows, width)) @ random.standard_normal((width, width))).tolist()
    table = [(i, v, 1) for i, v in enumerate(vectors)]
    broken = [None, [None] * width, [math.nan] * width, [math.inf] * width, [], [1.0], [1e30] * width]
    table += [(1000 + i, v, None) for i, v in enumerate(broken)]
    got = whitening.whiten(spark.createDataFrame(table, SCHEMA).repartition(5)).toPandas()
    white, explained, deviation = _plain(vectors)
    kept = min(width, 32)
    assert len(got) == rows * kept and got["n"].eq(rows).all()
    by = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((by * white[:, :kept]).sum(axis=0))
    assert np.allclose(by, white[:, :kept] * signs, atol=1e-8)
    first = got[got["vec_id"] == 0].sort_values("component")
    assert np.allclose(first["explained"], explained[:kept], rtol=1e-9)
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == deviation.tolist()
    assert got["identity_error"].max() < 1e-9


def test_spectrum_of_unusual_matrices():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.standard_normal((30, 30)))[0]
    low = random.standard_normal((5, 40))
    for a in (np.eye(4), np.zeros((3, 3)), (turn * np.repeat([5.0, 3, 1], 10)) @ turn.T, low.T @ low, np.array([[0.0, 1], [1, 0]])):
        values, axes = whitening.spectrum(a)
        scale = max(np.abs(a).max(), 1)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-12 * scale * len(a))
        assert np.allclose(axes.T @ axes, np.eye(len(a)), atol=1e-12)
        assert np.allclose(a @ axes, axes * values, atol=1e-12 * scale * len(a))


def test_vectors_without_variance_and_empty_table(spark):
    same = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], SCHEMA)
    got = whitening.whiten(same).collect()
    assert len(got) == 6 and {(r["whitened"], r["explained"], r["deviation"], r["identity_error"]) for r in got} == {(None, 0.0, 0, 0.0)}
    flat = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [3.0, 2.0], 1)], SCHEMA)
    got = {(r["vec_id"], r["component"]): r["whitened"] for r in whitening.whiten(flat).collect()}
    assert abs(got[1, 1]) == pytest.approx(1) and got[1, 1] == -got[2, 1] and got[1, 2] is None
    assert whitening.whiten(same.where("false")).count() == 0
