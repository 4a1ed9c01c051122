"""Whitening and hard negatives against dense algebra and brute force, on vectors made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm.hard_negatives import hard_negatives
from bizlens.llm.split_tree import SplitTree
from bizlens.llm.whitening import bidiagonalise, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, n string"
ODD = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [0.5, 0.25], [0.25, 0.5], [-0.5, 0.25]]


@pytest.fixture(scope="module")
def clustered():
    """Vectors in tight groups, a third of them copies of one, ids not in order."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 6)) * np.array([3, 2, 1, 1, 0.5, 0])
    vectors = centres[rng.integers(0, 12, 900)] + 0.1 * rng.standard_normal((900, 6)) * np.array([1, 1, 1, 1, 1, 0])
    vectors[::3] = vectors[0]
    return [(int(i), v.tolist(), int(rng.integers(0, 3)), "x") for i, v in zip(rng.permutation(900), vectors, strict=True)]


def test_bidiagonalisation_finds_repeated_values():
    rng = np.random.default_rng(1)
    axes, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    squares = np.array([9.0] * 3 + [4.0] + [1.0] * 20 + [0.0] * 6)
    gram = (axes * squares) @ axes.T
    values, right = bidiagonalise(lambda v: gram @ v, 30, wanted=4, block=2)
    assert np.allclose(values, [3, 3, 3, 2], atol=1e-9)
    assert np.allclose(right.T @ right, np.eye(4), atol=1e-12)
    assert np.allclose(gram @ right, right * values**2, atol=1e-9)


def test_whitening_equals_eigenvectors(spark, clustered):
    rows = clustered + [(1000 + i, v, 0, None) for i, v in enumerate(ODD)] + clustered[:5]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    used = [(i, np.floor(256 * np.array(v))) for i, v, _, _ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.array([v for _, v in used])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    wanted = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    long = got[got["n"] == len(fit)].sort_values(["vec_id", "component"], kind="stable")
    assert len(long) == 4 * len(used)
    order = np.argsort([i for i, _ in used], kind="stable")
    ids = np.array([i for i, _ in used])[order]
    assert (long["vec_id"].to_numpy()[::4] == ids).all()
    single = ~np.isin(ids, [r[0] for r in clustered[:5]])
    whitened = long["whitened"].to_numpy().reshape(-1, 4)[single]
    signs = np.sign((whitened * wanted[order][single]).sum(axis=0))
    assert np.allclose(whitened * signs, wanted[order][single], atol=1e-8)
    spread = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)[order]
    assert (long["deviation"].to_numpy()[::4] == spread).all()
    assert long["identity_error"].max() < 1e-10
    assert np.allclose(long["explained"].to_numpy()[:4], values / (centred**2).sum(axis=1).mean())
    short = got[got["vec_id"] >= 1006]
    assert set(short["n"]) == {3} and set(short["component"]) == {1, 2}


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (2, [0.5, 0.5], 0, "")], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def plain_negatives(rows, every):
    rows = [(i, np.floor(256 * np.array(v, dtype=float)), lab) for i, v, lab, _ in rows if i is not None and lab is not None and v and None not in v and np.isfinite(v).all()]
    out = Counter()
    for a, (anchor, x, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-int(x @ v), i, lab) for r, (i, v, lab) in enumerate(rows) if r != a and len(v) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out.update((anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(hits, 1))
    return out


@pytest.mark.parametrize("piece_rows", [(16384, 262144), (40, 60)])
def test_hard_negatives_match_brute_force(spark, clustered, piece_rows):
    odd = [(2000 + 10 * i, v, 0, None) for i, v in enumerate(ODD)] + [(None, [1.0] * 6, 0, None), (3000, [1.0] * 6, None, None)]
    rows = clustered + odd + clustered[:4]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, piece_rows=piece_rows)
    assert Counter(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_no_anchors_or_rows(spark, clustered):
    rows = spark.createDataFrame(clustered[:20], SCHEMA)
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_out_most_rows_of_tight_groups():
    rng = np.random.default_rng(8)
    centres = 200 * rng.standard_normal((40, 16))
    vectors = np.floor(centres[rng.integers(0, 40, 20000)] + 3 * rng.standard_normal((20000, 16)))
    labels, ids = np.zeros(20000, np.int64), np.arange(20000)
    tree = SplitTree(vectors, ids, labels, ids, float(np.sqrt((vectors**2).sum(axis=1).max())))
    asked = vectors[:50]
    own = (asked**2).sum(axis=1).astype(np.int64)[:, None]
    query, _, found, _ = tree.search(asked, labels[:50], ids[:50], own * 99 // 100, own * 101 // 100, 5, same=True)
    assert tree.compared < 0.3 * 50 * 20000
    for q in range(50):
        scores = vectors @ asked[q]
        fits = np.flatnonzero((scores >= own[q] * 99 // 100) & (scores <= own[q] * 101 // 100) & (ids != q))
        assert found[query == q].tolist() == fits[np.lexsort((fits, -scores[fits]))][:5].tolist()
