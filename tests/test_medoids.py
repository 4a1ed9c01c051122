"""Medoid segments against exhaustive exchange searches over all customers."""

import numpy as np
import pandas as pd

from bizlens.plans import churn, medoids


def plain_gower(frame):
    """Distances of all rows, one attribute at a time."""
    total, shared = np.zeros((len(frame),) * 2), np.zeros((len(frame),) * 2)
    for name in frame.columns:
        x = frame[name]
        known = x.notna().to_numpy()
        both = np.outer(known, known)
        if name in medoids.NUMBERS:
            v = x.fillna(0).to_numpy(float)
            span = x.max() - x.min()
            off = np.abs(v[:, None] - v) / (span or 1)
        else:
            v = x.fillna("").to_numpy(str)
            off = v[:, None] != v
        total += off * both
        shared += both
    return total / shared


def test_cost_is_near_that_of_searches_over_all_rows(spark, mid_dir):
    subs = churn.load_subscribers(spark, mid_dir).drop("churn")
    found = medoids.medoid_segments(subs, "customer_id", sample_rows=300).toPandas().set_index("customer_id")
    frame = subs.toPandas().set_index("customer_id")
    distances = pd.DataFrame(plain_gower(frame), frame.index, frame.index)
    chosen = found.medoid_id.unique()
    assert len(chosen) == 8 and len(found) == len(frame)
    assert (found.medoid_id[chosen] == chosen).all()
    assert np.allclose(found.distance[frame.index], distances[chosen].min(axis=1))
    best = distances.to_numpy()[:, medoids.sample_medoids(distances.to_numpy(), 8)].min(axis=1).sum()
    assert found.distance.sum() <= 1.02 * best


def test_gains_equal_recounted_costs():
    points = np.random.default_rng(2).normal(size=(60, 2))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    current = np.array([3, 17, 40])
    gains = medoids.exchange_gains(distances, current)
    for place in range(3):
        for new in range(60):
            changed = np.where(np.arange(3) == place, new, current)
            cost = distances[:, changed].min(axis=1).sum() - distances[:, current].min(axis=1).sum()
            assert np.isclose(gains[place, new], cost)


def test_fewer_customers_than_segments(spark, small_dir):
    few = churn.load_subscribers(spark, small_dir).drop("churn").limit(5)
    found = medoids.medoid_segments(few, "customer_id").toPandas()
    assert len(found) == 5 and (found.customer_id == found.medoid_id).all()
