"""Approximate answers checked against exact ones within their stated
bounds; cluster assignment and standardisation against numpy."""

import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelframe.plans import catalog, clusters, triplets
from reelframe.operators.clustering import ClusterModel
from tests import oracle


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_actors_within_two_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = oracle.duck(folder).execute(
        'SELECT count(DISTINCT a) FROM (SELECT unnest(string_split("cast", \', \')) AS a FROM titles '
        "WHERE type IN ('Movie', 'TV Show'))"
    ).fetchone()[0]
    got = catalog.approx_distinct_actors(spark, folder).collect()[0][0]
    assert abs(got - exact) <= 0.02 * exact
    assert got == catalog.approx_distinct_actors(spark, folder).collect()[0][0]


def _rank_ok(values, p, got, tol):
    n = len(values)
    below_or_equal = int(np.sum(values <= got))
    return abs(below_or_equal - math.ceil(p * n)) <= tol * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_duration_quantiles_rank_error(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    minutes = np.array(
        [r[0] for r in oracle.duck(folder).execute(
            "SELECT TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) FROM titles "
            "WHERE type = 'Movie' AND contains(duration, 'min')").fetchall() if r[0] is not None]
    )
    rows = sorted(tuple(r) for r in catalog.approx_duration_quantiles(spark, folder).collect())
    assert [p for p, _ in rows] == [0.25, 0.5, 0.75, 0.9]
    assert [m for _, m in rows] == sorted(m for _, m in rows)
    for p, m in rows:
        assert _rank_ok(minutes, p, m, 0.01)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_median_ratio_rank_error(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    con = oracle.duck(folder)
    ratios = np.array([r[0] for r in con.execute(
        "WITH" + triplets._RATIOS + " SELECT ratio FROM o").fetchall()])
    n, median = triplets.approx_median_ratio(spark, folder).collect()[0]
    assert n == len(ratios)
    assert _rank_ok(ratios, 0.5, median, 0.01)


def test_assignment_is_nearest_centre(spark, sf001):
    model = ClusterModel(
        features=clusters.FEATURES, means=[60.0, 2000.0, 5.0], sds=[40.0, 20.0, 3.0],
        centres=[[-1.0, 0.0, 0.0], [0.0, -5.0, 0.0], [0.5, 0.1, -0.5], [1.0, 0.2, 2.0]], sizes=[0, 0, 0, 0],
    )
    got = {r.change_id: r.cluster for r in clusters.content_cluster_assign(spark, sf001, model=model).collect()}
    t = pq.read_table(os.path.join(sf001, "title_changes.parquet")).to_pandas()
    t = t[t.op == "upsert"].drop_duplicates("change_id")
    def minutes(d):
        m = re.search("[0-9]+", d or "")
        return float(m.group()) if d and "min" in d and m else 0.0

    dur = t.duration.map(minutes)
    year = t.release_year.map(lambda y: float(y) if isinstance(y, str) and y.isascii() and y.isdigit() else 0.0)
    size = t["cast"].map(lambda c: 0.0 if c is None else float(len(c.split(", "))))
    z = (np.stack([dur, year, size], 1) - np.array(model.means)) / np.array(model.sds)
    d = ((z[:, None, :] - np.array(model.centres)[None]) ** 2).sum(-1)
    want = dict(zip(t.change_id, d.argmin(1)))
    assert got == want


def test_standardized_features_match_numpy(spark, sf001):
    z = clusters.content_feature_standardize(spark, sf001).toPandas()
    feats = clusters.content_features(catalog.load_normalized(spark, sf001))
    raw = feats.select(*clusters.FEATURES).toPandas().to_numpy()
    sd = raw.std(0, ddof=1)
    want = np.where(sd > 0, (raw - raw.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    got = z[["z_duration_min", "z_release_year", "z_size_cast"]].to_numpy()
    assert np.allclose(np.sort(got, 0), np.sort(want, 0))
