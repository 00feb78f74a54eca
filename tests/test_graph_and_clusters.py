"""Connected components against a union-find, and the k-means fit checked
as a fixed point."""

import os

import numpy as np
import pyarrow.parquet as pq

from reelframe.plans import clusters, performers


def test_components_match_union_find(spark, sf001):
    got = {r.actor: r.component for r in performers.actor_collaboration_components(spark, sf001).collect()}
    df = pq.read_table(os.path.join(sf001, "titles.parquet")).to_pandas()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, cast in zip(df.show_id, df["cast"]):
        if cast is None:
            continue
        node = ("show", sid)
        parent.setdefault(node, node)
        for name in [p for p in cast.split(", ") if p != ""]:
            parent.setdefault(name, name)
            a, b = find(name), find(node)
            if a != b:
                parent[a] = b
    groups = {}
    for n in parent:
        if isinstance(n, str):
            groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_clusters_are_a_fixed_point(spark, sf001):
    out = clusters.cluster_contents(spark, sf001).toPandas()
    x = out[["duration_min", "release_year", "size_cast"]].to_numpy()
    sd = x.std(0, ddof=1)
    sd[sd == 0] = 1.0
    z = (x - x.mean(0)) / sd
    lab = out.cluster.to_numpy()
    assert set(lab) <= {0, 1, 2, 3} and len(out) == len(pq.read_table(os.path.join(sf001, "titles.parquet")))
    centres = np.array([z[lab == i].mean(0) for i in range(4)])
    dist = ((z[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (dist.argmin(1) == lab).all()
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)


def test_fit_saves_a_model_that_assigns(spark, sf001, tmp_path):
    fit = clusters.content_cluster_fit(spark, sf001, model_path=str(tmp_path / "model")).toPandas()
    assert sorted(fit.cluster) == [0, 1, 2, 3]
    assert fit.n_rows.sum() == len(pq.read_table(os.path.join(sf001, "titles.parquet")))
    labelled = clusters.content_cluster_assign(spark, sf001, model_path=str(tmp_path / "model"))
    assert labelled.where("cluster < 0 OR cluster > 3").count() == 0
    z = clusters.content_feature_standardize(spark, sf001).toPandas()
    assert abs(z.z_size_cast.mean()) < 1e-9


def test_kmeans_leaves_no_cluster_empty(spark):
    from reelframe.operators.clustering import fit_kmeans

    # Made-up points: three tight groups and one far outlier, so a seed
    # landing badly would leave a cluster without rows.
    rows = [(float(x), 0.0, 0.0) for x in [0, 0.1, 0.2, 10, 10.1, 10.2, 20, 20.1, 20.2, 100]]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for seed in range(5):
        model = fit_kmeans(df, ["a", "b", "c"], k=4, seed=seed)
        assert all(n > 0 for n in model.sizes) and sum(model.sizes) == len(rows)


def test_kmeans_runs_until_no_row_moves(spark):
    from reelframe.operators.clustering import fit_kmeans

    # Evenly spread points need many steps before the borders stand still.
    x = np.repeat(np.arange(3000.0), np.arange(3000) % 3 + 1)
    df = spark.createDataFrame([(v,) for v in x.tolist()], "a double")
    model = fit_kmeans(df, ["a"], k=7, max_iterations=1)
    z = (x - x.mean()) / x.std(ddof=1)
    centres = np.array(model.centres)[:, 0]
    label = np.abs(z[:, None] - centres).argmin(1)
    assert model.sizes == np.bincount(label).tolist()
    assert np.allclose([z[label == i].mean() for i in range(7)], centres, rtol=0, atol=1e-12)
    assert (np.diff(centres) > 0).all()
