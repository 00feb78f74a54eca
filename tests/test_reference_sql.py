"""Every query that has reference SQL must return the same rows as DuckDB
running that SQL over the same Parquet tables."""

import importlib
import os

import pytest

from tests import oracle

MODULES = [
    "reelframe.plans.catalog",
    "reelframe.plans.movies",
    "reelframe.plans.triplets",
    "reelframe.plans.changes",
    "reelframe.plans.performers",
    "reelframe.plans.quality",
    "reelframe.plans.clusters",
    "reelframe.streaming.jobs",
]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield pytest.param(m, name[:-4].lower(), name, id=f"{m.rsplit('.', 1)[1]}.{name[:-4].lower()}")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,const", list(_cases()))
def test_matches_reference_sql(spark, data_root, dataset, module, query, const, tmp_path):
    mod = importlib.import_module(module)
    folder = os.path.join(data_root, dataset)
    fn = getattr(mod, query)
    kwargs = {"output_dir": str(tmp_path / "out")} if "output_dir" in fn.__code__.co_varnames else {}
    oracle.assert_same(fn(spark, folder, **kwargs), oracle.duck(folder), getattr(mod, const))
