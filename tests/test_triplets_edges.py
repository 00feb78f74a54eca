"""Hand-worked numeric cases: dropped rows setting the range, constant
values, zero divisors, duplicate ids."""

import pytest

from reelframe.plans import triplets
from tests.tables import write_tables


def run(spark, tmp_path, fn, trip, deltas=None):
    tables = {"triplets": trip}
    if deltas is not None:
        tables["triplet_deltas"] = deltas
    folder = write_tables(spark, str(tmp_path), tables)
    return sorted((tuple(r) for r in fn(spark, folder).collect()), key=repr)


def approx(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


def test_median_filter_uses_range_of_all_rows(spark, tmp_path):
    got = run(spark, tmp_path, triplets.ratio_median_filter, [(0, 0, 1), (1, 10, 2), (2, 20, 1), (3, 30, 3), (4, 50, 0)])
    assert approx(got) == [(1, 0.2, 2, 0.1), (2, 0.4, 1, 0.4), (3, 0.6, 3, 0.2)]


@pytest.mark.parametrize("rows", [[(0, 7, 1), (1, 7, 2)], [(0, 1, 0), (1, 2, 0)]])
def test_median_filter_empty_cases(spark, tmp_path, rows):
    assert run(spark, tmp_path, triplets.ratio_median_filter, rows) == []
    med = run(spark, tmp_path / "m", triplets.exact_median_ratio, rows)
    assert med == [(0, None)]


def test_exact_median_is_lower_middle(spark, tmp_path):
    rows = [(i, v, 1) for i, v in enumerate([0, 1, 2, 3, 4, 5, 6, 10])]
    assert approx(run(spark, tmp_path, triplets.exact_median_ratio, rows)) == [(8, 0.3)]


def test_additive_merge_one_sided_null_and_zero(spark, tmp_path):
    got = run(
        spark, tmp_path, triplets.additive_merge,
        [(1, 10, 2), (2, 5, 0), (3, 0, 1)],
        [(1, 0.5, 3), (4, 0.25, 1), (None, 1.0, 1), (2, None, None)],
    )
    assert sorted(got, key=repr) == sorted(
        [(1, 10.5, 5, 2.1), (2, 5.0, 0, None), (3, 0.0, 1, 0.0), (4, 0.25, 1, 0.25), (None, 1.0, 1, 1.0)], key=repr
    )


def test_additive_merge_duplicate_delta_ids_multiply(spark, tmp_path):
    got = run(spark, tmp_path, triplets.additive_merge, [(1, 1, 1)], [(1, 10.0, 1), (1, 11.0, 1)])
    assert got == [(1, 11.0, 2, 5.5), (1, 12.0, 2, 6.0)]


def test_random_triplets_are_seeded_and_in_range(spark):
    from reelframe.sources.synthetic import random_triplets

    a = sorted(tuple(r) for r in random_triplets(spark, 1000, 42).collect())
    b = sorted(tuple(r) for r in random_triplets(spark, 1000, 42).repartition(7).collect())
    assert a == b and len({r[0] for r in a}) == 1000
    assert all(0 <= v1 <= 50 and 0 <= v2 <= 5 for _, v1, v2 in a)
    assert {v2 for _, _, v2 in a} == set(range(6))


def test_read_csv_default_and_multiline(spark, tmp_path):
    from reelframe.sources.files import read_csv

    path = tmp_path / "q.csv"
    path.write_text('k,v,w\n1,"say ""hi"", ok",5\n2,"two\nlines",6\n3,,7\n')
    assert read_csv(spark, str(path)).count() == 4
    fixed = read_csv(spark, str(path), multiLine="true", escape='"')
    assert [tuple(r) for r in fixed.orderBy("k").collect()] == [(1, 'say "hi", ok', 5), (2, "two\nlines", 6), (3, None, 7)]
