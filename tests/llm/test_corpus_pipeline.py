"""The stages of the corpus pipeline as it uses them, on small made-up tables."""

from __future__ import annotations

import random

import pytest

from reelframe.llm.near_dedup import shingles

corpus_pipeline = pytest.importorskip("corpus_pipeline")

STAGES = dict(corpus_pipeline.STAGES)


def near(a: str, b: str) -> bool:
    one, other = shingles(a, 5), shingles(b, 5)
    return 100 * len(one & other) >= 80 * len(one | other)


def test_every_dropped_text_has_a_near_copy_that_stays(spark):
    chance = random.Random(2)
    texts = [" ".join(chance.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(8)]
    # Ids 1, 2, 2, 3: each text of id 2 is near to that of another id.
    rows = [(1, texts[0]), (2, texts[0] + " more"), (2, texts[1]), (3, texts[1] + " more"), (None, texts[2]), (None, texts[2] + " end"), (4, None), (5, "")]
    kept = [r.text for r in STAGES["near_dedup"](spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert len(kept) == 5 and {None, ""} <= set(kept)
    for _, text in rows:
        assert text in kept or any(near(text, k) for k in kept if k)


@pytest.mark.parametrize("ids", ["bigint", "string"])
@pytest.mark.parametrize("name", list(STAGES))
def test_odd_columns_ids_and_rows(spark, tmp_path, name, ids):
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [("1", passage, 1, "a"), ("2", passage + " and more", 2, None), (None, None, None, "c"), ("3", "", 4, "d"), ("1", passage, 1, "a")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, component_id int, `crawl date` string")
    docs = docs.withColumns({"doc_id": docs.doc_id.cast(ids), "score": docs.component_id, "text_hash": docs.component_id, "id": docs.doc_id})
    found = STAGES[name](spark, docs, str(tmp_path))
    assert found.count() > 0
    if name != "packing":
        assert found.columns == docs.columns
    assert STAGES[name](spark, docs.limit(0), str(tmp_path)).count() == 0
