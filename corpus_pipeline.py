"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns the pieces of the packed sequences.
``run`` writes every stage to the shared work folder, so a lost executor never
repeats more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.exact_dedup import drop_exact_duplicates
from reelframe.llm.near_dedup import near_duplicates
from reelframe.llm.packing import pack_documents
from reelframe.llm.queries import tokenizer_path
from reelframe.llm.substrings import without_repeats
from reelframe.llm.toxicity import fit_toxicity, score_toxicity
from reelframe.session import fresh_work_path
from reelframe.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, F.struct("*").alias("doc")).where("score < 0.5").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their
    five-word shingles, the one with the smallest id.

    A row is known by its id and a hash of its text, so documents that share an id
    are judged one by one, and those without an id as well."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(key.alias("key"), "text"), id_column="key").where("doc_id != component_id")
    surplus = found.select("doc_id.*").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_hash"))
    return docs.alias("d").join(surplus.alias("s"), same, "left_anti")


def without_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 20 words and more that occur earlier in the corpus."""
    cut = without_repeats(docs, keep_layout=True)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("bigint")}
    return cut.select([new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_work_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
