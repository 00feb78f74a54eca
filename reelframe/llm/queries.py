"""One function per operator, applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    bpe,
    centroids,
    exact_dedup,
    licenses,
    main_text,
    near_dedup,
    packing,
    spelling,
    substrings,
    toxicity,
    url_filter,
    vector_search,
)
from reelframe.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """Rows kept from training: a fifth, by a checksum of the document's id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the rows not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, F.col("doc_id"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, less those of passages that occur earlier."""
    cut = substrings.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, by two-word shingles."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whole_vectors(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    """(vec_id, vector): the embeddings without gaps, rounded down to 1/``steps``
    and counted in such steps."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others,
    components rounded down to 1/256."""
    vectors = whole_vectors(spark, data_dir, 256)
    return vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components in one of 16 clusters, with how tight the
    cluster is and a digest of its centroid."""
    found = centroids.cluster_vectors(whole_vectors(spark, data_dir, 64).where("size(vector) = 64")).checkpoint()
    clusters = found.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia"), F.sha2(F.array_join(F.any_value("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    )
    total = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(clusters.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def corpus_words(docs: DataFrame, one_in: int = 97) -> DataFrame:
    """(word, n): words of five letters and more that occur at least three times.

    A word is a run of Latin letters, A-Z lower-cased.  About one in ``one_in``
    loses a letter, chosen by a checksum of document and word, so that the
    corpus holds misspellings whose right forms are known."""
    run, at = F.col("run"), F.col("h") % F.char_length("run")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        url_filter.ascii_lower(F.col("text")), F.lit("[a-z\u00C0-\u00FF]{5,}"), F.lit(0)
    )).alias("run"))
    hashed = runs.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), run).cast("binary")))
    shorter = F.concat(F.left(run, at), F.substring(run, at + 2, F.char_length("run")))
    words = hashed.select(F.when(F.col("h") % one_in == 0, shorter).otherwise(run).alias("word")).where("char_length(word) >= 5")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 3")


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every common word of the documents with the much commoner word one letter
    away, and where such steps lead."""
    found = spelling.spelling_variants(corpus_words(read_table(spark, data_dir, "documents")))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


#: Which parts of the web the corpus takes pages from.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by the rules or else by its host's links."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it states; phrases are also counted."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    found = scanned.withColumn("matches", F.filter("matches", lambda m: m["named"]))
    base = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
