"""Delivered CSV files ("drops"), stored one file per row with the whole
text in ``body``.

Splitting a body into records and fields is the one step Spark's CSV
reader cannot do on a string column holding whole files (quoted fields may
span lines), so it runs as a small Arrow-batched Python tokenizer per file
inside ``mapInPandas``; files are spread over tasks like any rows.
Everything else (deduplication of redeliveries, header checks, validity,
quarantine, column mapping) is Spark SQL.

CSV rules: records end at LF or CRLF outside quotes; fields are split on
commas; a field that starts with a double quote runs to the closing quote,
a doubled quote standing for one quote, and may hold commas and line
breaks.  Blank lines are skipped.  The first record is the header.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.timeparts import epoch_day
from reelframe.session import checkpoint_root, list_names, write_text

# Possessive, so a field that never closes cannot end at half of a doubled quote.
_QUOTED = re.compile(r'"((?:[^"]|"")*+)"')
_PLAIN = re.compile(r"[^,\n]*")

TOKEN_SCHEMA = (
    "file_id bigint, path string, feed string, delivered_at timestamp, "
    "header array<string>, header_unclosed boolean, record_no int, fields array<string>, unclosed boolean"
)


def split_records(body: str) -> Iterator[tuple[list[str], bool]]:
    """Yield (fields, unclosed) per non-blank record.  ``unclosed`` marks a
    quoted field that never closes; that record runs to the end of the text."""
    pos, n = 0, len(body)
    while pos < n:
        fields: list[str] = []
        unclosed = any_quoted = False
        while True:
            quoted = 0  # characters of the last field that stood in quotes
            if pos < n and body[pos] == '"':
                m = _QUOTED.match(body, pos)
                any_quoted = True
                if m is None:
                    fields.append(body[pos + 1:])
                    pos, unclosed = n, True
                    break
                value = m.group(1).replace('""', '"')
                quoted = len(value)
                pos = m.end()
                rest = _PLAIN.match(body, pos)
                value += rest.group(0)
                pos = rest.end()
            else:
                m = _PLAIN.match(body, pos)
                value = m.group(0)
                pos = m.end()
            if pos < n and body[pos] == ",":
                fields.append(value)
                pos += 1
                continue
            fields.append(value)
            if pos < n:
                pos += 1
            break
        if not unclosed and fields[-1].endswith("\r", quoted):
            fields[-1] = fields[-1][:-1]
        if fields == [""] and not any_quoted:
            continue
        yield fields, unclosed


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out: dict[str, list] = {k: [] for k in (
            "file_id", "path", "feed", "delivered_at", "header", "header_unclosed", "record_no", "fields", "unclosed")}
        for file_id, path, feed, delivered_at, body in zip(
            pdf["file_id"], pdf["path"], pdf["feed"], pdf["delivered_at"], pdf["body"]
        ):
            records = split_records(body or "")
            first = next(records, None)
            header, header_unclosed = (first if first is not None else ([], False))
            rows = [(0, header, header_unclosed)]
            rows += [(i, f, u) for i, (f, u) in enumerate(records, start=1)]
            for record_no, fields, unclosed in rows:
                out["file_id"].append(file_id)
                out["path"].append(path)
                out["feed"].append(feed)
                out["delivered_at"].append(delivered_at)
                out["header"].append(header)
                out["header_unclosed"].append(header_unclosed)
                out["record_no"].append(record_no)
                out["fields"].append(fields)
                out["unclosed"].append(unclosed)
        yield pd.DataFrame(out)


def file_key(files: DataFrame) -> Column:
    """Identity of a delivered file: its path and body."""
    return F.sha2(F.concat_ws("\u0000", F.col("path"), F.col("body")), 256)


def first_deliveries(files: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """``files`` with their ``file_key`` and a boolean ``redelivered``: true when
    an earlier row (by delivered_at, then file_id) has the same path and body.

    Only keys, times and ids are shuffled to find the files delivered more than
    once.  Up to ``broadcast_rows`` of those (about 100 bytes each) are broadcast
    to the files, so the bodies stay where they are read; beyond that Spark joins
    them by key."""
    checkpoint_root(files.sparkSession)
    keyed = files.withColumn("file_key", file_key(files))
    repeated = (
        keyed.groupBy("file_key")
        .agg(F.min(F.struct("delivered_at", "file_id")).getField("file_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("file_key", "_first")
        .checkpoint()
    )
    if repeated.count() <= broadcast_rows:
        repeated = F.broadcast(repeated)
    later = F.coalesce(F.col("file_id") != F.col("_first"), F.lit(False))
    return keyed.join(repeated, "file_key", "left").withColumn("redelivered", later).drop("_first")


def tokenize(files: DataFrame) -> DataFrame:
    """One row per record of each file: record_no 0 is the header, data
    records are numbered from 1 among non-blank records.

    Python receives Arrow batches bounded by Spark's per-batch row and byte
    limits and returns each batch's records before reading the next, so
    memory per task follows the batch, not the partition."""
    cols = files.select("file_id", "path", "feed", "delivered_at", "body")
    return cols.mapInPandas(_tokenize, TOKEN_SCHEMA)


def _header_ok(expected: Sequence[str]) -> Column:
    wanted = F.array(*[F.lit(c) for c in expected])
    return ~F.col("header_unclosed") & F.forall(wanted, lambda c: F.array_contains(F.col("header"), c))


def _judge(tokens: DataFrame, header_ok: Column) -> DataFrame:
    """Adds ``reason`` (NULL for a valid record) and ``n_fields``.  Header rows
    become 'bad_header' rows when a column is missing, else are dropped."""
    n_header = F.size("header")
    n_found = F.size("fields")
    reason = (
        F.when(F.col("record_no") == 0, F.when(~header_ok, F.lit("bad_header")))
        .when(~header_ok, F.lit("skip"))
        .when(F.col("unclosed"), F.lit("unclosed_quote"))
        .when(n_found != n_header, F.lit("field_count"))
    )
    n_fields = (
        F.when(F.col("record_no") == 0, n_header)
        .when(F.col("unclosed"), F.lit(None).cast("int"))
        .otherwise(n_found)
    )
    out = tokens.withColumn("reason", reason).withColumn("n_fields", n_fields.cast("int"))
    out = out.where(~((F.col("record_no") == 0) & F.col("reason").isNull()))
    return out.where(F.col("reason").isNull() | (F.col("reason") != "skip"))


def classify(tokens: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Judged records with one column per expected name, mapped through the header."""
    out = _judge(tokens, _header_ok(expected))
    mapped = {}
    for c in expected:
        value = F.get(F.col("fields"), F.array_position(F.col("header"), c).cast("int") - 1)
        mapped[c] = F.when(F.col("reason").isNull(), F.when(value != "", value))
    return out.withColumns(mapped)


def judged_records(files: DataFrame, expected_by_feed: dict[str, Sequence[str]]) -> DataFrame:
    """The records of all given feeds' files, judged in one pass."""
    header_ok = F.coalesce(*[F.when(F.col("feed") == feed, _header_ok(e)) for feed, e in expected_by_feed.items()])
    return _judge(tokenize(files.where(F.col("feed").isin(*expected_by_feed))), header_ok)


def rejected_records(files: DataFrame, expected_by_feed: dict[str, Sequence[str]]) -> DataFrame:
    """Malformed records of the first delivery of each distinct file."""
    rows = judged_records(first_deliveries(files).where(~F.col("redelivered")), expected_by_feed)
    return rows.where(F.col("reason").isNotNull()).select("path", "feed", "record_no", "reason", "n_fields")


def drop_summary(files: DataFrame, expected_by_feed: dict[str, Sequence[str]]) -> DataFrame:
    """Per feed and UTC delivery day: files, redeliveries, valid and rejected records."""
    marked = first_deliveries(files)
    per_file = marked.groupBy("feed", epoch_day("delivered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("redelivered").alias("n_redelivered")
    )
    recs = judged_records(marked.where(~F.col("redelivered")), expected_by_feed).select(
        "feed", epoch_day("delivered_at").alias("day"), F.col("reason").isNull().alias("ok")
    )
    counts = recs.groupBy("feed", "day").agg(
        F.count_if("ok").alias("n_records"), F.count_if(~F.col("ok")).alias("n_rejects")
    )
    return per_file.join(counts, ["feed", "day"], "left").select(
        "feed",
        "day",
        "n_files",
        "n_redelivered",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_rejects", F.lit(0)).cast("bigint").alias("n_rejects"),
    )


# ------------------------------------------------------------ ingest runs


def _committed_runs(spark, out: str) -> list[str]:
    return sorted(list_names(spark, f"{out}/_runs"))


def read_ingested(spark, out: str, part: str, schema: str) -> DataFrame:
    """Rows of ``part`` ('records', 'quarantine' or 'processed') written by
    committed runs only; folders of a run that stopped before its commit
    are ignored."""
    runs = _committed_runs(spark, out)
    if not runs:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema + ", run string").parquet(f"{out}/{part}")
    return table.where(F.col("run").isin(runs)).drop("run")


def ingest_drops(
    files: DataFrame,
    feed: str,
    expected: Sequence[str],
    out: str,
    shape=None,
    keep: Sequence[str] = (),
) -> str:
    """One ingest run over the files of ``feed`` not processed before.

    Redeliveries (same path and body) and files already in the processed
    registry are skipped; valid records are appended to ``records`` (after
    ``shape``, with the file's columns named in ``keep``), malformed ones to ``quarantine``, the files to
    ``processed``, each under this run's id; the run is committed last.
    Returns the run id."""
    spark = files.sparkSession
    run = uuid.uuid4().hex
    firsts = first_deliveries(files.where(F.col("feed") == feed)).where(~F.col("redelivered"))
    seen = read_ingested(spark, out, "processed", "file_key string, path string")
    new = firsts.join(seen.select("file_key"), "file_key", "left_anti")
    rows = classify(tokenize(new), expected).persist()
    valid = rows.where(F.col("reason").isNull()).select("path", "record_no", *keep, *expected)
    if shape is not None:
        valid = shape(valid)
    valid.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{out}/records")
    rejects = rows.where(F.col("reason").isNotNull()).select("path", "feed", "record_no", "reason", "n_fields")
    rejects.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{out}/quarantine")
    new.select("file_key", "path", F.lit(run).alias("run")).write.mode("append").partitionBy("run").parquet(
        f"{out}/processed"
    )
    rows.unpersist()
    write_text(spark, f"{out}/_runs/{run}", "")
    return run
