"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file must be readable under the same path on every machine.  Token
ids travel as little-endian unsigned 32-bit integers in one binary column,
which SQL can hash, measure and slice without unpacking.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging: contractions, words, numbers, other
#: characters with one leading space each, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space between two other characters always begins a match of the pattern.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

#: Characters handed to the encoder at once.
PART_CHARS = 1 << 16


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def load_json_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE model of a ``tokenizers`` JSON file.

    Such files write bytes that don't print as characters from U+0100 on.  The
    ids must follow the order of the merges, as they do in files made by
    training; added tokens are matched inside texts, as ``tokenizers`` does."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in added}
    return tiktoken.Encoding("json", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where a match of the split pattern must begin, so the
    parts encode to the same ids as the whole.  Text without such a place stays
    in one part."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; special tokens of the encoding count where it has any."""
    if any(token in text for token in encoding.special_tokens_set):
        return np.array(encoding.encode(text, allowed_special="all"), "<u4")
    ids = array("I")
    for part in safe_parts(text):
        ids.extend(encoding.encode_ordinary(part))
    return np.frombuffer(ids, np.uintc).astype("<u4", copy=False)


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs``; ``token_ids`` is binary.

    NULL and empty texts have no ids.  Repeated rows and rows without an id are
    encoded like any other; other columns are not read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            ids = [encode_text(encoding, text or "").tobytes() for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_documents(encoded: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes its ids stand for.

    Bytes, not text: ids may end inside a character.  NULL ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            packed = batch.column(ids_column).to_pylist()
            texts = [encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in packed]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, "decoded binary"]))
