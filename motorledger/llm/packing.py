"""Packing of tokenized documents into training sequences by power-of-two decomposition.

A document's token count is written as full windows plus the binary digits of what remains:
2048 + 2048 + 512 + 64 + 1, say. Each piece is a sequence of its own, so no sequence mixes
documents, and as every length is a power of two, sequences of one length are batched
together without any padding: each piece names the bucket of its length, by which results can
be stored. The work is one pass over the documents with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motorledger.llm.common import Memo, read_corpus, text_or_empty, tokenizer_file
from motorledger.llm.token_counts import LATIN_TEXT, byte_letters

PIECES = "array<struct<start:long,length:long,ids:array<int>>>"
CHECKED = "array<struct<start:long,length:long,ids_crc32:long>>"
#: The parts of lower-case Latin text that this vocabulary encodes one by one.
PARTS = re.compile(r"[a-zß-öø-ÿā-ſ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\sa-zß-öø-ÿā-ſ0-9]+").findall


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, under a lower-casing vocabulary whose
    tokens never span white space. Each distinct part of a word is encoded once; texts beyond
    the Latin letters, or with a special string inside, go through the library whole."""

    def __init__(self, path: str):
        self._tokenizer, self._letters = Tokenizer.from_file(path), byte_letters()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._parts = Memo(self._part)

    def _part(self, part: str) -> bytes:
        tokens = self._tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self._letters))
        return b"".join(t.id.to_bytes(4, "little") for t in tokens)

    def __call__(self, text: str) -> bytes:
        if not LATIN_TEXT(text) or "İ" in text or any(s in text for s in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        return b"".join(map(self._parts.__getitem__, PARTS(text.lower())))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that what it remembers is used again."""
    return WordEncoder(path)


def binary_pieces(n: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: full windows, then falling powers of two."""
    pieces, at = [], 0
    while at < n:
        size = min(window, 1 << ((n - at).bit_length() - 1))
        pieces.append((at, size))
        at += size
    return pieces


def cut_texts(text_col: str, path: str, end_id: int, window: int = 2048) -> Column:
    """The pieces of each text, with start, length and ids. `window` must be a power of two. Every
    text ends with `end_id`; a null or empty text is that id alone."""
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encode, coded, pieces, ends = worker_encoder(path), [], [], [0]
        for text in texts.to_pylist():
            coded.append(encode(text) + end)
            pieces += binary_pieces(len(coded[-1]) // 4, window)
            ends.append(len(pieces))
        starts, lengths = np.array(pieces, np.int64).reshape(-1, 2).T
        bounds = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(coded), "<i4"))
        rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths), ids], ["start", "length", "ids"])
        return pa.ListArray.from_arrays(np.array(ends, np.int32), rows)

    return cut(text_or_empty(text_col))


def piece_rows(docs: DataFrame, text_col: str, pieces: Column, value: str) -> DataFrame:
    """One row per piece: the columns of `docs` but the text, then start, length, `value` (a field of
    the pieces), doc_tokens, sequence_id, offset and bucket (length is two to its power).

    Each piece fills a sequence of its own, at offset 0. Sequences are numbered by scan position:
    distinct, not consecutive. Columns of `docs` that share a result column's name are replaced.
    """
    made = ["start", "length", value, "doc_tokens", "sequence_id", "offset", "bucket"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col and c.lower() not in made]
    last = F.element_at("_pieces", -1)
    # No text is without pieces. For a plain explode Spark would filter on that first, encoding all twice.
    rows = docs.select(*kept, pieces.alias("_pieces")).select(*kept, (last["start"] + last["length"]).alias("doc_tokens"), F.explode_outer("_pieces").alias("_piece"))
    return rows.select(
        *kept, "_piece.start", "_piece.length", f"_piece.{value}", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("_piece.length").cast("int").alias("bucket"),
    )


def pack_documents(docs: DataFrame, text_col: str, path: str, end_id: int, window: int = 2048) -> DataFrame:
    """The training sequences of `docs`, as `piece_rows` with the token ids of each piece, an array
    of ints; repeated rows are packed one by one."""
    return piece_rows(docs, text_col, cut_texts(text_col, path, end_id, window), "ids")


def with_checksums(pieces: Column) -> Column:
    """Pieces with ids_crc32, of the ids as unsigned 32-bit little-endian, in place of the ids. Runs
    in the Python worker that cut the texts."""

    @F.arrow_udf(CHECKED)
    def check(lists: pa.Array) -> pa.Array:
        rows = lists.flatten()
        starts, lengths, ids = rows.flatten()
        values, ends = ids.flatten().to_numpy().astype("<i4", copy=False), np.cumsum(lengths.to_numpy())
        sums = [zlib.crc32(values[end - n:end]) for end, n in zip(ends, lengths.to_numpy(), strict=True)]
        rows = pa.StructArray.from_arrays([starts, lengths, pa.array(sums, pa.int64())], ["start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))).astype(np.int32), rows)

    return check(pieces)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, each document ended by id 1, with
    a checksum in place of each sequence's ids."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = cut_texts("text", tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return piece_rows(docs, "text", with_checksums(pieces), "ids_crc32").drop("bucket")
