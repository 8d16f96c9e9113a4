"""Exact token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of a text are vocabulary entries that encode alone as a single token. Which
ones do is proved once, ahead of the scan, by encoding every vocabulary string alone; in the
scan these count as one by a set lookup, and only other pre-tokens are merged, each distinct
one once per worker. Texts beyond the Latin letters, or with a special string inside, go
through the library whole: its own character classes and special tokens decide there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motorledger.llm.common import Memo, read_corpus, text_or_empty, tokenizer_file

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
#: Texts of these characters are split here; they hold no other letters, digits or white space.
LATIN_TEXT = re.compile("[\\t\\n\\r\\x20-\\x7e¡-©«-¬®-±´¶-¸»¿-ſ]*").fullmatch
#: The pre-tokens of this vocabulary family, for such texts.
PRE_TOKENS = re.compile(
    rf" ?[{LATIN_LETTERS}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s{LATIN_LETTERS}0-9]+|\s+(?!\S)|\s+"
)


def byte_letters() -> dict[int, str]:
    """A translation table from Latin-1 characters to what byte-level vocabularies write for
    that byte: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = Tokenizer.from_file(path)
    byte_of = {c: b for b, c in byte_letters().items()}
    strings = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            strings.append(bytes(byte_of[c] for c in entry).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character: never a whole pre-token
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1 and LATIN_TEXT(s) and PRE_TOKENS.fullmatch(s))


class TokenCounter:
    """Counts tokens of single texts, from the vocabulary file and the proved set."""

    def __init__(self, path: str, whole: frozenset[str]):
        self._tokenizer, self._whole = Tokenizer.from_file(path), whole
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = byte_letters()
        self._counts = Memo(self._merged)

    def _merged(self, piece: str) -> int:
        if piece in self._whole:
            return 1
        return len(self._tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self._letters)))

    def count(self, text: str) -> int:
        if not LATIN_TEXT(text) or any(s in text for s in self._special):
            return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self._counts.__getitem__, PRE_TOKENS.findall(text)))


@lru_cache(maxsize=1)
def worker_counter(path: str, whole: frozenset[str]) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that what it remembers is used again."""
    return TokenCounter(path, whole)


def count_tokens(docs: DataFrame, text_col: str, path: str, limit: int = 512) -> DataFrame:
    """`docs` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) appended.

    A null text counts as empty: no bytes, no tokens. Columns of `docs` with one of the three
    names are replaced. Repeated rows are counted one by one.
    """
    whole = whole_tokens(path)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(path, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = text_or_empty(text_col)
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document: doc_id, n_bytes, n_tokens, over_limit (more than 512 tokens)."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, "text", tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
