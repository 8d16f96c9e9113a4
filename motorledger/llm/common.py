"""Shared pieces of the corpus operators: reading tables, words, tokenizer files, pinning."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.sources.tables import pin

#: A word is a run of characters other than the space and the five ASCII controls \t to \r.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)

__all__ = ["WORD", "ASCII_LOWER", "UPPER", "LOWER", "pin", "read_corpus", "tokenizer_file", "text_or_empty", "fold_of", "Memo"]


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder. The path is joined as text, for any file system."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR.
    The folder must exist on every machine of the cluster."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fold_of(id_column: str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the id's decimal text; rows without an id get fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


class Memo(dict):
    """Remembers what a function returned for a key. Once `limit` keys are held they become the
    older half: keys seen again move back up, the rest go at the next change. So a worker holds
    2 * limit keys at most and frequent ones stay."""

    def __init__(self, function, limit: int = 400_000):
        super().__init__()
        self._function, self._limit, self._older = function, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        self[key] = value
        return value
