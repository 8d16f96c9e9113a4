"""Document quality by co-training: a text classifier and a metadata classifier teach each other.

One view sees only the text's make-up, the other only what is known about the page: language,
source and length. Over some rounds each view labels the unlabelled documents it is surest
about, and the other view learns from them. Both views are then calibrated on labelled
documents neither has learned from, and their calibrated log odds are added up by weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import read_corpus, text_or_empty
from motorledger.llm.toxicity import fit_logistic

#: Labelled and unlabelled documents that the classifiers are fitted on, at most.
SAMPLE = 4_000
ROUNDS, PER_ROUND, HASHED = 5, 0.05, 32
#: Byte classes of the text view: capitals, small letters, digits, spaces, line ends, marks, rest.
CLASS_OF = np.array([
    0 if 65 <= b < 91 else 1 if 97 <= b < 123 or b > 127 else 2 if 48 <= b < 58 else 3 if b == 32 else 4 if b == 10
    else 5 if chr(b) in "#*$%&|<>" else 6 if chr(b) in "!?" else 7 for b in range(256)
])


def text_view(text: str) -> list[float]:
    """Shares of byte classes, share of distinct words and lines, word length, size."""
    data, words, lines = text.encode("utf-8", "replace"), text.split(), [x for x in text.split("\n") if x]
    classes = np.bincount(CLASS_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 8) / max(1, len(data))
    next_ = len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1)
    return [*np.sqrt(classes), len(set(words)) / max(1, len(words)), next_, len(set(lines)) / max(1, len(lines)), len(data) / max(1, len(words)) / 10, np.log1p(len(words)) / 10]


def metadata_view(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Hashed language and source, and the logarithm of the length; nulls have a place of their own."""
    row = [0.0] * (HASHED + 2)
    row[zlib.crc32(f"lang {lang}".encode()) % HASHED] = row[zlib.crc32(f"source {source}".encode()) % HASHED] = 1.0
    known = n_chars is not None and n_chars == n_chars
    row[HASHED:] = [np.log1p(max(0, n_chars)) / 10 if known else 0.0, float(known)]
    return row


def odds(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + x @ weights[1:], -12, 12)


@dataclass(frozen=True)
class TwoViews:
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of the two views, and the combined probability of good quality."""
        a, b = odds(self.text, text), odds(self.metadata, metadata)
        return a, b, 1 / (1 + np.exp(-odds(self.combined, np.column_stack([a, b]))))


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> TwoViews:
    """Fit on rows with label 0, 1 or -1 (unknown). A quarter of the labelled rows only calibrates.
    With one label or none, every score is the share of good rows."""
    views, known = (text, metadata), np.flatnonzero(label >= 0)
    if len(set(label[known])) < 2:
        share = (label[known].sum() + 0.5) / (len(known) + 1)
        return TwoViews(np.zeros(text.shape[1] + 1), np.zeros(metadata.shape[1] + 1), np.array([np.log(share / (1 - share)), 0, 0]))
    calibrate, train = known[::4], np.setdiff1d(known, known[::4])
    labels = [np.full(len(label), -1), np.full(len(label), -1)]
    for own in labels:
        own[train] = label[train]
    open_rows = np.flatnonzero(label < 0)
    for turn in range(rounds + 1):
        fitted = [fit_logistic(x[own >= 0], own[own >= 0].astype(float)) for x, own in zip(views, labels, strict=True)]
        if turn == rounds or not len(open_rows):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            sure = odds(fitted[teacher], views[teacher][open_rows])
            order, n = np.argsort(sure, kind="stable"), int(np.ceil(PER_ROUND * len(open_rows)))
            for rows, value in ((order[:n], 0), (order[-n:], 1)):
                certain = rows[np.abs(sure[rows]) > 3]  # above 95 %
                new = open_rows[certain[(sure[certain] > 0) == value]]
                labels[pupil][new[labels[pupil][new] < 0]] = value
    both = np.column_stack([odds(w, x[calibrate]) for w, x in zip(fitted, views, strict=True)])
    return TwoViews(*fitted, fit_logistic(both, label[calibrate].astype(float)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, metadata_cols: tuple[str, str, str], label_col: str, least: float = 0.5) -> DataFrame:
    """One row per row of `docs`: its id, text_odds, metadata_odds, score (probability of good
    quality) and kept (score of `least` or more).

    `metadata_cols` name language, source and length. The classifiers are fitted on at most SAMPLE
    labelled and SAMPLE unlabelled documents, chosen by a hash of their ids. Null and empty texts
    are scored like others; every row is scored by itself."""
    columns = [text_or_empty(text_col).alias("text"), *(F.col(f"`{c}`").cast(t).alias(n) for c, n, t in zip(metadata_cols, ("lang", "source", "n_chars"), ("string", "string", "double"), strict=True))]
    rows = docs.select(F.col(id_col).alias("_id"), *columns)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("_id IS NOT NULL")
    ids = rows.select("_id").where("_id IS NOT NULL").join(known.groupBy("_id").agg(F.min("label").alias("label")), "_id", "left")
    chosen = [ids.where(c).distinct().orderBy(F.xxhash64("_id")).limit(SAMPLE) for c in (F.col("label").isNotNull(), F.col("label").isNull())]
    sample = rows.join(F.broadcast(chosen[0].unionAll(chosen[1])), "_id").orderBy(F.xxhash64("_id"), "text").limit(2 * SAMPLE)
    fit = sample.select("text", "lang", "source", "n_chars", F.coalesce("label", F.lit(-1)).alias("label")).toPandas()

    def views(texts: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        about = [metadata_view(*row) for row in zip(lang, source, n_chars, strict=True)]
        return np.array([text_view(t) for t in texts]).reshape(len(texts), -1), np.array(about).reshape(len(texts), -1)

    empty = (np.zeros((0, 13)), np.zeros((0, HASHED + 2)))
    model = co_train(*(views(fit["text"], fit["lang"], fit["source"], fit["n_chars"]) if len(fit) else empty), fit["label"].to_numpy(dtype=int))

    @F.pandas_udf("struct<text_odds:double,metadata_odds:double,score:double>")
    def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(dict(zip(("text_odds", "metadata_odds", "score"), model.score(*views(*batch)), strict=True)))

    out = rows.select(F.col("_id").alias(id_col), scored("text", "lang", "source", "n_chars").alias("s")).select(id_col, "s.*")
    return out.withColumn("kept", F.col("score") >= least)


def document_quality_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from the co-trained text and metadata views."""
    docs, labels = read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")
    return score_quality(docs, labels, "doc_id", "text", ("lang", "source", "n_chars"), "quality")
