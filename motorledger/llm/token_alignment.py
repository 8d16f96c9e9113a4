"""Alignment of two tokenizers' tokens over a corpus, with counts of the pairs that end together.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes differently. Where a
token of each ends at the same byte, the two are linked. One of the two then ends with the
other's bytes, so all pairs that can ever be linked follow from the vocabularies: a few hundred
thousand, whatever the corpus. A minimal perfect hash numbers them without gaps. In a first
pass each task counts links in one dense vector, and the vectors are summed along a tree; a
second pass aligns the documents again and looks the counts up.

No token of either vocabulary spans the place where a space follows other than white space.
So texts are cut there into units, which are aligned once for as long as a worker remembers them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from motorledger.llm.common import read_corpus, text_or_empty, tokenizer_file
from motorledger.llm.token_counts import byte_letters
from motorledger.sources.tables import new_output_dir, write_parquet

#: Units a worker remembers, and characters of text it works on at a time.
UNITS, CHARACTERS = 300_000, 500_000
#: Slots in one stored part of a count vector, and vectors that are summed in one step.
PART, FAN_IN = 1 << 16, 16
FACTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

#: How vocabulary A splits texts before it merges bytes.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_AFTER_SPACE = re.compile(r"\s\x20").search
UNIT = re.compile(r"\x20([^\x20]*(?:(?<=\s)\x20[^\x20]*)*)").findall


def cut_units(text: str) -> list[str]:
    """The units of a space and the text, each without its leading space."""
    text = " " + text
    return UNIT(text) if SPACE_AFTER_SPACE(text) else text.split(" ")[1:]


@dataclass(frozen=True)
class PerfectHash:
    """Numbers distinct keys from 0 without gaps. A key belongs to the first level where no other
    key falls on its place; `ranks` holds the number there, or -1. Numbers are checked by key."""

    ranks: list[np.ndarray]
    keys: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        shift = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (keys.astype(np.uint64) + shift) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        left, ranks, numbered, n = np.unique(keys), [], [], 0
        while len(left):
            at = cls.places(left, len(ranks), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left))[at] == 1
            rank = np.full(2 * len(left), -1, np.int32)
            rank[at[alone]] = np.arange(n, n + alone.sum())
            ranks.append(rank)
            numbered.append(left[alone])
            n, left = n + alone.sum(), left[~alone]
        return cls(ranks, np.concatenate([*numbered, np.zeros(0, np.int64)]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1, np.int64)
        for level, rank in enumerate(self.ranks):
            open_ = np.flatnonzero(number < 0)
            number[open_] = rank[self.places(keys[open_], level, len(rank))]
        if (number < 0).any() or (self.keys[number] != keys).any():
            raise KeyError("a pair that the vocabularies do not allow")
        return number


class TokenPairs:
    """Both vocabularies: their encoders, the bytes of their tokens and the pairs that can be linked."""

    def __init__(self, path_a: str, path_b: str):
        self.b, tokenizer = SentencePieceProcessor(model_file=path_b), Tokenizer.from_file(path_a)
        byte_of = {c: b for b, c in byte_letters().items()}
        self.bytes_a, special = [b""] * tokenizer.get_vocab_size(), tokenizer.get_added_tokens_decoder()
        for entry, i in tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = b"" if i in special else bytes(map(byte_of.__getitem__, entry))
        # Ids of this vocabulary family rise in the order of merges, so they serve as ranks.
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        self.a = Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, known))) for known in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id("▁")

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * len(self.bytes_b) + b

    @cached_property
    def hash(self) -> PerfectHash:
        """Numbers every pair in which one token ends with the other's bytes."""
        ends_a, ends_b = {}, {}
        for known, ends in ((self.bytes_a, ends_a), (self.bytes_b, ends_b)):
            for i, token in enumerate(known):
                ends.setdefault(token, []).append(i)
        pairs = [(a, b) for a, t in enumerate(self.bytes_a) for k in range(len(t)) for b in ends_b.get(t[k:], ())]
        pairs += [(a, b) for b, t in enumerate(self.bytes_b) for k in range(1, len(t)) for a in ends_a.get(t[k:], ())]
        return PerfectHash.of(self.key(*np.array(pairs, np.int64).T))

    def align(self, units: list[str]) -> Alignment:
        """Tokens, groups and links of units, all at once."""
        joined = [" " + u for u in units]
        # Joined units are encoded as they would be alone, but for white space at the end of a text.
        cuts = [i for i, u in enumerate(joined, 1) if u[-1].isspace() or i % 500 == 0 or i == len(joined)]
        a = np.concatenate([self.a.encode_to_numpy("".join(joined[start:end])) for start, end in zip([0, *cuts], cuts, strict=False)]).astype(np.int64)
        n_bytes = np.fromiter((len(u.encode()) for u in joined), np.int64, len(units))
        last = np.searchsorted(np.cumsum(self.sizes_a[a]), np.cumsum(n_bytes)) + 1
        n_a = np.diff(last, prepend=0)
        lists_b = [ids or [self.space] for ids in self.b.encode(units, num_threads=1)]
        n_b = np.fromiter(map(len, lists_b), np.int64, len(units))
        flat_b = list(chain.from_iterable(lists_b))
        b, sound = np.array(flat_b, np.int64), np.ones(len(units), bool)
        if "".join(joined).encode() != b"".join(map(self.bytes_b.__getitem__, flat_b)):
            sound = np.array([t.encode() == b"".join(map(self.bytes_b.__getitem__, ids)) for t, ids in zip(joined, lists_b, strict=True)])
            a, b, n_a, n_b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)], n_a * sound, n_b * sound
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = np.isin(ends_a, ends_b, kind="table"), np.isin(ends_b, ends_a, kind="table")
        return Alignment(sound, n_a, n_b, a, b, last_a, last_b)


@dataclass(frozen=True)
class Alignment:
    """Aligned units, one after the other; a unit that is not `sound` has no tokens."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray

    @cached_property
    def n_groups(self) -> np.ndarray:
        return sums(self.last_a, self.n_a)

    def texts(self) -> list[str]:
        """Each unit's groups, as `a1,a2|b1;` each."""
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marks = np.concatenate([np.where(self.last_a, "|", ","), np.where(self.last_b, ";", ",")])[order].tolist()
        tokens = [f"{i}{mark}" for i, mark in zip(np.concatenate([self.a, self.b])[order].tolist(), marks, strict=True)]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of `values`; runs follow each other with the given sizes."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


@lru_cache(maxsize=1)
def worker_pairs(path_a: str, path_b: str) -> TokenPairs:
    return TokenPairs(path_a, path_b)


class Units:
    """Numbers of the units a worker remembers; `learn` is told about new ones, in order."""

    def __init__(self, learn, forget):
        self._rows, self._learn, self._forget = {}, learn, forget

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Unit numbers of all texts in one array, and how many each text has."""
        if len(self._rows) > UNITS:
            self._rows.clear()
            self._forget()
        units = [cut_units(t) if t else [] for t in texts]
        new = [u for u in dict.fromkeys(chain.from_iterable(units)) if u not in self._rows]
        if new:
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new)), strict=True))
            self._learn(new)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        return np.fromiter(map(self._rows.__getitem__, chain.from_iterable(units)), np.int64, sizes.sum()), sizes


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in portions of about CHARACTERS, or of one longer text."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        held += len(text)
        if held > CHARACTERS:
            yield texts[start:at + 1]
            start, held = at + 1, 0
    if start < len(texts):
        yield texts[start:]


class LinkCounter:
    """Counts links of texts in a dense vector, by way of how often each unit occurs."""

    def __init__(self, pairs: TokenPairs, hash_: PerfectHash):
        self._pairs, self._hash, self.counts = pairs, hash_, np.zeros(len(hash_.keys), np.int64)
        self._units = Units(self._learn, self.flush)
        self._clear()

    def _clear(self) -> None:
        self._slots, self._sizes, self._sound, self._uses = [], [], np.zeros(0, bool), np.zeros(0, np.int64)

    def _learn(self, units: list[str]) -> None:
        found = self._pairs.align(units)
        self._slots.append(self._hash(self._pairs.key(found.a[found.last_a], found.b[found.last_b])))
        self._sizes.append(found.n_groups)
        self._sound = np.concatenate([self._sound, found.sound])
        self._uses = np.concatenate([self._uses, np.zeros(len(units), np.int64)])

    def flush(self) -> None:
        if self._slots:
            np.add.at(self.counts, np.concatenate(self._slots), np.repeat(self._uses, np.concatenate(self._sizes)))
        self._clear()

    def add(self, texts: list[str]) -> None:
        rows, sizes = self._units(texts)
        sound = sums(~self._sound[rows], sizes) == 0
        self._uses += np.bincount(rows[np.repeat(sound, sizes)], minlength=len(self._uses))


class DocumentAligner:
    """The groups and facts of texts, given the corpus-wide counts of all pairs."""

    def __init__(self, pairs: TokenPairs, hash_: PerfectHash, counts: np.ndarray):
        self._pairs, self._hash, self._counts = pairs, hash_, counts
        self._best = np.zeros(len(pairs.bytes_b), np.int64)
        np.maximum.at(self._best, hash_.keys % len(self._best), counts)
        self._units = Units(self._learn, self._clear)
        self._clear()

    def _clear(self) -> None:
        self._texts, self._facts = [], np.zeros((0, len(FACTS) + 1), np.int64)

    def _learn(self, units: list[str]) -> None:
        found = self._pairs.align(units)
        b = found.b[found.last_b]
        counts = self._counts[self._hash(self._pairs.key(found.a[found.last_a], b))]
        n = found.n_groups
        facts = [found.n_a, found.n_b, n, n, sums(counts == self._best[b], n), sums(counts, n), ~found.sound]
        self._facts = np.concatenate([self._facts, np.stack(facts, 1)])
        self._texts += found.texts()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """A row of FACTS for each text, and its groups."""
        rows, sizes = self._units(texts)
        facts = np.stack([sums(column[rows], sizes) for column in self._facts.T], 1)
        sound, ends = facts[:, -1] == 0, np.cumsum(sizes).tolist()
        parts = list(map(self._texts.__getitem__, rows.tolist()))
        groups = ["".join(parts[start:end])[:-1] if good else "" for start, end, good in zip([0, *ends], ends, sound, strict=False)]
        return facts[:, :-1] * sound[:, None], groups


def add_vectors(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(v, "<i8") for v in parts["counts"]], axis=0)
    return pd.DataFrame({"branch": parts["branch"].iloc[:1] // FAN_IN, "part": parts["part"].iloc[0], "counts": [total.tobytes()]})


def count_links(docs: DataFrame, text_col: str, path_a: str, path_b: str) -> tuple[PerfectHash, np.ndarray]:
    """How many links of the corpus hold each pair, in the order of the returned hash. Both are as
    large as the vocabularies make them, so they fit the driver."""
    hash_ = TokenPairs(path_a, path_b).hash

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LinkCounter(worker_pairs(path_a, path_b), hash_)
        for batch in batches:
            for texts in portions(batch.column(0).to_pylist()):
                counter.add(texts)
        counter.flush()
        for part, start in enumerate(range(0, len(counter.counts), PART)):
            counts = counter.counts[start:start + PART]
            if counts.any():
                yield pa.RecordBatch.from_pydict({"branch": [TaskContext.get().partitionId()], "part": [part], "counts": [counts.astype("<i8").tobytes()]})

    kind = "branch long, part long, counts binary"
    vectors = write_parquet(docs.select(text_or_empty(text_col)).mapInArrow(count, kind), new_output_dir(docs.sparkSession, "link-counts"))
    branches = (vectors.agg(F.max("branch")).first()[0] or 0) + 1
    while branches > 1:
        vectors = vectors.groupBy("part", F.floor(F.col("branch") / FAN_IN)).applyInPandas(add_vectors, kind)
        branches = -(-branches // FAN_IN)
    counts = np.zeros(len(hash_.keys), np.int64)
    for row in vectors.collect():
        found = np.frombuffer(row.counts, "<i8")
        counts[row.part * PART:row.part * PART + len(found)] = found
    return hash_, counts


def pair_counts(docs: DataFrame, text_col: str, path_a: str, path_b: str) -> DataFrame:
    """(a_id, b_id, links) for every pair of tokens that ends together somewhere in `docs`."""
    hash_, counts = count_links(docs, text_col, path_a, path_b)
    a, b = np.divmod(hash_.keys, SentencePieceProcessor(model_file=path_b).get_piece_size())
    table = pd.DataFrame({"a_id": a, "b_id": b, "links": counts})[counts > 0]
    return docs.sparkSession.createDataFrame(table, "a_id long, b_id long, links long")


def align_tokens(docs: DataFrame, text_col: str, path_a: str, path_b: str) -> DataFrame:
    """`docs` without the text but with its token groups (`a1,a2|b1;a3|b2,b3` in decimal ids), n_a, n_b,
    n_groups, n_links, n_best (links whose count is their B token's highest) and count_sum.

    Texts are encoded after a space. Null and empty texts, and texts that either vocabulary does not
    give back byte for byte, have no tokens: zeros and ''. Repeated rows are aligned, and counted,
    one by one. Columns of `docs` that share a result column's name are replaced."""
    hash_, counts = count_links(docs, text_col, path_a, path_b)
    kind = ",".join(f"{name}:long" for name in FACTS)

    @F.arrow_udf(f"struct<{kind},groups:string>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = DocumentAligner(worker_pairs(path_a, path_b), hash_, counts)
        for batch in batches:
            done = [aligner(texts) for texts in portions(batch.to_pylist())]
            facts = np.concatenate([f for f, _ in done] or [np.zeros((0, len(FACTS)), np.int64)])
            groups = pa.array(chain.from_iterable(g for _, g in done), pa.string())
            yield pa.StructArray.from_arrays([*map(pa.array, facts.T), groups], [*FACTS, "groups"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col and c.lower() not in (*FACTS, "groups")]
    return docs.select(*kept, align(text_or_empty(text_col)).alias("_found")).select(*kept, "_found.*")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary, with a digest of
    its groups in place of the groups."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = align_tokens(docs, "text", *(tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", *FACTS, digest.alias("groups_sha256"))
