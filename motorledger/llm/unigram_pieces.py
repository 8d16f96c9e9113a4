"""Unigram encoding of texts into vocabulary pieces, and decoding back.

The pieces sit in a double-array trie over UTF-8 bytes. Viterbi finds the segmentation with the
highest sum of log scores; characters that no piece covers become byte pieces. Spaces are
written as the marker U+2581, with one more in front of the text, and decoding turns markers
back, so it restores any text that holds no such marker itself. As no piece reaches from a word
into the next marker, a text is encoded word by word. A worker takes the words that are new to it
together: one array step extends the paths of thousands of words by a byte, and it remembers the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from motorledger.llm.common import read_corpus, text_or_empty, tokenizer_file

MARKER = "▁"
WORDS = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+").findall
#: Texts encoded together: at most this many, and no more once they hold this many characters.
ROWS, CHARACTERS = 250, 1_000_000
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Words extended together, and the most bytes that one of them may have; longer ones go alone.
ABREAST, LONGEST = 1 << 14, 64
ENCODED = "struct<piece_ids:array<int>,n_pieces:long,log_score:double>"


class DoubleArrayTrie:
    """Byte strings with values. The child of node s by byte b is t = base[s] + b + 1 if
    check[t] == s; value[t] is the id of the string that ends there, or -1."""

    def __init__(self, strings: dict[bytes, int]):
        children: dict[bytes, set[int]] = {b"": set()}
        for s in strings:
            for i in range(len(s)):
                children.setdefault(s[:i], set()).add(s[i])
        self.base, self.check, self.value = [0], [0], [-1]
        free, waiting = 1, [(b"", 0)]
        while waiting:
            prefix, node = waiting.pop()
            self.value[node] = strings.get(prefix, -1)
            if not (below := sorted(children.get(prefix, ()))):
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = first = max(0, free - below[0] - 1)
            while any(base + b + 1 < len(self.check) and self.check[base + b + 1] >= 0 for b in below):
                base += 1
            if base - first > 32:  # crowded: later searches start behind it
                free = base + below[0] + 1
            if (more := base + below[-1] + 2 - len(self.check)) > 0:
                self.base += [0] * more
                self.check += [-1] * more
                self.value += [-1] * more
            self.base[node] = base
            for b in below:
                self.check[base + b + 1] = node
                waiting.append((prefix + bytes([b]), base + b + 1))


def piece_bytes(file: SentencePieceProcessor) -> list[bytes]:
    """The text of each piece as bytes, markers as spaces."""
    pieces = [(file.id_to_piece(i), file.is_byte(i)) for i in range(file.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if is_byte else p.replace(MARKER, " ").encode() for p, is_byte in pieces]


class UnigramModel:
    """Pieces and log scores of a vocabulary file. Files made by merging hold ranks for scores;
    those become log scores by Zipf's law."""

    def __init__(self, path: str):
        file = SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        self.bytes = {int(file.id_to_piece(i)[3:5], 16): i for i in ids if file.is_byte(i)}
        plain = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        scores = {i: file.get_score(i) for i in plain}
        if min(scores.values()) < -1000:
            scores = {i: -math.log(2 + min(-s, 1e6)) for i, s in scores.items()}
        self.score = [scores.get(i, 0.0) for i in ids]
        self.byte_score = min(scores.values()) - 10
        self.trie = DoubleArrayTrie({file.id_to_piece(i).encode(): i for i in plain})
        self._known: dict[str, tuple[bytes, float]] = {}
        # The trie as arrays, with room behind it for a step by any byte.
        self._base, self._value = np.array(self.trie.base, "i4"), np.array(self.trie.value, "i4")
        self._check = np.array(self.trie.check + [-1] * 257, "i4")
        self._scores = np.array(self.score)
        self._byte_ids = np.array([self.bytes.get(b, 0) for b in range(256)], "i4")

    def segment(self, word: str) -> tuple[list[int], float]:
        """Viterbi over one string: the piece ids and their summed score."""
        data, base, check, value = word.encode(), self.trie.base, self.trie.check, self.trie.value
        n, nodes = len(data), len(check)
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        for i in range(n):
            if data[i] & 0xC0 == 0x80:
                continue  # inside a character
            at, node = best[i], 0
            for j in range(i, n):
                step = base[node] + data[j] + 1
                if step >= nodes or check[step] != node:
                    break
                node, piece = step, value[step]
                if piece >= 0 and at + self.score[piece] > best[j + 1]:
                    best[j + 1], back[j + 1] = at + self.score[piece], (i, piece)
            end = i + 1 + sum(data[i] >= first for first in (0xC0, 0xE0, 0xF0))
            if at + self.byte_score * (end - i) > best[end]:
                best[end], back[end] = at + self.byte_score * (end - i), (i, -1)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(data[start:n])]
            n = start
        return ids[::-1], best[-1]

    def segment_all(self, words: list[str]) -> list[tuple[bytes, float]]:
        """`segment` for many strings at once; ids come as little-endian 32-bit integers."""
        data = [word.encode() for word in words]
        order = sorted(range(len(data)), key=lambda i: -len(data[i]))
        long = sum(len(d) > LONGEST for d in data)
        found: list = [None] * len(data)
        for i in order[:long]:
            ids, score = self.segment(words[i])
            found[i] = np.array(ids, "<i4").tobytes(), score
        for at in range(long, len(order), ABREAST):
            block = order[at:at + ABREAST]
            for i, result in zip(block, self._abreast([data[i] for i in block]), strict=True):
                found[i] = result
        return found

    def _abreast(self, data: list[bytes]) -> list[tuple[bytes, float]]:
        """Viterbi over strings in order of falling length. Row p of each table is for the paths that
        end before byte p. Pieces hold whole characters, so only byte pieces can end inside one."""
        sizes = np.array([len(d) for d in data])
        n, width = len(data), len(data[0])
        text = np.frombuffer(b"".join(d.ljust(width, b"\xff") for d in data), "u1").reshape(n, width).T.astype("i4")
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0.0
        piece, back = np.zeros((width + 1, n), "i4"), np.zeros((width + 1, n), "i4")

        def offer(end: int, which: np.ndarray, score: np.ndarray, ids: np.ndarray, start: int) -> None:
            better = score > best[end, which]
            which = which[better]
            best[end, which], piece[end, which], back[end, which] = score[better], ids[better], start

        for start in range(width):
            live = np.arange(np.count_nonzero(sizes > start))
            which, node = live, np.zeros(len(live), "i4")
            for end in range(start + 1, width + 1):
                step = self._base[node] + text[end - 1, which] + 1
                inside = self._check[step] == node
                which, node = which[inside], step[inside]
                if not len(which):
                    break
                ids = self._value[node]
                whole = ids >= 0
                offer(end, which[whole], best[start, which[whole]] + self._scores[ids[whole]], ids[whole], start)
            offer(start + 1, live, best[start, live] + self.byte_score, self._byte_ids[text[start, live]], start)
        rounds, which, end = [], np.arange(n)[sizes > 0], sizes[sizes > 0]
        while len(which):  # from the ends back, one piece of every string a round
            rounds.append((which, piece[end, which]))
            end = back[end, which]
            which, end = which[end > 0], end[end > 0]
        owners = np.concatenate([w for w, _ in reversed(rounds)] or [np.zeros(0, int)])
        ids = np.concatenate([p for _, p in reversed(rounds)] or [np.zeros(0, "i4")])
        flat = ids[np.argsort(owners, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owners, minlength=n))).tolist()
        return [(flat[a:b], score) for a, b, score in zip([0, *ends], ends, best[sizes, np.arange(n)].tolist())]

    def encode_all(self, texts: list[str]) -> list[tuple[np.ndarray, float]]:
        """The piece ids and the summed score of each text."""
        split = []
        for text in texts:
            if "  " in text or text[:1] == " " or MARKER in text:  # markers in a row belong together
                split.append(WORDS(MARKER + text.replace(" ", MARKER)))
            else:  # such words are remembered without their marker
                split.append(text.split(" ") if text else [])
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [w for w in set().union(*split) if w not in self._known]
        self._known.update(zip(new, self.segment_all([w if w[:1] == MARKER else MARKER + w for w in new]), strict=True))
        out = []
        for words in split:
            parts = [self._known[w] for w in words]
            out.append((np.frombuffer(b"".join([p for p, _ in parts]), "<i4"), math.fsum([s for _, s in parts])))
        return out


@lru_cache(maxsize=1)
def worker_model(path: str) -> UnigramModel:
    """One model for all tasks of a Python worker, so that what it remembers is used again."""
    return UnigramModel(path)


def groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded size; a text is never cut."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if len(group) == ROWS or held >= CHARACTERS:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_pieces(docs: DataFrame, text_col: str, path: str) -> DataFrame:
    """`docs` with piece_ids, n_pieces and log_score (natural log). Null and empty texts have no
    pieces. Columns of `docs` with one of these names are replaced."""

    @F.pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = worker_model(path)
        for batch in batches:
            for texts in groups(batch.tolist()):  # a batch's ids take many times its text's room
                found = model.encode_all(texts)
                yield pd.DataFrame({"piece_ids": [ids for ids, _ in found], "n_pieces": [len(ids) for ids, _ in found], "log_score": [s for _, s in found]})

    made = ("piece_ids", "n_pieces", "log_score")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made]
    return docs.select(*kept, encoded(text_or_empty(text_col)).alias("_encoded")).select(*kept, "_encoded.*")


def decode_pieces(encoded: DataFrame, ids_col: str, path: str, text_col: str = "text") -> DataFrame:
    """`encoded` with the texts that its piece ids stand for in `text_col`, which is replaced if there.
    No ids, or null, give an empty text; bytes that form no character give U+FFFD. The bytes of the
    pieces, as large as the vocabulary, are a constant of the plan, so decoding needs no Python worker."""
    table = F.split(F.lit(",".join(b.hex() for b in piece_bytes(SentencePieceProcessor(model_file=path)))), ",")
    joined = F.unhex(F.array_join(F.transform(ids_col, lambda i: F.get(table, i)), ""))
    text = F.substring(F.make_valid_utf8(joined.cast("string")), 2, 2**31 - 1)  # without the first marker's space
    return encoded.withColumn(text_col, F.coalesce(text, F.lit("")))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document: doc_id, piece_ids, n_pieces, log_score and round_trip, whether
    decoding the ids gives back the text."""
    path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    back = decode_pieces(encode_pieces(docs, "text", path), "piece_ids", path, "_decoded")
    return back.select("doc_id", "piece_ids", "n_pieces", "log_score", (F.col("_decoded") == text_or_empty("text")).alias("round_trip"))
