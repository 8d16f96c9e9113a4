"""Log probabilities of texts under a context-tree weighting model, beside a word-count model.

The model predicts each byte bit by bit from the bytes before it. Every context of up to six
bytes that the training texts hold is a node of the tree, and has for each bit decision a
Krichevsky-Trofimov estimate; weighting mixes the estimates of all depths in proportion to how
well each depth would have coded the training texts.

The tree grows with the texts, so it is never in one place. Texts are stored in blocks. A block
sends each distinct run of bytes, and each distinct word, once, packed by buckets; a bucket holds
whole subtrees, those below some two-byte contexts, and answers with one number for each run sent.
Only the nodes of contexts shorter than two bytes, 257 at most, pass through the driver.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import fold_of, pin, read_corpus, text_or_empty

DEPTH = 6  # a context and its next byte fit one 64-bit number up to depth 6
ROOT = 2  # length of the contexts whose subtrees are kept whole
END = b"\xff"  # ends every text; no UTF-8 text holds this byte
BLOCK = 16 << 20  # characters of text in a block, about
STEP = 1 << 20  # bytes or numbers worked on at once
PAD = 7
RUNS, WORDS, ROWS = 0, 1, 2
SCALE = 1 << 16  # log probabilities travel as whole multiples of 1 / SCALE
HALF = np.log(0.5)
#: Bytes that part words, END among them.
PARTS = np.isin(np.arange(256), [*range(9, 14), 32, 255])
#: A word's hash is the sum of a random number for each byte times a power of FACTOR for its place.
FACTOR = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
SENT = "kind int, bucket int, block long, keys binary, n binary"
ANSWERS = "kind int, bucket int, block long, answer binary"
SUMS = "decision long, zeros long, ones long, split double"


def lowered(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "replace").lower() for t in texts]  # on bytes only A to Z change


def runs_of(texts: list[bytes]) -> np.ndarray:
    """Of the texts laid out one after another, each after PAD zero bytes and before END: every
    byte, lowest, with its context as one number, the nearest byte of the context highest."""
    joined = bytes(PAD) + b"".join(bytes(PAD) + t + END for t in texts)
    windows = np.ndarray(len(joined) - PAD, "<u8", joined, 0, (1,))  # each byte with the seven before it
    runs = windows & np.uint64(0x00FFFFFFFFFFFF00)
    runs |= windows >> np.uint64(56)
    return runs.view(np.int64)


def own_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which places of the layout belong to a text or its end, and where each text's part starts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + PAD + 1
    starts = np.cumsum(sizes) - sizes
    own = np.ones(sizes.sum(), bool)
    own[(starts[:, None] + np.arange(PAD)).ravel()] = False
    return own, starts


def first_places(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs. Sorts the keys in place, as they take
    most of a block's memory."""
    keys.sort()
    first = first_places(keys)
    return keys[first], np.diff(first, append=len(keys))


def all_runs(texts: list[bytes]) -> np.ndarray:
    """The runs of all bytes of the texts and their ends."""
    runs, end = np.empty(sum(map(len, texts)) + len(texts), np.int64), 0
    for group in slices(texts):
        part = runs_of(group)[own_bytes(group)[0]]
        runs[end:end + len(part)] = part
        end += len(part)
    return runs


def all_words(texts: list[bytes]) -> np.ndarray:
    """The hashes of all words of the texts, and 0 for each end."""
    return np.concatenate((hashed_words(texts)[0], np.zeros(len(texts), np.int64)))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit hash of every word, text by text, and the number of words in each text. Among a
    hundred million words, two share a hash with odds of about 1 to 2,000."""
    hashes, sizes = [np.zeros(0, np.int64)], []
    for group in slices(texts):
        joined = np.frombuffer(END + b"".join(t + END for t in group), np.uint8)
        part = PARTS[joined]
        starts = np.flatnonzero(part[:-1] & ~part[1:]) + 1
        ends = np.flatnonzero(~part[:-1] & part[1:]) + 1
        powers, inverse = (np.cumprod(np.full(len(joined), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        sums = np.cumsum(BYTE_HASHES[joined] * powers)
        hashes.append((((sums[ends - 1] - sums[starts - 1]) * inverse[starts]) >> np.uint64(2)).view(np.int64))
        sizes.append(np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)]))))
    return np.concatenate(hashes), np.concatenate([np.zeros(0, int), *sizes])


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about STEP bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= STEP:
            yield group
            group, size = [], 0
    if group:
        yield group


def look_up(values: np.ndarray, keys: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """The answer to each value, all of which are among the ordered keys."""
    found = np.empty(len(values), answers.dtype)
    for start in range(0, len(values), STEP):
        codes, distinct = pd.factorize(values[start:start + STEP])
        order = np.argsort(distinct)
        each = np.empty(len(distinct), answers.dtype)
        each[order] = answers[np.searchsorted(keys, distinct[order])]
        found[start:start + STEP] = each[codes]
    return found


def by_bucket(kind: int, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys in the order of their buckets, and where each but the last bucket
    ends. Runs with the same two bytes before the last share a bucket, as do equal words."""
    part = keys >> 8 * (DEPTH + 1 - ROOT) if kind == RUNS else keys & 0xFFFF
    bucket = ((part * 40503 & 0xFFFF) * buckets >> 16).astype(np.uint16)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]


def packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, as their high bytes are mostly zero."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def log_products(size: int, shift: float) -> np.ndarray:
    """The log of shift * (shift + 1) * ... for each number of factors below `size`."""
    return np.concatenate(([0.0], np.cumsum(np.log(np.arange(size - 1) + shift))))


HALVES, WHOLES = log_products(1 << 16, 0.5), log_products(1 << 16, 1.0)


def log_rising(n: np.ndarray, table: np.ndarray, shift: float) -> np.ndarray:
    """Log of shift * (shift + 1) * ... with n factors: from the table, or by Stirling's series."""
    logs = table[np.minimum(n, len(table) - 1)]
    large = n >= len(table)
    if large.any():
        x, base = n[large] + shift, len(table) - 1 + shift

        def stirling(y):
            return (y - 0.5) * np.log(y) - y + 1 / (12 * y)

        logs[large] = table[-1] + stirling(x) - stirling(base)
    return logs


def coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of the counts."""
    return log_rising(zeros, HALVES, 0.5) + log_rising(ones, HALVES, 0.5) - log_rising(zeros + ones, WHOLES, 1.0)


def weigh(own: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted log probability of a node, from its own estimate's and the product over longer
    contexts, and the share that its own estimate has in it."""
    weighted = HALF + np.logaddexp(own, split)
    return weighted, np.exp(HALF + own - weighted)


class Subtrees:
    """The nodes below some contexts of ROOT bytes, from all runs that extend these contexts.
    Works on one bit decision of the next byte at a time, which bounds the memory."""

    def __init__(self, runs: np.ndarray, n: np.ndarray):
        """Distinct runs in order with their counts; runs met only outside the training texts have 0."""
        self._rows = [(runs, n, None)]  # longest contexts first; the last item leads to the shorter context's row
        for _ in range(DEPTH - ROOT):
            keys, n, _ = self._rows[-1]
            shorter, place = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
            self._rows[-1] = (keys, n, place)
            self._rows.append((shorter, np.bincount(place, n, len(shorter)).astype(np.int64), None))

    def _nodes(self, level: int) -> list[tuple]:
        """For each depth, longest first: node of each row, first row of each node, zeros, ones, the
        node's weighted log probability and its own share."""
        nodes = []
        for i, (keys, n, _) in enumerate(self._rows):
            first = np.flatnonzero(np.diff(keys >> (8 - level), prepend=-1))
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
            ones = np.add.reduceat(n * (keys >> (7 - level) & 1), first)
            zeros = np.add.reduceat(n, first) - ones
            own = coded(zeros, ones)
            if i:
                longer, up = nodes[-1], self._rows[i - 1][2]
                weighted, share = weigh(own, np.bincount(node[up[longer[1]]], longer[4], len(first)))
            else:
                weighted, share = own, np.ones(len(first))
            nodes.append((node, first, zeros, ones, weighted, share))
        return nodes

    def roots(self) -> pd.DataFrame:
        """For each last byte and bit decision: counts and summed weighted logs of the root nodes."""
        parts = []
        for level in range(8):
            _, first, zeros, ones, weighted, _ = self._nodes(level)[-1]
            keys = self._rows[-1][0][first]
            parts.append(pd.DataFrame({"decision": decision(keys, level, ROOT), "zeros": zeros, "ones": ones, "split": weighted}))
        return pd.concat(parts).groupby("decision", as_index=False).sum()

    def logs(self, above: np.ndarray) -> np.ndarray:
        """The log10 probability of each run's last byte. `above`: see `above_roots`."""
        total = np.zeros(len(self._rows[0][0]))
        for level in range(8):
            nodes = self._nodes(level)
            mixed, left, estimate = above[:, decision(self._rows[-1][0][nodes[-1][1]], level, ROOT)]
            for i in range(len(nodes) - 1, -1, -1):
                node, first, zeros, ones, _, share = nodes[i]
                if i < len(nodes) - 1:
                    parent = nodes[i + 1][0][self._rows[i][2][first]]
                    mixed, left, estimate = mixed[parent], left[parent], estimate[parent]
                mixed, left, estimate = mix(mixed, left, estimate, zeros, ones, share)
            one = (mixed + left * estimate)[nodes[0][0]]
            total += np.log10(np.where(self._rows[0][0] >> (7 - level) & 1, one, 1 - one))
        return total


def mix(mixed, left, estimate, zeros, ones, share):
    """One step down the tree: the node's estimate enters with its share of what is left. A node
    without counts takes over the shorter context's estimate."""
    estimate = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1.0), estimate)
    return mixed + left * share * estimate, left * (1 - share), estimate


def decision(keys: np.ndarray, level: int, depth: int) -> np.ndarray:
    """Number of a bit decision after a byte: the last byte of the context, then a one and the
    bits of the next byte that are known."""
    return (keys >> 8 * depth) << 8 | 1 << level | (keys & 255) >> (8 - level)


def above_roots(sums: pd.DataFrame) -> np.ndarray:
    """What contexts of no byte and of one byte say, by `decision`: the probability of a one that
    they have settled, the share left to longer contexts, and the estimate to fall back on."""
    zeros, ones, split = np.zeros((3, 256, 256))
    at = np.divmod(sums["decision"].to_numpy(np.int64), 256)
    zeros[at], ones[at], split[at] = sums["zeros"], sums["ones"], sums["split"]
    whole = zeros.astype(np.int64), ones.astype(np.int64)
    weighted, share = weigh(coded(*whole), split)
    everywhere = whole[0].sum(axis=0), whole[1].sum(axis=0)
    _, first_share = weigh(coded(*everywhere), weighted.sum(axis=0))
    state = mix(0.0, 1.0, 0.5, *everywhere, first_share)
    return np.stack(mix(*state, *whole, share)).reshape(3, -1)


def tally(keys_of: Callable[[list[bytes]], np.ndarray], training: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all texts in order, and how often each occurs in the training texts."""
    known, counts = counted(keys_of(training))
    keys, _ = counted(np.concatenate((known, counted(keys_of(others))[0])))
    n = np.zeros(len(keys), np.int64)
    n[np.searchsorted(keys, known)] = counts
    return keys, n


def asked(texts: list[bytes], held_out: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct runs, then the distinct words of a block, each with their training counts. The
    end of a text counts as the word 0."""
    training, others = ([t for t, h in zip(texts, held_out, strict=True) if h == held] for held in (False, True))
    yield RUNS, *tally(all_runs, training, others)
    yield WORDS, *tally(all_words, training, others)


def stored_rows(rows: pd.DataFrame) -> bytes:
    """The rows of a block as one compressed Arrow stream."""
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def send_block(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """A block of texts and what it asks, packed by buckets."""
    block = uuid.uuid4().int >> 65
    out = [(ROWS, -1, block, stored_rows(rows), b"")]
    for kind, keys, n in asked(lowered(rows["text"]), rows["held_out"].to_numpy(bool)):
        order, ends = by_bucket(kind, keys, buckets)
        parts = zip(np.split(keys[order], ends), np.split(n[order], ends), strict=True)
        out += [(kind, b, block, packed(np.diff(k, prepend=0)), packed(m)) for b, (k, m) in enumerate(parts) if len(k)]
    return pd.DataFrame(out, columns=["kind", "bucket", "block", "keys", "n"])


def merged(sent: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys sent to a bucket in order, and their summed counts. Blocks are merged a few
    at a time, so the memory follows the distinct keys and not all that was sent."""
    keys, n, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for i, (k, m) in enumerate(zip(sent["keys"], sent["n"], strict=True), 1):
        keys.append(np.cumsum(unpacked(k)))
        n.append(unpacked(m))
        waiting += len(keys[-1])
        if waiting > max(STEP, len(keys[0])) or i == len(sent):
            joined = np.concatenate(keys)
            order = np.argsort(joined, kind="stable")  # merges parts that are in order
            joined = joined[order]
            first = first_places(joined)
            keys, n, waiting = [joined[first]], [np.add.reduceat(np.concatenate(n)[order], first)], 0
    return keys[0], n[0]


def subtrees(keys: np.ndarray, n: np.ndarray) -> Iterator[Subtrees]:
    """The subtrees of a bucket in order, at once those that begin within the same STEP keys."""
    roots = first_places(keys >> 8 * (DEPTH + 1 - ROOT))
    starts = roots[first_places(roots // STEP)]
    for start, end in zip(starts, np.append(starts[1:], len(keys)), strict=True):
        yield Subtrees(keys[start:end], n[start:end])


def bucket_sums(sent: pd.DataFrame) -> pd.DataFrame:
    """What a bucket adds to the whole: its root nodes, or as decision -1 its tokens and distinct words."""
    keys, n = merged(sent)
    if sent["kind"].iloc[0] == RUNS:
        return pd.concat([trees.roots() for trees in subtrees(keys, n)])
    return pd.DataFrame({"decision": [-1], "zeros": [n.sum()], "ones": [np.count_nonzero(n)], "split": [0.0]})


def answer(sent: pd.DataFrame, above: np.ndarray) -> pd.DataFrame:
    """For every key sent to a bucket: a run's log10 probability, or a word's training count."""
    keys, values = merged(sent)
    if sent["kind"].iloc[0] == RUNS:
        values = np.concatenate([np.rint(-SCALE * trees.logs(above)).astype(np.int64) for trees in subtrees(keys, values)])
    return sent[["kind", "bucket", "block"]].assign(answer=[packed(values[np.searchsorted(keys, np.cumsum(unpacked(k)))]) for k in sent["keys"]])


def answered(answers: pd.DataFrame, kind: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to a block's ordered keys, put back from the order of the buckets."""
    mine = answers[answers["kind"] == kind].sort_values("bucket")["answer"]
    values = np.concatenate([unpacked(a) for a in mine])
    out = np.empty_like(values)
    out[by_bucket(kind, keys, buckets)[0]] = values
    return out


def score_block(stored: pd.DataFrame, answers: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Scores of a stored block's texts from the answers to what the block sent."""
    rows = pa.ipc.open_stream(stored["keys"].iloc[0]).read_pandas()
    texts = lowered(rows["text"])
    (_, runs, _), (_, words, _) = asked(texts, np.zeros(len(texts), bool))
    logs, scores = (answered(answers, RUNS, runs, buckets) / -SCALE).astype(np.float32), []
    for group in slices(texts):
        own, starts = own_bytes(group)
        each = np.zeros(len(own), np.float32)
        each[own] = look_up(runs_of(group)[own], runs, logs)
        scores.append(np.add.reduceat(each, starts, dtype=np.float64))
    counts = answered(answers, WORDS, words, buckets)
    each, sizes = hashed_words(texts)
    each = look_up(each, words, counts)
    text_of = np.repeat(np.arange(len(texts)), sizes)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, values, len(texts))  # adds in order, so equal texts get equal sums

    return rows[["_id", "held_out"]].assign(
        n_tokens=sizes + 1, n_known=per_text(each > 0).astype(np.int64) + int(counts[0] > 0), logs=per_text(np.log10(each + 0.1)) + np.log10(counts[0] + 0.1),
        bytes=[len(t) for t in texts], score=np.concatenate(scores),
    )


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out_col: str, block_bytes: int = BLOCK) -> DataFrame:
    """One row per row of `docs`: its id, held_out, n_tokens, n_known, train_tokens, base_score (the
    word-count model with 0.1 added to each count), score (the context tree; both log10
    probabilities, the end of the text included) and bits_per_byte, the code length.

    Both models learn from the rows that are not held out; a null mark counts as not held out.
    Null texts are scored as empty ones: one token, no code length. Without training rows every
    bit is equally likely."""
    held_out = F.coalesce(F.col(held_out_col), F.lit(False))
    rows = docs.select(F.col(id_col).cast("string").alias("_id"), held_out.alias("held_out"), text_or_empty(text_col).alias("text"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    buckets = min(1 << 15, 32 * int(np.ceil(np.sqrt(blocks))))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len()
            parts = sizes.sum() // block_bytes + 1  # of about equal size
            for _, part in batch.groupby(sizes.cumsum() * parts // (sizes.sum() + 1)):
                yield send_block(part, buckets)

    sent = pin(rows.mapInPandas(send, SENT))
    parted = sent.where(F.col("kind") != ROWS).repartition(buckets, "kind", "bucket").groupBy("kind", "bucket")
    sums = parted.applyInPandas(bucket_sums, SUMS).groupBy("decision").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "split"))).toPandas()
    above = above_roots(sums[sums["decision"] >= 0])
    tokens, distinct = (int(sums.loc[sums["decision"] < 0, c].sum()) for c in ("zeros", "ones"))
    norm = float(np.log10(tokens + 0.1 * (distinct + 1)))
    answers = parted.applyInPandas(lambda part: answer(part, above), ANSWERS).repartition(blocks, "block").groupBy("block")
    scored = sent.where(F.col("kind") == ROWS).repartition(blocks, "block").groupBy("block").cogroup(answers).applyInPandas(
        lambda stored, answers: score_block(stored, answers, buckets),
        "_id string, held_out boolean, n_tokens long, n_known long, logs double, bytes long, score double",
    )
    return scored.select(
        F.col("_id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * norm).alias("base_score"), "score",
        F.try_divide(-F.col("score") * float(np.log2(10)), F.col("bytes")).alias("bits_per_byte"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by models that learn from nine tenths of them."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", (fold_of("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs, "doc_id", "text", "held_out")
