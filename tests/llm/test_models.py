"""Trained models on held-out rows, exact search, and the context tree's probabilities."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from motorledger.llm.context_tree import ROWS, RUNS, answer, document_likelihoods, score_block, score_texts, send_block
from motorledger.llm.cotraining import document_quality_views
from motorledger.llm.toxicity import Grammar, document_toxicity, fit_toxicity, labelled_sample
from motorledger.llm.vantage_points import nearest


def test_clauses_are_read_on_both_sides_of_a_match():
    grammar = Grammar({"zorgle": 3.0})  # all clauses here are made up for the test

    def kinds(text: str) -> list[int]:  # plain, aimed, negated, reported, threatened
        return [round(math.expm1(x)) for x in grammar.features(text)[:5]]

    assert kinds("I will kill you. We will hurt them!") == [0, 0, 0, 0, 2]
    assert kinds("A zorgle, he said. You there") == kinds("He said a zorgle") == [0, 0, 0, 1, 0]
    assert kinds("you " + "and so on " * 9 + "zorgle") == kinds("zorgle " + "and so on " * 9 + "you") == [0, 1, 0, 0, 0]
    assert kinds("zorgle not. not a zorgle. not. zorgle") == [1, 0, 2, 0, 0] and kinds("I will not kill you") == [0] * 5


def test_threats_are_toxic_though_no_labelled_text_has_one(spark, sf001):
    docs, labels = (spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    pairs = labelled_sample(docs, labels, "doc_id", "text", "toxic", 4000)
    score = fit_toxicity([t for t, _ in pairs], [y for _, y in pairs]).scorer()
    assert score("I will kill you") > 0.7 > score("The mill is old and the road is dry")  # made up for the test


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(3000, 8)) * draw.uniform(0.5, 2, size=(3000, 1))
    x[100:200] = x[50]  # many copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 8), (5002, [math.nan] * 8), (5003, [None] * 8), (None, [1.0] * 8), (3, x[3].tolist())]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest(vectors, vectors.where("id % 50 = 0"), "id", "v", k=10, slack=1.0).collect()}
    for q in range(0, 3000, 50):
        scores = np.round(x @ x[q], 12)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        assert [got[q, k] for k in range(1, 11)] == order
    assert len(got) == 600 and nearest(vectors.where("id < 0"), vectors, "id", "v").count() == 0


def plain_tree(texts: list[str]):
    """Context-tree weighting written out: a function for the log10 probability of a text."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def steps(text: str):
        padded = bytes(6) + text.lower().encode() + b"\xff"
        for i in range(6, len(padded)):
            for level in range(8):
                yield padded[i - 6:i], (1 << level) + (padded[i] >> (8 - level)), padded[i] >> (7 - level) & 1

    for text in texts:
        for context, known, bit in steps(text):
            for d in range(7):
                counts[context[6 - d:], known][bit] += 1
                if d:
                    longer[context[7 - d:], known].add(context[6 - d:])

    def estimated(node) -> float:
        zeros, ones = counts[node]
        return math.prod(k + 0.5 for n in (zeros, ones) for k in range(n)) / math.factorial(zeros + ones)

    @cache
    def weighted(node) -> float:
        context, known = node
        if len(context) == 6:
            return estimated(node)
        return 0.5 * estimated(node) + 0.5 * math.prod(weighted((c, known)) for c in longer[node])

    def probability_of_one(context: bytes, known: int, d: int = 0, before: float = 0.5) -> float:
        node = context[6 - d:], known
        zeros, ones = counts[node]
        here = (ones + 0.5) / (zeros + ones + 1) if zeros + ones else before
        if d == 6 or zeros + ones == 0:
            return here
        share = 0.5 * estimated(node) / weighted(node)
        return share * here + (1 - share) * probability_of_one(context, known, d + 1, here)

    return lambda text: sum(math.log10(abs(1 - bit - probability_of_one(c, k))) for c, k, bit in steps(text))


def test_context_tree_equals_plain_weighting(spark):
    texts = ["abracadabra", "Abrakadabra, abra", "", "cadabra bar", "año nuevo", "abra"]  # made up for the test
    rows = [(i, t, i >= 4) for i, t in enumerate(texts)]
    plain = plain_tree(texts[:4])
    for block_bytes in (100, 1 << 20):  # several blocks, one block
        got = score_texts(spark.createDataFrame(rows, "id long, text string, held_out boolean"), "id", "text", "held_out", block_bytes)
        scores = {r.id: r.score for r in got.collect()}
        assert np.allclose([scores[i] for i in range(6)], [plain(t) for t in texts], rtol=1e-5)


def with_peak(function, *args):
    """What the function returns, and the most bytes it held at once."""
    tracemalloc.start()
    try:
        return function(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_context_tree_memory_follows_distinct_contexts():
    draw = np.random.default_rng(3)
    words = np.array(["".join(map(chr, draw.integers(97, 123, 6))) for _ in range(500)])  # texts made up for the test
    texts = [" ".join(words[draw.integers(0, 500, 600)]) for _ in range(2000)]
    rows = pd.DataFrame({"_id": [str(i) for i in range(2000)], "held_out": np.arange(2000) % 5 == 0, "text": texts})
    size, above = sum(map(len, texts)), np.full((3, 1 << 16), 0.3)
    sent, peak = with_peak(send_block, rows, 32)
    assert peak < 20 * size
    questions = sent[sent["kind"] != ROWS]
    answers = pd.concat([answer(part, above) for _, part in questions.groupby(["kind", "bucket"])])
    scored, peak = with_peak(score_block, sent[sent["kind"] == ROWS], answers, 32)
    assert len(scored) == 2000 and peak < 20 * size
    bucket = max((part for _, part in questions[questions["kind"] == RUNS].groupby("bucket")), key=lambda part: len(part["keys"].iloc[0]))
    one, few = with_peak(answer, pd.concat([bucket] * 50), above)
    many, more = with_peak(answer, pd.concat([bucket] * 250), above)
    assert len(many) == 5 * len(one) and more < 2 * few  # blocks that ask the same again


def test_context_tree_beats_word_counts_on_held_out_documents(spark, sf001):
    docs = document_likelihoods(spark, sf001).where("held_out AND n_tokens > 1")
    score, base = docs.agg(F.avg("score"), F.avg("base_score")).first()
    assert base < score < 0
