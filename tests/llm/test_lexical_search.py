"""Ranked search against a plain scorer that looks at one query and one document at a time."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from motorledger.llm.lexical_search import SharedPlan, search

ITEMS = [
    (1, "plain words of a plain text"), (2, "the plain words"), (3, "a b c d"), (4, None), (5, ""), (6, "!!"), (7, "unheard"),
    (8, "naïve quotes 漢字 END long"), (9, "The plain words"), (9, "a a a b"), (None, "a b"),
]


def plain_ranks(docs, items, top):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    terms = [(r.doc_id, Counter(split(r.text))) for r in docs]
    n, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    ranks = []
    for item_id, text in items:
        scores = []
        for doc_id, found in terms:
            score, m = 0, 25 + 75 * found.total() * n // max(total, 1)
            for term in split(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in terms) + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranks += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(ranks, key=str)


def test_common_parts_are_summed_once():
    plan = SharedPlan([[b"the", b"big", b"red", b"car"], [b"the", b"big", b"red", b"bus"], [b"the", b"big", b"red"]])
    assert plan.n_sets == 3 and plan.n_nodes == 4  # the common set, car, bus; and the empty sum
