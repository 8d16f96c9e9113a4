"""Exact duplicates against plain Python grouping, and the filters against their own keys."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from motorledger.llm import snapshot_filters
from motorledger.llm.snapshot_filters import find_copies, fuse_filter, passed_digests, slots, take_snapshot


def plain_groups(rows):
    groups = {}
    for r in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
        groups.setdefault(text, []).append(r.doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=str)


@pytest.mark.parametrize("n", [1, 2, 7, 300, 20_000])
def test_filter_knows_its_keys(n):
    random = np.random.default_rng(n)
    words, prints = random.integers(0, 1 << 60, (3, 2 * n)), random.integers(0, 256, 2 * n).astype(np.uint8)
    number, length, starts, table = fuse_filter(words[:, :n], prints[:n])
    a, b, c = slots(words[number], length, starts)
    passed = (table[a] ^ table[b] ^ table[c]) == prints
    assert passed[:n].all()
    assert n < 1000 or passed[n:].mean() < 0.01
    assert n < 1000 or len(table) < 1.3 * n


def test_column_lookup_agrees(spark):
    known = spark.range(3000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    snapshot = take_snapshot(known, "id", "text")
    asked = spark.range(6000).select("id", F.sha2(F.concat(F.lit("text "), "id"), 256).alias("digest"))
    passed = {r.id for r in passed_digests(asked, snapshot).collect()}
    assert passed >= set(range(3000)) and len(passed) < 3060


def test_shared_digests_end_the_run(spark, monkeypatch):
    monkeypatch.setattr(snapshot_filters, "digest_of", lambda text: F.sha2(F.substring(text, 1, 1).cast("binary"), 256))
    texts = spark.createDataFrame([(1, "apple"), (2, "pear"), (3, "avocado")], "id long, text string")
    for is_new in ("id = 3", "true", "false"):
        with pytest.raises((ValueError, PySparkException), match="two different texts share a digest"):
            find_copies(texts, "id", "text", F.expr(is_new)).count()
