"""Rules over documents against plain one-text versions: secrets, SimHash groups, quality counts."""

from __future__ import annotations

import hashlib
import re

import xxhash
from motorledger.llm.secret_scan import mask_secrets
from motorledger.llm.simhash import close_pairs, fingerprint

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def key(row):
    return tuple((v is None, str(v)) for v in row)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    value = re.compile(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in value.finditer(text) if len(m[2]) >= 8]
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(found)


def test_widely_owned_values_are_examples(spark):
    copied, own = "token=" + "ab12" * 5, "secret=" + "cd34" * 5  # made-up values
    rows = [(i, f"see {copied}", f"owner{i}") for i in range(6)] + [(9, f"mine {own} here", "owner9")]
    docs = spark.createDataFrame(rows, "id long, text string, owner string")
    masked = {r.id: r.text for r in mask_secrets(docs, "text", "id", "owner").collect()}
    assert masked[0] == f"see {copied}" and masked[9] == "mine [SECRET] here" and len(masked) == 7


def plain_fingerprint(text: str) -> int:
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_anchors_miss_no_close_pair(spark):
    base = [xxhash.xxh64_intdigest(str(i), 1) for i in range(40)]
    values = {v ^ m for v in base for m in (0, 1, 1 << 63, (1 << 31) | 1, (1 << 5) | (1 << 40), 7)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    got = {tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert fingerprint("", 3) == 0
