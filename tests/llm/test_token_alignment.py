"""Alignment of two vocabularies against the libraries run on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from motorledger.llm.common import tokenizer_file
from motorledger.llm.token_alignment import PerfectHash
from motorledger.llm.token_counts import byte_letters

#: Made-up texts where spaces, other white space and letters meet in unusual ways.
SPACED = [" a", "a ", "a  b", "a\n b", "a\n  b \n", "  x 　 y", "x▁y z", "a;\r b\r\n c", "  ", " ", "\n", "don't  'tis 12 34", "a\x1c b\x00 c", "é́ ﬁ", "<s> </s> <0x41> A", "\t\t x"]


def ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def plain_alignments(texts):
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte_of, found = {c: x for x, c in byte_letters().items()}, []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            m, n = ends_a.index(cut) + 1, ends_b.index(cut) + 1
            groups.append(",".join(map(str, ids_a[i:m])) + "|" + ",".join(map(str, ids_b[j:n])))
            links.append((ids_a[m - 1], ids_b[n - 1]))
            i, j = m, n
        found.append((ids_a, ids_b, groups, links))
    return found


def test_hash_is_minimal_and_checked():
    keys = np.random.default_rng(1).choice(10**9, 50_000, replace=False)
    numbered = PerfectHash.of(keys)
    assert sorted(numbered(keys)) == list(range(50_000))
    with pytest.raises(KeyError):
        numbered(np.array([10**9 + 7]))
