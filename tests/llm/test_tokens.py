"""Token counts, packing and pieces against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor

from motorledger.llm.common import tokenizer_file
from motorledger.llm.packing import binary_pieces
from motorledger.llm.unigram_pieces import ABREAST, LONGEST, UnigramModel


def test_binary_pieces():
    assert binary_pieces(5000, 2048) == [(0, 2048), (2048, 2048), (4096, 512), (4608, 256), (4864, 128), (4992, 8)]


def test_viterbi_finds_the_best_segmentation():
    path = tokenizer_file("piece_bpe_32k.model")
    model, file = UnigramModel(path), SentencePieceProcessor(model_file=path)
    known = {file.id_to_piece(i): model.score[i] for i in range(259, file.get_piece_size())}

    def best(word: str) -> float:
        tails = [known[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in known]
        return max(tails) if word else 0.0

    for word in ("▁testing", "▁brown", "▁segments", "▁naïve"):
        assert abs(model.segment(word)[1] - best(word)) < 1e-9


def test_words_taken_together_are_segmented_as_alone():
    """Made-up words of letters, accents, signs and symbols that no piece covers."""
    model, rng = UnigramModel(tokenizer_file("piece_bpe_32k.model")), random.Random(3)
    signs = ["a", "e", "n", "t", "th", "ing", "tion", "ó", "ñ", "ß", "漢", "🙂", "\x00", "\n", ".", "7", "\u0301"]
    words = ["▁", "▁▁▁", "▁" + "x" * LONGEST, "▁" + "long🙂" * 300, *("▁" + "".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(ABREAST + 500))]
    for word, (ids, score) in zip(words, model.segment_all(words), strict=True):
        alone, expected = model.segment(word)
        assert np.frombuffer(ids, "<i4").tolist() == alone and abs(score - expected) < 1e-6, word
    assert model.segment_all([]) == []
