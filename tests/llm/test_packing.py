"""Packing against an exact round trip. All texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from snaprank.llm.packing import best_fit, encoding, fewest_sequences, packed_sequences, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_give_back_the_tokens_of_every_document(spark, documents):
    rng = random.Random(2)
    words = ["the", "Of", "été", "naïve", "x1", "12", "  ", "\n", "don't", "😀", "<|endoftext|>", "...", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 30, 90]))) for _ in range(200)]
    texts += [None, "", " " * 300, "a" * 5000, texts[0]]
    docs = documents(texts).selectExpr("*", "1 as piece", "2 as part")
    rows = packed_sequences(docs, RANKS, limit=64, partition_pieces=50, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row["length"] == len(row["ids"]) <= 64
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for p in parts for t in p["ids"]] == ids
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts)])[:-1].tolist()
        assert all(p["length"] == 64 for p in parts[1:])
        assert [p["piece"] for p in parts] == list(range(len(parts)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    least = fewest_sequences(np.array([r["length"] for r in rows]), 64)
    assert least <= len(sequences) <= 1.05 * least + 2
    assert packed_sequences(docs.limit(0), RANKS).count() == 0


def test_white_space_runs_of_any_length():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(RANKS, "rb") as file:
        ranks = encoding(file.read())
    spaces, mixed = " " * 2_000_000, "\n \t\u3000" * 4000
    for text in ("a" + spaces + "b", spaces, f"é {mixed}\n1", f"{mixed} ab{mixed}", f"x{mixed}\x1f", f"{mixed}<|endoftext|> {mixed}."):
        assert token_ids(ranks, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lengths = rng.integers(1, 33, rng.integers(1, 40))
        sequence, offset = best_fit(lengths, 32)
        filled = np.bincount(sequence, lengths)
        assert filled.max() <= 32 and (offset + lengths <= 32).all()
        assert -(-lengths.sum() // 32) <= fewest_sequences(lengths, 32) <= len(filled)
