"""Byte-level BPE: equal to the tokenizers library on whole texts, however they are cut."""

from __future__ import annotations

import hashlib
import os
import random

from tokenizers import Tokenizer

from tripscope.llm import bpe

# Made-up scraps that stress word boundaries, special tokens and multi-byte characters.
SCRAPS = ["a", "ab", "the", " ", "  ", "\n", "'", "'s", "'ll", "1", "é", "日本", "😀", "<|endoftext|>", "<|endo", "!", ".", "\t", "ing"]


def _made_up_text(rnd: random.Random, n: int) -> str:
    scraps = rnd.sample(SCRAPS, rnd.randint(1, 6))
    return "".join(rnd.choice(scraps) for _ in range(n))


def test_pieces_join_to_the_tokens_of_the_whole_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, bpe.VOCABULARY)
    with open(path, "rb") as f:
        coder = bpe.ByteBpe(f.read())
    expected = Tokenizer.from_file(path)
    rnd = random.Random(7)
    for _ in range(800):
        text, size = _made_up_text(rnd, rnd.randint(0, 300)), rnd.choice([5, 17, 60])
        pieces = [text[i : i + size] for i in range(0, len(text), size)]
        got = coder.encode_pieces([(p, coder.encode(p)) for p in pieces]).tolist()
        assert got == expected.encode(text, add_special_tokens=False).ids, (text, size)


def test_documents_with_nulls_copies_and_long_texts(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, bpe.VOCABULARY)
    expected = Tokenizer.from_file(path)
    rnd = random.Random(3)
    rows = [(1, None), (2, ""), (3, "Some words, and 12 more."), (3, "Some words, and 12 more."), (None, "x y")]
    rows += [(10 + i, _made_up_text(rnd, 200)) for i in range(6)] + [(30, "ab" * 700), (30, "ab" * 700)]
    coded = bpe.encode_and_decode(documents(rows).withColumnRenamed("source", "ids"), path, piece_chars=64)
    got = sorted((str(r.doc_id), list(r.ids), r.decoded) for r in coded.collect())
    want = []
    for i, text in rows:
        ids = expected.encode(text or "", add_special_tokens=False).ids
        want.append((str(i), ids, expected.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


def test_digests(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, bpe.VOCABULARY)
    ids = Tokenizer.from_file(path).encode("Hello there", add_special_tokens=False).ids
    rows = {r.doc_id: r for r in bpe.token_digests(documents([(1, "Hello there"), (2, None)]), path).collect()}
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Hello there").hexdigest()
    assert rows[2].n_tokens == 0 and rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(documents, tokenizer_dir):
    assert bpe.token_digests(documents([]), os.path.join(tokenizer_dir, bpe.VOCABULARY)).count() == 0
