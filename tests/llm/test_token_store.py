"""Token store: what is written reads back, in order, and equals the tokenizers library."""

from __future__ import annotations

import glob
import os
import random
import struct
import zlib

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tripscope.llm import token_store

# Made-up scraps that stress word ends, case, odd spaces and special tokens.
SCRAPS = ["The", "cat", "Über", "ß", "İx?", "Σ", "日本", "don't", "12a", "***", "end.", "\x1c", "\xa0", "<|endoftext|>", "'LL", "é", ",x"]


def _ids(packed: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_words_encode_like_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_store.VOCABULARY)
    with open(path, "rb") as f:
        coder = token_store.WordBpe(f.read())
    expected, rnd = Tokenizer.from_file(path), random.Random(5)
    texts = ["".join(rnd.choice(SCRAPS) + rnd.choice(["", " ", "\n"]) for _ in range(rnd.randint(0, 25))) for _ in range(800)]
    for text, packed in zip(texts, coder.encode(texts)):
        assert _ids(packed) == expected.encode(text, add_special_tokens=False).ids, text


@pytest.fixture(scope="module")
def stored(documents, tokenizer_dir, tmp_path_factory):
    rows = [(5, "five words are in here"), (1, None), (3, ""), (None, "no id"), (2, "The end."), (2, "The end."), (9, "long " * 5000)]
    folder = str(tmp_path_factory.mktemp("store") / "tokens")
    docs = documents(rows).withColumnRenamed("source", "tokens").repartition(4)
    return rows, token_store.write_store(docs, folder, os.path.join(tokenizer_dir, token_store.VOCABULARY))


def test_store_reads_back_in_order(spark, stored, tokenizer_dir):
    rows, folder = stored
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, token_store.VOCABULARY))
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_store.END_TOKEN]
        want.append((i, start, ids))
        start += len(ids)
    got = [(r.doc_id, r.start, _ids(r.tokens)) for r in token_store.read_store(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == want


def test_single_documents_and_damage(spark, stored):
    _, folder = stored
    found = token_store.read_documents(spark, folder, [2, 3, 77])
    assert set(found) == {2, 3} and found[3] == [token_store.END_TOKEN]
    for path in glob.glob(f"{folder}/*.tokens.zst"):
        with open(path, "rb") as f:
            data = f.read()
        assert len(zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()) > 0
        with pytest.raises((ValueError, zstandard.ZstdError)):
            broken = token_store.TokenFile(pa.BufferReader(data[:6] + bytes([data[6] ^ 255]) + data[7:]))
            broken.tokens(0)


def test_checks(documents, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, token_store.VOCABULARY)
    (row,) = token_store.stored_token_checks(documents([(4, None)]), str(tmp_path / "s"), path).collect()
    assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (4, 0, 1, zlib.crc32(struct.pack("<I", 1)))
    assert token_store.stored_token_checks(documents([]), str(tmp_path / "empty"), path).count() == 0
