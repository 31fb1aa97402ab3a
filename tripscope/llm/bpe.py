"""Byte-level BPE encoding and decoding of whole documents.

Ordinary texts are encoded in one go. A text longer than ``piece_chars`` is cut
into pieces that different tasks encode in parallel, and the encoded pieces are
joined pairwise as a tree: around each join a window of the text is encoded
again, and the window grows until its tokens agree with the left piece on one
side and with the right piece on the other. From there on both sides hold the
tokens that encoding the whole text gives, because a BPE token sequence is
right exactly if every pair of neighbours in it is.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library; the ids
are those its ``encode(text, add_special_tokens=False)`` gives.

Defined results: a null text counts as empty and has no tokens; repeated rows
give repeated results; other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.llm.batches import record_batch, slices
from tripscope.sources.tables import read_table

PIECE_CHARS = 1 << 16
VOCABULARY = "byte_bpe_50k.json"

# Neighbouring tokens that a window must share with each side of a join.
AGREEING_TOKENS = 8

# Word boundaries of the byte-level BPE family this vocabulary belongs to.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._length = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._length[i] = len(token)

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode_bytes(ids).decode("utf-8", errors="replace")

    def encode_pieces(self, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Tokens of the concatenated texts, from each piece's text and its own tokens."""
        parts = [(text.encode(), np.asarray(ids, dtype=np.int64)) for text, ids in pieces]
        while len(parts) > 1:
            joined = [self._join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0][1] if parts else np.zeros(0, dtype=np.int64)

    def _join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray]:
        (left_text, a), (right_text, b) = left, right
        text, cut = left_text + right_text, len(left_text)
        a_start = np.concatenate([[0], np.cumsum(self._length[a])])
        b_start = np.concatenate([[0], np.cumsum(self._length[b])]) + cut
        reach = 4 * AGREEING_TOKENS
        while True:
            i, j = max(0, len(a) - reach), min(len(b), reach)
            while i > 0 and text[a_start[i]] & 0xC0 == 0x80:
                i -= 1
            while j < len(b) and text[b_start[j]] & 0xC0 == 0x80:
                j += 1
            window = np.asarray(self.encode(text[a_start[i] : b_start[j]].decode()), dtype=np.int64)
            w_start = np.concatenate([[0], np.cumsum(self._length[window])]) + a_start[i]
            keep_a, from_w = (0, 0) if i == 0 else _agreement(a, a_start, window, w_start, first=True)
            keep_b, to_w = (len(b), len(window)) if j == len(b) else _agreement(b, b_start, window, w_start, first=False)
            if keep_a is not None and keep_b is not None and from_w <= to_w:
                return text, np.concatenate([a[:keep_a], window[from_w:to_w], b[keep_b:]])
            reach *= 2


def _agreement(side, side_start, window, window_start, first: bool) -> tuple[int, int] | tuple[None, None]:
    """Where a side and the window share ``AGREEING_TOKENS`` neighbours at the same places.

    Gives the position after the first shared run, or before the last one, in both sequences.
    """
    _, s, w = np.intersect1d(side_start[:-1], window_start[:-1], return_indices=True)
    same = side[s] == window[w]
    s, w = s[same], w[same]
    n = AGREEING_TOKENS
    if len(s) < n:
        return None, None
    runs = np.flatnonzero((s[n - 1 :] - s[: len(s) - n + 1] == n - 1) & (w[n - 1 :] - w[: len(w) - n + 1] == n - 1))
    if len(runs) == 0:
        return None, None
    return (int(s[runs[0] + n - 1]) + 1, int(w[runs[0] + n - 1]) + 1) if first else (int(s[runs[-1]]), int(w[runs[-1]]))


@lru_cache(maxsize=2)
def _coder(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every text and the text that they decode to: ``id_col``, ``ids``, ``decoded``."""
    with open(vocabulary_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > piece_chars
    out = T.StructType([texts.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    arrow = pa.schema([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def results(coder: ByteBpe, ids: pa.Array, encoded: list) -> pa.RecordBatch:
        made = record_batch(arrow, encoded, [coder.decode(e) for e in encoded])
        return pa.RecordBatch.from_arrays([ids, *made.columns], names=["id", "ids", "decoded"])

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(content.value)
        for b in slices(batches):
            yield results(coder, b.column(0), [coder.encode(t) for t in b.column(1).to_pylist()])

    def piecewise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(content.value)
        for b in slices(batches):
            ids = pa.array([coder.encode(t) for t in b.column("piece").to_pylist()], type=pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*b.columns, ids], names=[*b.schema.names, "piece_ids"])

    def join_pieces(table: pa.Table) -> pa.Table:
        coder = _coder(content.value)
        pieces: dict[int, tuple[str, np.ndarray]] = {}
        copies = 0
        for b in table.to_batches():
            for i, n in enumerate(b.column("n").to_pylist()):
                copies += n == 0
                if n not in pieces:
                    pieces[n] = (b.column("piece")[i].as_py(), b.column("piece_ids")[i].values.to_numpy())
        ids = coder.encode_pieces([pieces[n] for n in sorted(pieces)]).tolist()
        return pa.Table.from_batches([results(coder, table.column("id").slice(0, 1).combine_chunks(), [ids])] * copies)

    short = texts.where(~is_long).mapInArrow(whole, out)
    pieces = (
        texts.where(is_long)
        .select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.posexplode(_cut("text", piece_chars)).alias("n", "piece"))
        .repartition("id", "h1", "n")
    )
    piece_schema = T.StructType([*pieces.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])
    joined = pieces.mapInArrow(piecewise, piece_schema).groupBy("id", "h1", "h2").applyInArrow(join_pieces, out)
    return short.unionByName(joined).withColumnRenamed("id", id_col)


def _cut(text: str, piece_chars: int) -> Column:
    """The text halved again and again until no piece is longer than ``piece_chars``."""
    halvings = F.ceil(F.log2(F.length(text) / F.lit(piece_chars)))
    size = F.ceil(F.length(text) / F.pow(F.lit(2.0), halvings)).cast("int")
    starts = F.sequence(F.lit(1), F.length(text), size)
    return F.transform(starts, lambda at: F.substring(F.col(text), at, size))


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of the decoded text."""
    coded = encode_and_decode(docs, vocabulary_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every stored document with the vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
