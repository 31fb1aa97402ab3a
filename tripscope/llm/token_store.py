"""Token ids of whole documents in seekable, checksummed binary files.

A store is a folder of token files and a ``manifest`` table. A token file holds
the documents of one range of ids in ascending order, each as a Zstandard frame
of its own: its token ids as little-endian unsigned 32-bit integers. One more
frame holds the document ids (an Arrow stream), and a trailing skippable frame
holds the seek table of the public Zstandard seekable format: per frame its
compressed size, its size, and a checksum. Any Zstandard tool can unpack the
file, and a reader that wants a few documents unpacks only their frames.

Only files that the manifest lists count. A task that fails or runs twice leaves
at most an unlisted file behind, so lost executors never harm a store.

Defined results: a null text counts as empty and holds the end token alone; null
document ids come first; repeated rows are stored as often as they occur; other
columns are ignored; an empty table gives an empty store.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm.batches import slices
from tripscope.llm.bpe import byte_letters
from tripscope.sources.tables import read_table
from tripscope.workspace import run_dir

VOCABULARY = "word_bpe_49k.json"
END_TOKEN = 1
WORD_END = "</w>"

# Constants of the Zstandard seekable format: skippable frame, footer, and the flag for checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


class WordBpe(dict):
    """Token ids, packed as little-endian unsigned 32-bit integers, of texts under a word-level BPE file.

    White space only separates words here, so a text's tokens are those of its
    words, and the dictionary remembers the words met so far. New words of Latin
    letters are merged together in one call; punctuation behind such a word is a
    token sequence of its own; all other words go through the
    tokenizers library as they are.
    """

    MOST_WORDS = 200_000
    _beyond_latin = re.compile("[^ -~¡-ɏ]")
    _separators = re.compile(r"[\x1c-\x1f]")

    def __init__(self, content: bytes):
        super().__init__()
        self._library = Tokenizer.from_str(content.decode())
        spec = json.loads(content)
        letters = byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        # A word's end is written as a space, which no word contains.
        ranks = {
            bytes(letters[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        self._merges = tiktoken.Encoding("word-bpe", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._ends_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(b" ")]] = True

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if stem != word and stem.isalpha() and not self._beyond_latin.search(stem.lower()):
            packed = self[stem] + self[word[len(stem) :]]
        else:
            packed = _pack(self._library.encode(word, add_special_tokens=False).ids)
        self[word] = packed
        return packed

    def _learn(self, words: set[str]) -> None:
        """Remember those of the words that are plain letters."""
        new = [w for w in words if w.isalpha()]
        lower = " ".join(new).lower()
        if self._beyond_latin.search(lower):
            new = [w for w in new if not self._beyond_latin.search(w.lower())]
            lower = " ".join(new).lower()
        if new:
            ids = np.array(self._merges.encode_ordinary(f"{lower} "), dtype="<u4")
            ends = np.flatnonzero(self._ends_word[ids]) * 4 + 4
            packed = ids.tobytes()
            self.update(zip(new, (packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > self.MOST_WORDS:
            self.clear()
        split = [t.split() for t in texts]
        new = set().union(*split).difference(self)
        self._learn({w.rstrip(punctuation) for w in new}.difference(self))
        return [
            _pack(self._library.encode(t, add_special_tokens=False).ids) if self._separators.search(t) else b"".join(map(self.__getitem__, words))
            for t, words in zip(texts, split)
        ]


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _coder(content: bytes) -> WordBpe:
    return WordBpe(content)


class _FrameWriter:
    """Writes independent frames and, at the end, their seek table."""

    def __init__(self, out):
        self._out, self._entries = out, []
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> None:
        frame = self._compressor.compress(data)
        self._out.write(frame)
        self._entries.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = b"".join(self._entries) + FOOTER.pack(len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Reader of one token file: its document ids, and the tokens of any of its documents."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        size = file.size()
        frames, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        table = file.read_at(frames * ENTRY.size, size - FOOTER.size - frames * ENTRY.size)
        self._entries, at = [], 0
        for packed, length, check in ENTRY.iter_unpack(table):
            self._entries.append((at, packed, length, check))
            at += packed
        self._unpack = zstandard.ZstdDecompressor()
        self.doc_ids: pa.ChunkedArray = pa.ipc.open_stream(self._frame(frames - 1)).read_all().column(0)

    def _frame(self, i: int) -> bytes:
        at, packed, length, check = self._entries[i]
        data = self._unpack.decompress(self._file.read_at(packed, at), max_output_size=length) if length else b""
        if len(data) != length or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {i} is damaged")
        return data

    def tokens(self, i: int) -> bytes:
        """Packed token ids of the file's document number ``i``."""
        return self._frame(i)


def write_store(docs: DataFrame, folder: str, vocabulary_file: str, end_token: int = END_TOKEN, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every text and write a store at ``folder``, which must be new; returns ``folder``.

    ``id_col`` holds integers. ``folder`` is a path or URI that every executor can write to.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_token)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, writer, ids, n_ids = _coder(content.value), None, [], 0
        fs, root = pafs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        for b in slices(batches):
            if writer is None:
                fs.create_dir(root, recursive=True)
                out = fs.open_output_stream(f"{root}/{name}", compression=None)
                writer = _FrameWriter(out)
            ids.append(b.column(0))
            for data in coder.encode(b.column(1).to_pylist()):
                data += end
                n_ids += len(data) // 4
                writer.add(data)
        if writer is not None:
            table = pa.table({"doc_id": pa.chunked_array(ids)})
            index = io.BytesIO()
            with pa.ipc.new_stream(index, table.schema) as stream:
                stream.write_table(table)
            writer.add(index.getvalue())
            writer.finish()
            out.close()
            known = table.column(0).drop_null().to_pylist()
            row = {"file": name, "n_docs": table.num_rows, "n_ids": n_ids, "n_null": table.num_rows - len(known), "first_id": min(known, default=None), "last_id": max(known, default=None)}
            yield pa.RecordBatch.from_pylist([row], schema=manifest_arrow)

    manifest_arrow = pa.schema([("file", pa.string())] + [(c, pa.int64()) for c in ("n_docs", "n_ids", "n_null", "first_id", "last_id")])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    manifest = ordered.mapInArrow(write, "file string, n_docs long, n_ids long, n_null long, first_id long, last_id long")
    manifest.write.parquet(f"{folder}/manifest")
    return folder


def _files(spark: SparkSession, folder: str) -> list[tuple[str, int, int | None, int | None]]:
    """Per token file in order: name, token ids before it, first and last document id. One row per file, as in a listing."""
    rows = spark.read.parquet(f"{folder}/manifest").orderBy(F.col("n_null").desc(), "first_id").collect()
    found, before = [], 0
    for r in rows:
        found.append((r.file, before, r.first_id, r.last_id))
        before += r.n_ids
    return found


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (token ids stored before it) and ``tokens`` (packed ids)."""
    files = _files(spark, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(folder)
        for number in (n for b in batches for n in b.column(0).to_pylist()):
            name, start = files[number][:2]
            with fs.open_input_file(f"{root}/{name}") as f:
                stored = TokenFile(f)
                ids = stored.doc_ids.to_pylist()
                for at in range(0, len(ids), 256):
                    tokens, starts = [stored.tokens(i) for i in range(at, min(at + 256, len(ids)))], []
                    for t in tokens:
                        starts.append(start)
                        start += len(t) // 4
                    yield pa.record_batch({"doc_id": pa.array(ids[at : at + 256], pa.int64()), "start": pa.array(starts, pa.int64()), "tokens": pa.array(tokens, pa.binary())})

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, "doc_id long, start long, tokens binary")


def read_documents(spark: SparkSession, folder: str, doc_ids: Iterable[int]) -> dict[int, list[int]]:
    """Token ids of the named documents, unpacking only their frames."""
    wanted, found = set(doc_ids), {}
    fs, root = pafs.FileSystem.from_uri(folder)
    for name, _, first, last in _files(spark, folder):
        here = {i for i in wanted if first is not None and first <= i <= last}
        if here:
            with fs.open_input_file(f"{root}/{name}") as f:
                stored = TokenFile(f)
                for at, i in enumerate(stored.doc_ids.to_pylist()):
                    if i in here:
                        data = stored.tokens(at)
                        found[i] = list(struct.unpack(f"<{len(data) // 4}I", data))
    return found


def stored_token_checks(docs: DataFrame, folder: str, vocabulary_file: str) -> DataFrame:
    """Write a store, read it back, and give each document's place, length and checksum in it."""
    stored = read_store(docs.sparkSession, write_store(docs, folder, vocabulary_file))
    return stored.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def stored_token_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tokens of every document under the vocabulary in ``TOKENIZER_DIR`` and read them back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return stored_token_checks(read_table(spark, data_dir, "documents"), run_dir(spark, "token_store"), vocabulary)
