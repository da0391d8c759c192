"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut by the tokenizer's split pattern. Each distinct piece is
then merged once: a segment tree over its bytes holds the rank of the pair
that starts at each live position, and its root names the leftmost pair of
lowest rank. A merge changes three leaves at most (the removed position, the
merged one and its left neighbour), so it costs a logarithmic number of node
updates. Pieces of similar length share one array of trees and merge in step.

Encoded pieces are remembered per Python worker, up to `REMEMBERED_BYTES`.
The rank file is read on the driver and broadcast; its size is fixed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tickstats.llm.word_hashes import text_slices
from tickstats.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_BYTES, ENTRY_BYTES = 24 << 20, 160  # an entry's strings, and what Python adds to them
MERGED_AT_ONCE = 1 << 17
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCoder:
    """Encodes texts to token ids and decodes ids to bytes, for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern)
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or NONE; a right token of -1 is the end of the piece."""
        pair = (left << 32) | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids (as 32-bit integers in bytes) of pieces of at most `width` bytes, a power of two."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        live = place < lengths[:, None]
        token = np.where(live, self.bytes[raw], -1)
        after = np.where(place + 1 < lengths[:, None], place + 1, width)  # width stands for no neighbour
        before = np.broadcast_to(place - 1, (n, width)).copy()
        token = np.concatenate([token, np.full((n, 1), -1)], 1)
        tree = np.full((n, 2 * width), NONE, np.int64)
        ranks = self._pair_ranks(token[:, :-1], token[:, 1:])
        tree[:, width:] = np.where(ranks < NONE, ranks * width + place, NONE)
        for k in range(width.bit_length() - 2, -1, -1):
            level = tree[:, 2 << k:4 << k]
            tree[:, 1 << k:2 << k] = np.minimum(level[:, ::2], level[:, 1::2])
        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, left = np.divmod(tree[row, 1], width)
            right = after[row, left]
            following = after[row, right]
            token[row, left] = rank
            token[row, right] = -1
            after[row, left] = following
            inside = following < width
            before[row[inside], following[inside]] = left[inside]
            self._put(tree, row, right, np.full(len(row), NONE), width)
            self._put(tree, row, left, self._pair_ranks(rank, token[row, following]), width)
            first = before[row, left]
            inside = first >= 0
            own, first = row[inside], first[inside]
            self._put(tree, own, first, self._pair_ranks(token[own, first], rank[inside]), width)
            row = row[tree[row, 1] < NONE]
        kept = token[:, :width] >= 0
        ids, ends = token[:, :width][kept].astype(np.int32).tobytes(), np.cumsum(kept.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _put(tree: np.ndarray, row: np.ndarray, place: np.ndarray, ranks: np.ndarray, width: int) -> None:
        """Sets one leaf a row and repairs the path above it."""
        node = place + width
        tree[row, node] = np.where(ranks < NONE, ranks * width + place, NONE) if len(ranks) else ranks
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def learn(self, pieces: Iterable[str]) -> None:
        """Encodes pieces that are not yet known."""
        widths: dict[int, list[str]] = {}
        for piece in pieces:
            whole = self.ranks.get(raw := piece.encode())
            if whole is not None:
                self.known[piece] = np.int32(whole).tobytes()
            else:
                widths.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, own in widths.items():
            step = max(1, MERGED_AT_ONCE // width)
            for k in range(0, len(own), step):
                part = own[k:k + step]
                self.known.update(zip(part, self._merge([p.encode() for p in part], width)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split.findall(text) for text in texts]
        new = set().union(*split)
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        new.difference_update(self.known)
        self.learn(new)
        self.held += sum(map(len, new)) * 2 + len(new) * ENTRY_BYTES
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_CODERS: dict[tuple, BytePairCoder] = {}


def _coder(ranks) -> BytePairCoder:
    """One coder a Python worker and rank table; workers outlive tasks, and with them what the coder remembers."""
    table = ranks.value
    key = (len(table), hash(frozenset(list(table.items())[:1000])))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = BytePairCoder(table)
    return _CODERS[key]


def _rank_broadcast(spark: SparkSession, rank_path: str | None):
    return spark.sparkContext.broadcast(read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_texts(docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids",
                 rank_path: str | None = None) -> DataFrame:
    """Replaces the text column by its token ids (array of int); other columns stay as they are.

    Special tokens are ordinary text. A null or empty text has no ids.
    `rank_path` names the rank file, by default the 50k one in TOKENIZER_DIR.
    """
    ranks = _rank_broadcast(docs.sparkSession, rank_path)
    rest = [c for c in docs.columns if c != text_column and c != ids_column]
    rows = docs.select(F.col(f"`{text_column}`").alias(ids_column), *(F.col(f"`{c}`") for c in rest))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(0)):
                raw = data.tobytes()
                ids = coder.encode([raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
                ends = np.cumsum([0, *map(len, ids)])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([column, *(c.slice(first, len(ids)) for c in batch.columns[1:])],
                                                 names=batch.schema.names)

    schema = StructType([StructField(ids_column, ArrayType(IntegerType())), *rows.schema.fields[1:]])
    return rows.mapInArrow(encode, schema).select(ids_column, *(f"`{c}`" for c in rest))


def decode_ids(encoded: DataFrame, ids_column: str = "token_ids", bytes_column: str = "decoded",
               rank_path: str | None = None) -> DataFrame:
    """Adds the bytes that the ids stand for; null ids give no bytes."""
    ranks = _rank_broadcast(encoded.sparkSession, rank_path)
    rows = encoded.select(F.col(f"`{ids_column}`"), *(F.col(f"`{c}`") for c in encoded.columns if c not in (ids_column, bytes_column)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            column = batch.column(0)
            ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            found = [coder.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             names=[*batch.schema.names, bytes_column])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(bytes_column, BinaryType())]))


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, a row for each document."""
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), rank_path=rank_path), rank_path=rank_path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, to compare tokenizer runs without storing the ids."""
    return token_digests(read_table(spark, data_dir, "documents"))
