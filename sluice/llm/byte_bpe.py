"""Byte-level BPE: texts to token ids and back, by a given rank file.

A text is cut into pieces by the tokenizer's split pattern inside the JVM. Tasks then look at each
batch's distinct pieces only: the ranked merges are folded over a piece's bytes once, and every
occurrence takes its ids from there. Both directions are map-only, so nothing is shuffled, and the
rank map, whose size is that of the vocabulary file, is the only thing shipped to tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank files; (?U) gives \s its Unicode meaning in Java.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_JAVA_PATTERN = "(?U)" + SPLIT_PATTERN

# Texts that a task holds as arrays at one time.
_TEXTS_AT_ONCE = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def default_rank_path() -> str:
    """The rank file inside the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Merges:
    """The ranked merges of a vocabulary, as sorted keys of token pairs and the token each makes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = self.width = max(ranks.values(), default=0) + 1
        made = {ranks[token[:i]] * self.width + ranks[token[i:]]: rank
                for token, rank in ranks.items() for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.array(sorted(made), np.int64)
        self.made = np.array([made[key] for key in self.keys.tolist()], np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or ``none``."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], self.none)


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[np.ndarray | list[int]]:
    """Ids of each piece: always its pair of lowest rank is merged, the leftmost of equal ones.

    All short pieces are merged side by side, one merge of each per step; long ones one by one.
    """
    found: list = [None] * len(pieces)
    by_width: dict[int, list[int]] = {8: [], 16: [], 32: []}
    for i, piece in enumerate(pieces):
        whole = merges.ranks.get(piece)
        if whole is not None:
            found[i] = [whole]
        elif len(piece) > 32:
            found[i] = _merge_long_piece(piece, merges.ranks)
        else:
            by_width[8 if len(piece) <= 8 else 16 if len(piece) <= 16 else 32].append(i)
    for width, which in by_width.items():
        if which:
            tokens = _merge_short_pieces([pieces[i] for i in which], width, merges)
            for i, row in zip(which, tokens):
                found[i] = row
    return found


def _merge_short_pieces(pieces: list[bytes], width: int, merges: Merges) -> list[np.ndarray]:
    n, last = len(pieces), width + 1
    size = np.fromiter(map(len, pieces), np.int64, n)
    content = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
    place = np.arange(width + 2)
    # A row for each piece. token: at the first byte of each part; -1 inside parts and past the end.
    token = np.full((n, width + 2), -1, np.int32)
    token[:, :width] = np.where(place[:width] < size[:, None],
                                merges.of_byte[content].reshape(n, width), -1)
    # The next and the previous part's first byte; the column ``last`` stands for none.
    after = np.tile(np.minimum(place + 1, last), (n, 1))
    before = np.tile(np.where(place > 0, place - 1, last), (n, 1))
    pair = np.full((n, width + 2), merges.none, np.int32)
    row, at = np.nonzero(place[:width] < size[:, None] - 1)
    pair[row, at] = merges.rank(token[row, at], token[row, at + 1])
    row = np.arange(n)
    while True:
        at = pair[row].argmin(axis=1)
        best = pair[row, at]
        going = best < merges.none
        row, at, best = row[going], at[going], best[going]
        if not len(row):
            break
        gone = after[row, at]
        following, leading = after[row, gone], before[row, at]
        token[row, at], token[row, gone] = best, -1
        pair[row, gone] = merges.none
        after[row, at], before[row, following] = following, at
        right, left = token[row, following], token[row, leading]
        pair[row, at] = np.where(right >= 0, merges.rank(best, right), merges.none)
        pair[row, leading] = np.where(left >= 0, merges.rank(left, best), merges.none)
    parts = token >= 0
    return np.split(token[parts], np.cumsum(parts.sum(axis=1))[:-1])


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """One piece in n log n steps: part i spans from i to ends[i], neighbours are linked."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = [(rank, i, i + 2) for i in range(n - 1)
               if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        # Stale when part i is gone (end 0), or the pair that starts there has changed since.
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, 0
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(waiting, (rank, i, ends[end]))
        if i and (rank := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(waiting, (rank, before[i], end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return ids


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(start, _TEXTS_AT_ONCE)


def _with_last(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column],
                                      names=[*batch.schema.names[:-1], name])


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``docs`` with the text column replaced by ``ids``, the array of its token ids.

    Whole texts are encoded without special tokens. NULL and empty texts give an empty array. Other
    columns pass through unchanged, repeated rows included; a column that already has the name
    ``ids`` is replaced.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(rank_path)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pieces = batch.column(batch.num_columns - 1)
            coded = pieces.flatten().dictionary_encode()
            of_piece = merge_pieces(coded.dictionary.cast(pa.binary()).to_pylist(), merges.value)
            length = np.fromiter(map(len, of_piece), np.int64, len(of_piece))
            every = np.concatenate([np.zeros(0, np.int32), *of_piece]).astype(np.int32)
            piece_at = coded.indices.to_numpy()
            counts = length[piece_at]
            ends = np.concatenate(([0], np.cumsum(counts)))
            # Position of each output id inside ``every``: its piece's start plus its own offset.
            start = (np.cumsum(length) - length)[piece_at]
            where = np.repeat(start - ends[:-1], counts)
            where += np.arange(len(where))
            column = pa.ListArray.from_arrays(
                pa.array(ends[_list_offsets(pieces)], pa.int32()), pa.array(every[where]))
            yield _with_last(batch, column, ids)

    others = [c for c in docs.columns if c not in (text, ids)]
    pieces = F.regexp_extract_all(F.coalesce(docs[text], F.lit("")), F.lit(_JAVA_PATTERN), F.lit(0))
    rows = docs.select(*(docs[c] for c in others), pieces.alias(ids))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema)


def decode_ids(coded: DataFrame, rank_path: str, ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """``coded`` with the id column replaced by ``decoded``, the concatenated bytes of its tokens.

    NULL and empty arrays give empty bytes. An id outside the vocabulary fails the job.
    """
    ranks = read_ranks(rank_path)
    by_rank: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_rank[rank] = token
    tokens = coded.sparkSession.sparkContext.broadcast(by_rank)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens.value, pa.binary())
        for batch in _slices(batches):
            lists = batch.column(batch.num_columns - 1)
            pieces = vocabulary.take(lists.flatten())
            if pieces.null_count:
                raise ValueError("token ids outside the vocabulary")
            _, offsets, content = pieces.buffers()
            ends = np.frombuffer(offsets, np.int32, len(pieces) + 1) if len(pieces) else np.zeros(1, np.int32)
            bounds = pa.py_buffer(np.ascontiguousarray(ends[_list_offsets(lists)]))
            column = pa.Array.from_buffers(pa.binary(), len(lists), [None, bounds, content or pa.py_buffer(b"")])
            yield _with_last(batch, column, decoded)

    others = [c for c in coded.columns if c not in (ids, decoded)]
    rows = coded.select(*(coded[c] for c in others),
                        F.coalesce(coded[ids], F.array().cast("array<int>")).alias(decoded))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(decoded, T.BinaryType())])
    return rows.mapInArrow(decode, schema)
