"""Byte-level BPE encoding and decoding by replaying merges over all distinct words at once."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import column_values
from ledgerlens.llm.pieces import PieceValues, pre_tokens


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


class MergeTable:
    """A vocabulary of byte strings with ranks, ready to merge many words together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        merges = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = rank
        self._pairs = np.array(sorted(merges), np.int64)
        self._ranks = np.array([merges[pair] for pair in self._pairs.tolist()], np.int64)
        left, right = np.divmod(self._pairs, self.size)
        # Tokens that can take part in a merge which comes before the one that made them.
        newest = np.maximum(left, right)
        self.steps_back = set(newest[self._ranks < newest].tolist())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens side by side, or -1."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, as greedy lowest-rank-first merging gives them.

        All words lie in one array. An inverted index leads from each rank to the places
        where its pair stands; ranks are taken in order, every place is merged at once, and
        only the pairs on both sides of a merge are looked up again.
        """
        if not words:
            return []
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        token = self.byte_ids[text]
        token[ends] = -1
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token) - 1)
        pair = np.full(len(token), -1)
        pair[:-1] = self.ranks(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(places: np.ndarray, ranks: np.ndarray) -> None:
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            bounds = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist(), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[a:b])

        add(np.arange(len(token)), pair)
        while queue:
            rank = heapq.heappop(queue)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[(pair[places] == rank) & np.append(places[1:] != places[:-1], True)]
            if not len(places):
                continue
            if len(places) > 1:
                touching = after[places[:-1]] == places[1:]
                if touching.any():  # as in "aaa": every second pair of such a run stays behind
                    start = np.flatnonzero(np.concatenate([[True], ~touching]))
                    turn = np.arange(len(places)) - np.repeat(start, np.diff([*start, len(places)]))
                    places = places[turn % 2 == 0]
                if rank in self.steps_back:  # its merge can open an earlier one: one for each word in a turn
                    first = np.unique(np.searchsorted(ends, places), return_index=True)[1]
                    rest = np.delete(places, first)
                    places = places[first]
                    add(rest, np.full(len(rest), rank))
            second = after[places]
            third = after[second]
            token[places], token[second] = rank, -2
            pair[second] = -1
            after[places] = third
            before[third] = places
            previous = before[places]
            pair[places] = self.ranks(token[places], token[third])
            inner = previous[previous >= 0]
            pair[inner] = self.ranks(token[inner], token[after[inner]])
            touched = np.concatenate([places, inner])
            add(touched, pair[touched])
        left = token != -2
        ids = token[left].tolist()
        stops = (np.cumsum(left)[ends] - 1).tolist()
        return [ids[a:b] for a, b in zip([0, *(x + 1 for x in stops)], stops, strict=False)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def merge_table(rank_file: bytes) -> MergeTable:
    """The merge table of a rank file's content, built once in each Python process."""
    lines = map(bytes.split, rank_file.splitlines())
    return MergeTable({base64.b64decode(line[0]): int(line[1]) for line in lines if line})


@lru_cache(maxsize=2)
def piece_ids(rank_file: bytes) -> PieceValues:
    """Pieces with their ids; tasks that follow each other in a Python process share it."""
    table = merge_table(rank_file)
    return PieceValues(lambda pieces: _encoded(table, pieces))


def _encoded(table: MergeTable, pieces: list[str]) -> Iterator[tuple[bytes, bytes]]:
    """The decimal ids, joined by commas, and the decoded bytes of each piece."""
    words: dict[str, int] = {}
    parts = [[words.setdefault(word, len(words)) for word in pre_tokens(piece)] for piece in pieces]
    values = [
        (",".join(map(str, ids)).encode(), table.decode(ids)) for ids in table.encode([word.encode() for word in words])
    ]
    for part in parts:
        if len(part) == 1:
            yield values[part[0]]
        else:
            yield b",".join([values[i][0] for i in part]), b"".join([values[i][1] for i in part])


def round_trip(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns (id, n_tokens, ids_sha256, decoded_sha256) per row: lower-case hex of the
    decimal ids joined by commas, and of the decoded bytes. Null counts as the empty text,
    which has no ids. Texts stay in their task; only distinct words are merged.
    """
    rank_file = read_ranks(rank_path)
    schema = pa.schema(
        [("id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = piece_ids(rank_file)
        for batch in source:
            counts, ids_digests, text_digests = [], [], []
            for found in values.of(column_values(batch, "text")):
                ids = b",".join([x[0] for x in found if x[0]])
                counts.append(ids.count(b",") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(b"".join([x[1] for x in found])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                schema=schema,
            )

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(batches, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
