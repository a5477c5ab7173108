"""Packing tokenized documents into full sequences by best fit, with certified lower bounds."""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import batches_of, column_values, written
from ledgerlens.llm.pieces import SPLIT_PATTERN, PieceValues

SEPARATOR = struct.pack("<I", 0)
#: Pieces that are packed together at first.
GROUP_PIECES = 50_000
#: How often groups that miss their bound exchange documents; groups double each time.
EXCHANGES = 3


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves, the others for the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


@lru_cache(maxsize=2)
def piece_ids(vocabulary: str) -> PieceValues:
    """Little-endian 32-bit ids of text pieces, by the content of a tokenizer's JSON file.

    Ids of such a vocabulary are merge ranks, so the rank encoder gives the same ids as the
    tokenizer file. Special tokens in a text are ordinary text.
    """
    described = json.loads(vocabulary)
    special = {token["id"] for token in described.get("added_tokens", [])}
    letters = byte_letters()
    ranks = {
        bytes(map(letters.__getitem__, token)): rank
        for token, rank in described["model"]["vocab"].items()
        if rank not in special
    }
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = encoding.encode_ordinary
    return PieceValues(lambda pieces: (struct.pack(f"<{len(ids := encode(piece))}I", *ids) for piece in pieces))


def cut_documents(
    docs: DataFrame, vocabulary_path: str, length: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The token pieces of every whole text: (id, piece, start, length, ids_crc32).

    A document ends with id 0. A longer one than ``length`` is cut into full pieces, of which
    the first may be shorter. Null counts as the empty text, whose only id is the 0.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    kinds = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        values = piece_ids(vocabulary)
        for batch in source:
            texts = values.of(column_values(batch, "text"))
            for doc, found in zip(column_values(batch, "id"), texts, strict=True):
                found.append(SEPARATOR)
                ids = b"".join(found)
                total = len(ids) // 4
                pieces = -(-total // length)
                start, end = 0, total - (pieces - 1) * length
                for piece in range(pieces):
                    yield doc, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])
                    start, end = end, end + length

    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return read.mapInArrow(
        lambda source: batches_of(rows(source), pa.schema(kinds)),
        "id long, piece int, start long, length long, ids_crc32 long",
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs, by dual feasible functions.

    For each limit up to half the capacity, lengths above capacity - limit count as full
    sequences and lengths below the limit as nothing; such weights never sum to more than
    the capacity in one sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total = np.append(np.cumsum(counts * sizes), 0)
    number = np.cumsum(counts)
    limits = np.arange(capacity // 2 + 1)
    middle = total[capacity - limits] - np.where(limits > 0, total[limits - 1], 0)
    large = number[capacity] - number[capacity - limits]
    return int(np.max(-(-(middle + large * capacity) // capacity)))


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and offset of each length; ``lengths`` come in descending order.

    Every length goes to the fullest sequence that still has room for it. ``rooms`` has a
    bit for each amount of room that some sequence has left.
    """
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = sequences = 0
    chosen, offsets = [], []
    for length in lengths:
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, sequences
            sequences += 1
        chosen.append(sequence)
        offsets.append(capacity - room)
        open_with[room - length].append(sequence)
        rooms |= 1 << (room - length)
    return chosen, offsets


def _packed(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    group = group.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True])
    chosen, offsets = best_fit(group["length"].tolist(), capacity)
    gap = max(chosen) + 1 - lower_bound(group["length"].to_numpy(), capacity)
    return group.assign(sequence=chosen, offset=offsets, gap=gap)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack ``pieces`` (id, piece, length, ids_crc32, ...) into sequences of at most ``capacity``.

    Returns the columns of ``cut_documents`` with ``sequence_id`` and ``offset``; sequences have
    no gaps. Groups of about ``GROUP_PIECES`` pieces are packed by best fit in descending
    order, and a lower bound certifies each group's number of sequences. Groups that miss
    their bound exchange their documents in groups of twice the size and run again, at most
    ``EXCHANGES`` times. An empty table gives an empty result.
    """
    columns = ["id", "piece", "start", "length", "ids_crc32"]
    pieces = written(pieces.select(columns), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = (
        "id long, piece int, start long, length long, ids_crc32 long, part int, sequence long, offset long, gap long"
    )
    done = None
    for turn in range(EXCHANGES + 1):
        part = F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(groups)).cast("int")
        packed = pieces.withColumn("part", part).groupBy("part").applyInPandas(partial(_packed, capacity=capacity), schema)
        packed = written(packed, "packed").withColumn(
            "sequence_id", F.lit(turn << 56) + F.col("part").cast("long") * F.lit(1 << 28) + F.col("sequence")
        )
        missed = packed.where("gap > 0").agg(F.count_distinct("part")).first()[0]
        last = turn == EXCHANGES or missed == 0 or groups == 1
        kept = packed if last else packed.where("gap = 0")
        kept = kept.select(*columns, "sequence_id", "offset")
        done = kept if done is None else done.union(kept)
        if last:
            return done
        pieces, groups = packed.where("gap > 0").select(columns), -(-missed // 2)
