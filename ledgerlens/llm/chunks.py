"""Document fingerprints from content-defined chunks, whose overlap measures containment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import batches_of, column_values

#: Bytes of a chunk: at least, aimed at, at most.
SMALLEST, NORMAL, LARGEST = 16, 48, 192
#: A boundary has this many zero bits in its hash before the normal size, and after it.
STRICT, EASY = np.uint32(0b1111111 << 25), np.uint32(0b11111 << 27)
#: A random 32-bit value for each byte; zero for the byte 0.
GEAR = np.append(np.uint32(0), np.random.default_rng(7).integers(1, 2**32, 255, dtype=np.uint32))


def boundaries(text: bytes) -> list[int]:
    """The ends of a text's chunks.

    The gear hash of a place is the sum of its last 32 bytes' values, each shifted once for
    every byte since; doubling the window five times gives it for all places. As a boundary
    hangs on those bytes alone, an insertion moves the chunks after it but does not change
    them. Fewer places qualify before the normal size than after it, which narrows the
    spread of sizes.
    """
    if len(text) <= SMALLEST:
        return [len(text)] if text else []
    rolling = GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    places = np.flatnonzero((rolling & EASY) == 0)
    strict = ((rolling[places] & STRICT) == 0).tolist()
    ends, start = [], 0
    for place, rare in zip((places + 1).tolist(), strict, strict=True):
        while place - start > LARGEST:
            start += LARGEST
            ends.append(start)
        size = place - start
        if size >= NORMAL or (rare and size >= SMALLEST):
            ends.append(place)
            start = place
    while len(text) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    if start < len(text):
        ends.append(len(text))
    return ends


def chunk_lengths(text: bytes) -> dict[int, int]:
    """The digest and length of each different chunk of a text."""
    start, found = 0, {}
    for end in boundaries(text):
        found[xxhash.xxh32_intdigest(text[start:end])] = end - start
        start = end
    return found


def written_fingerprint(chunks: dict[int, int]) -> str:
    """The chunk set as text: eight hex digits of digest and two of length for each, in order."""
    return "".join([f"{digest:08x}{chunks[digest]:02x}" for digest in sorted(chunks)])


def likeness(one: dict[int, int], other: dict[int, int]) -> float:
    """Share of the chunks' length that both sets have, of all that either has; 1 for two empty sets."""
    shared = sum([one[digest] for digest in one.keys() & other.keys()])
    total = sum(one.values()) + sum(other.values()) - shared
    return shared / total if total else 1.0


def containment(part: dict[int, int], whole: dict[int, int]) -> float:
    """Share of the chunks' length of ``part`` that ``whole`` has too; 1 for an empty part."""
    total = sum(part.values())
    return sum([part[digest] for digest in part.keys() & whole.keys()]) / total if total else 1.0


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One (id, fingerprint) row per row of ``docs``. Null counts as the empty text, which has no chunks."""
    schema = pa.schema([("id", pa.int64()), ("fingerprint", pa.string())])

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in source:
            for doc, text in zip(column_values(batch, "id"), column_values(batch, "text"), strict=True):
                yield doc, written_fingerprint(chunk_lengths(text or b""))

    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return read.mapInArrow(lambda source: batches_of(rows(source), schema), "id long, fingerprint string")


def compare_texts(
    rows: DataFrame,
    others: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Fingerprint each row's text and the texts beside it, and measure how alike they are.

    Returns ``id_column`` and the ``carried`` columns as they are, ``fingerprint``, and for each column
    named in ``others`` an ``<other>_fingerprint`` and an ``<other>_likeness`` (0 to 1). Null counts as
    the empty text.
    """
    kept = rows.select(id_column, *carried)
    prints = ["fingerprint", *[f"{x}_fingerprint" for x in others]]
    found = [f"`{x}` string" for x in prints] + [f"`{x}_likeness` double" for x in others]
    schema = ", ".join([*[f"`{name}` {kind}" for name, kind in kept.dtypes], *found])
    width = len(kept.columns)
    names = [*kept.columns, *prints, *[f"{x}_likeness" for x in others]]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_of = lru_cache(maxsize=8)(chunk_lengths)  # a neighbour's text often is the next row's own
        for batch in source:
            texts = [column.to_pylist() for column in batch.columns[width:]]
            prints: list[list[str]] = [[] for _ in texts]
            likely: list[list[float]] = [[] for _ in others]
            for row in zip(*texts, strict=True):
                own, *beside = [chunks_of(text or b"") for text in row]
                for column, chunks in zip(prints, (own, *beside), strict=True):
                    column.append(written_fingerprint(chunks))
                for column, chunks in zip(likely, beside, strict=True):
                    column.append(likeness(own, chunks))
            arrays = [pa.array(x, pa.string()) for x in prints] + [pa.array(x, pa.float64()) for x in likely]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *arrays], names=names)

    texts = [F.col(x).cast("binary").alias(f"text{i}") for i, x in enumerate((text_column, *others))]
    return rows.select(id_column, *carried, *texts).mapInArrow(batches, schema)
