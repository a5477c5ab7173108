"""Near-duplicate documents by SimHash fingerprints, compared over pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import column_values, link_components, spanning_roots, written

SEED = 42
BITS = 64
#: Reference fingerprints whose distances are compared before a pair is.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of ``shingle`` lower-cased words.

    Repeated shingles count each time. A shorter text is one shingle; a text without
    words (or null) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)), np.uint64, len(ends))
    counts = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64
    )
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """One (id, fingerprint: long) row per row of ``docs``, computed over the whole text."""
    schema = pa.schema([("id", pa.int64()), ("fingerprint", pa.int64())])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = np.array([fingerprint(text, shingle) for text in column_values(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema=schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(batches, "id long, fingerprint long")


def close_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within one group whose fingerprints differ in at most ``distance`` bits.

    Two fingerprints ``distance`` bits apart are at most that much apart in their distance
    to any reference fingerprint. Rows are sorted by the distance to the first one, so a
    row only meets rows within reach; pairs with a larger difference in any other
    coordinate go next, and the bits decide on the rest.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    left, step = np.arange(len(prints)), 1
    while len(left := left[left + step < len(prints)]):
        right = left + step
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        a, b = left, right
        for column in range(1, len(PIVOTS)):
            reach = np.abs(table[a, column] - table[b, column]) <= distance
            a, b = a[reach], b[reach]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        found.append((order[a[same]], order[b[same]]))
        step += 1
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _links(source: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in source:
        members = batch.column(0)
        values = members.flatten()
        prints = values.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
        ids = values.field("id").to_numpy(zero_copy_only=False)
        group = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
        left, right = close_pairs(group, prints, distance)
        roots = spanning_roots(left, right, len(prints))
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], schema=schema)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns (id, fingerprint: long, component): ``component`` is the smallest id reachable,
    the row's own included. Rows without an id get a fingerprint and a null component; an
    empty table gives an empty result.

    Equal fingerprints are one node. To find the others, the 64 bits are cut into
    ``distance`` + 6 parts; two fingerprints that close agree on all but ``distance`` of
    them, so both have a row in the group of that choice of parts. A group differs in the
    left-out parts only, which bounds its size (65,536 for the default), however many
    copies a text has. Groups return a spanning forest of their links, not all pairs.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    nodes = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id"))
    nodes = written(nodes, "nodes")
    cuts = [BITS * i // (distance + 6) for i in range(distance + 7)]
    masks = []
    for left_out in combinations(range(distance + 6), distance):
        mask = (1 << BITS) - 1
        for part in left_out:
            mask &= ~(((1 << cuts[part + 1]) - 1) ^ ((1 << cuts[part]) - 1))
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    parts = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(masks)
    ]
    groups = (
        nodes.select(F.struct("fingerprint", "id").alias("member"), F.explode(F.array(*parts)).alias("part"))
        .groupBy("part.choice", "part.bits")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    components = link_components(groups.mapInArrow(partial(_links, distance=distance), "a long, b long"))
    named = nodes.join(components, nodes.id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return prints.join(named, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")
    )


def representatives(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    A doc_id that repeats stays once. Documents without a doc_id stay.
    """
    groups = near_duplicates(docs, shingle=shingle, distance=distance)
    kept = groups.where(F.col("id") == F.col("component")).select(F.col("id").alias("doc_id")).distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))
