"""Rank documents for short query texts by the terms that they share.

The documents of a task form a tree (an FP-tree): each one is the path of its query terms, most
frequent first, so documents with the same terms share branches. Every branch knows how often each
term occurs at most in one of its documents, and how short they get. This bounds the score of all
its documents, and a search leaves out branches that can't reach the best found so far.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import column_values, written

#: Query texts are taken in blocks of at most so many items and characters.
BLOCK_ITEMS = 2000
BLOCK_CHARACTERS = 4_000_000
#: A tree holds about so many terms of documents; a task builds one after another.
TREE_TERMS = 1_000_000
#: Branches of fewer documents aren't divided further.
LEAF = 48

_kept = (string.digits + string.ascii_letters).encode() + bytes(range(0x80, 0x100))
_separated = bytes(x if x in _kept else 0x20 for x in range(0x100)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(_separated).split()


def _restricted(vocabulary: dict[bytes, int]):
    """Count the query terms of documents: id, n (all terms), terms and counts of those in ``vocabulary``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts, ends = [], [], [], [0]
            for text in column_values(batch, "text"):
                found = terms(text)
                sizes.append(len(found))
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                ids.extend(known)
                counts.extend(known.values())
                ends.append(len(ids))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (ids, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("id")), pa.array(sizes, pa.int64()), *lists],
                names=["id", "n", "terms", "counts"],
            )

    return run


def _part(count: np.ndarray, shortness: np.ndarray) -> np.ndarray:
    """A term's share of the score before its weight, in integers; grows with count, falls with length."""
    return 1_000_000_000 * count // (1000 * count + 12 * shortness)


class _Best:
    """The highest scores found for one item: positions of documents, in no fixed order."""

    def __init__(self, most: int, floor: int):
        self.most, self.floor = most, floor
        self.scores = np.empty(0, np.int64)
        self.places = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> None:
        good = scores >= self.floor
        if not good.any():
            return
        scores = np.concatenate([self.scores, scores[good]])
        places = np.concatenate([self.places, places[good]])
        if len(scores) > self.most:
            first = np.lexsort([ranks[places], -scores])[: self.most]
            scores, places = scores[first], places[first]
        if len(scores) == self.most:
            self.floor = max(self.floor, int(scores.min()))
        self.scores, self.places = scores, places


class _Tree:
    """Documents as paths of term ranks, with bounds for each branch."""

    def __init__(self, ends: np.ndarray, ranks: np.ndarray, counts: np.ndarray, shortness: np.ndarray):
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort([ranks, owner])
        ranks, counts = ranks[order], counts[order]
        keys = ranks.astype(">u4").tobytes()
        paths = [keys[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        #: Places of the documents in the given arrays, in the order of their paths.
        self.places = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        sizes = sizes[self.places]
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(ends[:-1][self.places] - self.ends[:-1], sizes) + np.arange(self.ends[-1])
        self.ranks, self.counts = ranks[take], counts[take]
        self.shortness = shortness[self.places]
        self.parts = _part(self.counts, np.repeat(self.shortness, sizes))
        self.root = self._branch(0, len(sizes))[0]

    def _branch(self, low: int, high: int) -> tuple:
        """(node, terms, largest counts, least shortness) of the documents from ``low`` to ``high``.

        A node is a range of documents, or its branches with their joined terms and bounds.
        """
        groups = self._groups(low, high) if high - low > LEAF else []
        if len(groups) < 2:
            a, b = self.ends[low], self.ends[high]
            return (low, high), *_largest(self.ranks[a:b], self.counts[a:b]), self.shortness[low:high].min()
        nodes, ranks, counts, least = zip(*[self._branch(a, b) for a, b in groups], strict=True)
        sizes = [len(x) for x in ranks]
        joined, most = np.concatenate(ranks), np.concatenate(counts)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        node = (nodes, joined, _part(most, np.repeat(np.array(least), sizes)), starts)
        return node, *_largest(joined, most), min(least)

    def _groups(self, low: int, high: int) -> list[tuple[int, int]]:
        """The range divided where paths part; neighbours that are small stay together."""
        first, last = (self.ranks[self.ends[i] : self.ends[i + 1]] for i in (low, high - 1))
        shared = min(len(first), len(last))
        apart = np.flatnonzero(first[:shared] != last[:shared])
        depth = int(apart[0]) if len(apart) else shared
        at = self.ends[low:high] + depth
        following = np.where(at < self.ends[low + 1 : high + 1], self.ranks[np.minimum(at, len(self.ranks) - 1)], -1)
        limits = [low, *(np.flatnonzero(np.diff(following)) + low + 1).tolist(), high]
        groups: list[tuple[int, int]] = []
        for a, b in zip(limits[:-1], limits[1:], strict=True):
            if groups and b - groups[-1][0] <= LEAF:
                groups[-1] = (groups[-1][0], b)
            else:
                groups.append((a, b))
        return groups

    def search(self, weights: np.ndarray, best: _Best, order: np.ndarray) -> None:
        """Add the documents of highest score; ``weights`` by term rank, ``order`` decides ties."""
        stack = [(self.root, None)]
        while stack:
            node, bound = stack.pop()
            if bound is not None and bound < best.floor:
                continue
            if len(node) == 2:
                low, high = node
                a, b = self.ends[low], self.ends[high]
                scores = np.add.reduceat(weights[self.ranks[a:b]] * self.parts[a:b], self.ends[low:high] - a)
                best.add(scores, self.places[low:high], order)
            else:
                nodes, ranks, parts, starts = node
                bounds = np.add.reduceat(weights[ranks] * parts, starts)
                # The most promising branch is searched first.
                stack.extend((nodes[i], bounds[i]) for i in np.argsort(bounds).tolist())


def _largest(ranks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once, with its largest count."""
    order = np.argsort(ranks, kind="stable")
    ranks, counts = ranks[order], counts[order]
    starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    return ranks[starts], np.maximum.reduceat(counts, starts)


def _searched(items: list[tuple[np.ndarray, np.ndarray]], ranks: np.ndarray, n_docs: int, n_terms: int, most: int):
    """The ``most`` best documents of each tree for each item: item (its number), id, score."""

    def results(tables: list[pa.Table], floors: list[int]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(tables).combine_chunks()
        lists = [table.column(name).combine_chunks() for name in ("terms", "counts")]
        ids, n = table.column("id"), table.column("n").to_numpy()
        ends = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
        shortness = 75 + 25 * n * n_docs // n_terms
        found, counts = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        tree = _Tree(ends, ranks[found], counts, shortness)
        values = ids.to_pylist()
        order = np.empty(len(values), np.int64)
        order[sorted(range(len(values)), key=lambda i: (values[i] is not None, values[i]))] = np.arange(len(values))
        weights = np.zeros(len(ranks), np.int64)
        for item, (known, weight) in enumerate(items):
            weights[known] = weight
            best = _Best(most, floors[item])
            tree.search(weights, best, order)
            weights[known] = 0
            floors[item] = best.floor
            if len(best.places):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best.places), item, np.int32)), ids.take(pa.array(best.places)).combine_chunks(), pa.array(best.scores)],
                    names=["item", "id", "score"],
                )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        floors = [1] * len(items)
        for batch in batches:
            if batch.num_rows:
                held.append(pa.Table.from_batches([batch]))
                size += len(batch.column(batch.schema.get_field_index("terms")).flatten())
            if size >= TREE_TERMS:
                yield from results(held, floors)
                held, size = [], 0
        if held:
            yield from results(held, floors)

    return run


def _blocks(items: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if len(block) == BLOCK_ITEMS or size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rank_block(docs: DataFrame, block: list, most: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(terms(row["text"])) for row in block]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for counts in asked for term in counts))}
    id_type = docs.schema["id"].dataType.simpleString()
    vectors = written(
        docs.mapInArrow(_restricted(vocabulary), f"id {id_type}, n long, terms array<int>, counts array<int>"), "vectors"
    )
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    # One row for each term of this block of items.
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    ranks = np.empty(len(held), np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()]
    items = []
    for counts in asked:
        ids = [vocabulary[term] for term in counts]
        items.append((ranks[ids], np.array([weight[i] * n for i, n in zip(ids, counts.values(), strict=True)], np.int64)))
    found = vectors.where(F.size("terms") > 0).mapInArrow(
        _searched(items, ranks, n_docs, n_terms, most), f"item int, id {id_type}, score long"
    )
    names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], f"item int, name {block[0]['type']}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return written(ranked.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "rank", "id", "score"), "ranked")


def rank_documents(
    docs: DataFrame, items: DataFrame, most: int = 20, id_column: str = "doc_id", item_column: str = "item_id"
) -> DataFrame:
    """The ``most`` documents of highest score for each item: item, rank (from 1), id, score.

    Scores are integers and above 0; equal ones go by ascending id, null first. Items and documents
    need a column ``text``. Items without terms get no rows, and neither does an empty table. Equal
    rows of ``items`` count once; each different text of a repeated item is ranked on its own.
    Repeated documents all take part. The items are read in blocks of bounded size, each of which is
    compared with all documents.
    """
    rows = docs.select(F.col(id_column).alias("id"), "text")
    kind = items.schema[item_column].dataType.simpleString()
    asked = items.select(F.col(item_column).alias("item"), "text", F.lit(kind).alias("type")).where("text IS NOT NULL").distinct()
    found = None
    for block in _blocks(asked.orderBy("item", "text")):
        ranked = _rank_block(rows, block, most)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        found = rows.sparkSession.createDataFrame([], f"item {kind}, rank int, id {rows.schema['id'].dataType.simpleString()}, score long")
    return found
