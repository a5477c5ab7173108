"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import batches_of, column_values, filesystem, shared_folder

#: Labelled rows that examples are taken from, by the order of a hash of their id.
MOST_EXAMPLES = 8_000
#: Examples, so many at most, whose own neighbours tell how votes turn into scores.
CALIBRATED = 2_000
NEIGHBOURS = 15
#: Votes count by this power of the cosine.
VOTE_POWER = 4
#: The most frequent terms, so many, keep blocks of weights; the others list their few examples.
COMMON = 2_000
#: Examples in a block whose largest weights bound its cosines.
BLOCK = 64
#: Texts that are compared at once, to save memory.
TEXTS = 256
#: Words whose terms a process remembers.
REMEMBERED = 100_000
#: Cosines this close count as equal.
DIGITS = 5
#: Word beginnings of these lengths are terms too, so that unseen endings still match.
STEMS = (4, 5, 6)
#: Upper case to lower case, and all that is no letter in ASCII to a space.
LETTERS = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def terms(word: bytes) -> list[bytes]:
    """A word's terms: the word itself and, marked by a star, its longer beginnings."""
    return [word, *[word[:size] + b"*" for size in STEMS if len(word) > size]]


def term_counts(text: bytes | None) -> dict[bytes, int]:
    found: dict[bytes, int] = {}
    for word, count in Counter(words(text)).items():
        for term in terms(word):
            found[term] = found.get(term, 0) + count
    return found


Vector = tuple[np.ndarray, np.ndarray]


def _unit(counts: np.ndarray, worth: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * worth
    return (weights / (np.sqrt(weights @ weights) or 1)).astype(np.float32)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over all of their terms, in blocks of like examples.

    A term is known by the hash in ``keys`` and weighs ``worth``. A frequent term has a row in
    ``common`` with its weight in every example, and in ``tops`` with its largest weight in every
    block. Any other term t lists its examples in ``places`` and ``weights`` from ``starts[t]`` on.
    A vote x becomes the score 1 / (1 + exp(-(curve[0] * x + curve[1]))).
    """

    keys: np.ndarray
    worth: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    common: np.ndarray
    tops: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    curve: np.ndarray
    _known: dict[bytes, list[int]] = field(default_factory=dict, init=False, repr=False)

    def save(self, spark: SparkSession) -> str:
        """Write the index to one file in the shared folder, and return its path."""
        folder = shared_folder(spark, "examples")
        arrays = {x.name: pa.array(getattr(self, x.name).ravel()) for x in fields(self) if x.init}
        table = pa.table({x: pa.ListArray.from_arrays([0, len(values)], values) for x, values in arrays.items()})
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/index.arrow") as file, pa.ipc.new_file(file, table.schema) as writer:
            writer.write_table(table)
        return f"{folder}/index.arrow"

    @classmethod
    def load(cls, path: str) -> ExampleIndex:
        """Open a written index. On a mounted folder, all processes of a machine share the file's pages."""
        store, at = filesystem(path)
        file = pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at)
        batch = pa.ipc.open_file(file).get_batch(0)
        arrays = {x: batch.column(x).values.to_numpy() for x in batch.schema.names}
        blocks = -(-len(arrays["ids"]) // BLOCK)
        frequent = np.count_nonzero(arrays["rows"] >= 0)
        arrays["common"] = arrays["common"].reshape(blocks, frequent, BLOCK)
        arrays["tops"] = arrays["tops"].reshape(frequent, blocks)
        return cls(**arrays)

    def _learn(self, new: list[bytes]) -> None:
        """Look up the terms of words that were not met before."""
        found = [[xxhash.xxh3_64_intdigest(x) for x in terms(word)] for word in new]
        keys = np.fromiter((x for own in found for x in own), np.uint64)
        at = np.searchsorted(self.keys, keys)
        numbers = iter(np.where(np.searchsorted(self.keys, keys, "right") > at, at, -1).tolist())
        for word, own in zip(new, found, strict=True):
            self._known[word] = [x for _, x in zip(own, numbers) if x >= 0]

    def vectors(self, texts: list[bytes | None]) -> list[Vector]:
        """Each text as the known terms' numbers and their shares in its unit vector."""
        counted = [Counter(words(text)) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn([word for word in set().union(*counted) if word not in self._known])
        vectors = []
        for counts in counted:
            known = [self._known[word] for word in counts]
            each = np.repeat(np.fromiter(counts.values(), float, len(counts)), np.fromiter(map(len, known), int, len(known)))
            term, at = np.unique(np.fromiter(chain.from_iterable(known), np.int64, len(each)), return_inverse=True)
            vectors.append((term, _unit(np.bincount(at, each, len(term)), self.worth[term])))
        return vectors

    def cosines(self, texts: list[Vector], most: int = NEIGHBOURS) -> np.ndarray:
        """The cosines of texts with examples, exact wherever one may be among a text's ``most`` largest.

        Rare terms are summed at once. With the largest weights of the frequent ones they bound
        each block. The most promising blocks are compared first; then only those whose bound
        reaches the ``most``-th cosine found. Cosines in all other blocks are left at -1.
        """
        blocks = len(self.common)
        dense = np.zeros((len(texts), len(self.tops)), np.float32)
        rare = np.zeros((len(texts), blocks * BLOCK), np.float32)
        for text, (term, value) in enumerate(texts):
            row = self.rows[term]
            dense[text, row[row >= 0]] = value[row >= 0]
            term, value = term[row < 0], value[row < 0]
            sizes = self.starts[term + 1] - self.starts[term]
            at = np.arange(sizes.sum()) + np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes)
            rare[text] = np.bincount(self.places[at], np.repeat(value, sizes) * self.weights[at], blocks * BLOCK)
        rare = rare.reshape(len(texts), blocks, BLOCK)
        bounds = dense @ self.tops + rare.max(axis=2)
        found = np.full_like(rare, -1)
        first = min(blocks, 1 + 2 * most // BLOCK)
        wanted = np.zeros(bounds.shape, bool)
        np.put_along_axis(wanted, np.argpartition(-bounds, first - 1, axis=1)[:, :first], True, axis=1)
        self._compare(dense, rare, wanted, found)
        if first < blocks:
            least = np.partition(found.reshape(len(texts), -1), -most, axis=1)[:, -most]
            self._compare(dense, rare, (bounds >= least[:, None] - 10.0**-DIGITS) & ~wanted, found)
        return found.reshape(len(texts), -1)[:, : len(self.ids)]

    def _compare(self, dense: np.ndarray, rare: np.ndarray, wanted: np.ndarray, found: np.ndarray) -> None:
        """Fill in the cosines of texts with the blocks that are ``wanted`` for them."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            own = np.flatnonzero(wanted[:, block])
            found[own, block] = dense[own] @ self.common[block] + rare[own, block]

    def nearest(self, texts: list[Vector], most: int = NEIGHBOURS, own: np.ndarray | None = None) -> Iterator[Vector]:
        """The ``most`` examples of largest cosine above 0 with each text, as (cosines, examples).

        Of equal cosines the example with the smaller id wins. ``own`` names an example for each
        text that is left out.
        """
        for text, cosines in enumerate(self.cosines(texts, most + (own is not None)).round(DIGITS)):
            if own is not None:
                cosines[own[text]] = -1
            least = np.partition(cosines, -most)[-most] if len(cosines) > most else 0
            best = np.flatnonzero((cosines >= least) & (cosines > 0))
            best = best[np.lexsort((self.ids[best], -cosines[best]))][:most]
            yield cosines[best], best

    def vote(self, cosines: np.ndarray, near: np.ndarray) -> float:
        """The toxic share among neighbours by closeness, beside a small vote of the share among all."""
        weights = cosines.astype(float) ** VOTE_POWER
        return float((weights @ self.toxic[near] + 1e-3 * self.toxic.mean()) / (weights.sum() + 1e-3))

    def scores(self, texts: list[bytes | None]) -> Iterator[tuple[float, list[int]]]:
        """Each text's score and its neighbours' ids; without examples the score is 0."""
        if not len(self.ids):
            yield from ((0.0, []) for _ in texts)
            return
        for first in range(0, len(texts), TEXTS):
            for cosines, near in self.nearest(self.vectors(texts[first : first + TEXTS])):
                x = self.curve[0] * self.vote(cosines, near) + self.curve[1]
                yield float(1 / (1 + np.exp(-x))), self.ids[near].tolist()


def fit_curve(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and offset of the logistic curve from votes to the chance of being toxic, by Newton's method.

    Targets are drawn in slightly from 0 and 1, so that votes that part the labels wholly still
    give a finite slope. Votes that say nothing give every text the same score.
    """
    bad, good = toxic.sum(), len(toxic) - toxic.sum()
    target = np.where(toxic > 0, (bad + 1) / (bad + 2), 1 / (good + 2))
    given = np.stack([votes, np.ones(len(votes))])
    curve = np.array([0.0, np.log((bad + 1) / (good + 1))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(curve @ given)))
        slope = given @ (target - chance)
        step = np.linalg.solve((given * chance * (1 - chance)) @ given.T + 1e-6 * np.eye(2), slope)
        curve = curve + step / max(1, np.abs(step).max() / 4)
    return curve if curve[0] > 0 else np.array([0.0, np.log((bad + 1) / (good + 1))])


def build_index(examples: pa.Table) -> ExampleIndex:
    """Index examples (id, toxic, terms, counts) over every term that they hold.

    A term weighs by its rarity and by how telling it is: the standard deviations between its
    toxic share and the average. So words that toxic and clean texts use alike count little
    without a limit below which words are left out. Examples with the same heaviest frequent
    term stand together, which keeps the bounds of blocks low.
    """
    examples = examples.sort_by("id").combine_chunks()
    total, toxic = len(examples), examples["toxic"].to_numpy() > 0
    share = toxic.mean() if total else 0.0
    lists = examples["terms"].combine_chunks()
    encoded = lists.flatten().dictionary_encode()
    keys = np.array([xxhash.xxh3_64_intdigest(x) for x in encoded.dictionary.to_pylist()], np.uint64)
    by_key = np.argsort(keys)
    number = np.empty(len(keys), np.int32)
    number[by_key] = np.arange(len(keys), dtype=np.int32)
    term = number[encoded.indices.to_numpy()]
    example = np.repeat(np.arange(total, dtype=np.int32), lists.value_lengths().to_numpy())
    seen = np.bincount(term, minlength=len(keys))
    bad = np.bincount(term[toxic[example]], minlength=len(keys))
    worth = np.abs(bad - seen * share) / np.sqrt(seen * share * (1 - share) + 0.25) * (1 + np.log(total / seen))
    weights = ((1 + np.log(examples["counts"].combine_chunks().flatten().to_numpy())) * worth[term]).astype(np.float32)
    lengths = np.sqrt(np.bincount(example, weights * weights, total))
    weights /= np.where(lengths > 0, lengths, 1).astype(np.float32)[example]

    rows = np.full(len(keys), -1, np.int32)
    often = np.argsort(-seen, kind="stable")[:COMMON]
    rows[often] = np.arange(len(often))
    frequent = rows[term] >= 0
    dense = np.zeros((-(-total // BLOCK) * BLOCK, len(often)), np.float32)
    dense[example[frequent], rows[term[frequent]]] = weights[frequent]
    place = np.argsort(dense[:total].argmax(axis=1), kind="stable") if len(often) else np.arange(total)
    dense[:total] = dense[place]
    common = dense.reshape(len(dense) // BLOCK, BLOCK, len(often)).transpose(0, 2, 1)
    moved = np.empty(total, np.int32)
    moved[place] = np.arange(total, dtype=np.int32)

    listed = np.flatnonzero(~frequent)
    listed = listed[np.argsort(term[listed], kind="stable")]
    index = ExampleIndex(
        keys=keys[by_key],
        worth=worth,
        rows=rows,
        starts=np.append(0, np.cumsum(np.where(rows < 0, seen, 0))),
        places=moved[example[listed]],
        weights=weights[listed],
        common=np.ascontiguousarray(common),
        tops=np.ascontiguousarray(common.max(axis=2).T),
        ids=examples["id"].to_numpy()[place],
        toxic=toxic[place].astype(float),
        curve=np.zeros(2),
    )
    if total:
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        tried = np.unique(np.linspace(0, total - 1, min(total, CALIBRATED)).astype(int))
        votes = []
        for first in range(0, len(tried), TEXTS):
            part = tried[first : first + TEXTS]
            vectors = [(term[bounds[x] : bounds[x + 1]], weights[bounds[x] : bounds[x + 1]]) for x in part]
            votes += [index.vote(*near) for near in index.nearest(vectors, own=moved[part])]
        index.curve = fit_curve(np.array(votes), toxic[tried].astype(float))
    return index


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> ExampleIndex:
    """An index of at most ``most`` labelled documents, taken in the order of a hash of doc_id.

    Rows without a label, an id or a text are no examples; a doc_id with several labels counts
    as toxic if any of them is. Terms are counted in tasks; the examples' counts reach the
    driver. Without examples every score is 0.
    """
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    chosen = labelled.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    examples = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    kinds = [("id", pa.int64()), ("toxic", pa.int64()), ("terms", pa.list_(pa.binary())), ("counts", pa.list_(pa.int32()))]

    def vectors(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in source:
            for doc, toxic, text in zip(*[column_values(batch, x) for x in ("doc_id", "toxic", "text")], strict=True):
                found = term_counts(text)
                yield doc, int(toxic > 0), list(found), list(found.values())

    found = examples.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(
        lambda source: batches_of(vectors(source), pa.schema(kinds), 256),
        "id long, toxic long, terms array<binary>, counts array<int>",
    )
    return build_index(found.toArrow())


def score(docs: DataFrame, index: ExampleIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, evidence) per row: the score from 0 to 1 and the ids of the nearest examples.

    Null counts as the empty text.
    """
    path = index.save(docs.sparkSession)
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shared = ExampleIndex.load(path)
        for batch in source:
            found = shared.scores(column_values(batch, "text"))
            for doc, answer in zip(column_values(batch, "id"), found, strict=True):
                yield doc, *answer

    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return read.mapInArrow(lambda source: batches_of(rows(source), schema), "id long, score double, evidence array<long>")


def keep_clean(docs: DataFrame, index: ExampleIndex, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their columns as they are."""
    path = index.save(docs.sparkSession)
    at = docs.columns.index(text_column)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = ExampleIndex.load(path)
        # Small parts, as a part is held in several forms at once.
        for part in (x.slice(first, 2 * TEXTS) for x in source for first in range(0, len(x), 2 * TEXTS)):
            texts = [text and text.encode() for text in part.column(at).to_pylist()]
            yield part.filter(pa.array([score < limit for score, _ in shared.scores(texts)], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label stays out of fitting: every ``folds``-th by CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
