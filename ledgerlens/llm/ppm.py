"""Language-model scores by prediction by partial matching over phrases, words and bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import column_values
from ledgerlens.session import store

#: Bytes of context before a predicted byte.
ORDER = 5
#: Bytes of text whose words share one dictionary.
BLOCK_BYTES = 32_000_000
#: Tokens or phrases that are coded at once, to save memory.
SLICE = 200_000

LOG2 = np.log10(2)

#: What a block holds: its documents with their tokens in a row, and the entries of its dictionaries.
BLOCKS = (
    "block long, ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, "
    "words array<binary>, counts array<long>, events array<long>, event_counts array<long>, "
    "phrases array<long>, phrase_counts array<long>"
)


def text_events(texts: list[bytes]) -> np.ndarray:
    """The coded events of texts in a row, one for each byte.

    An event holds the five bytes before, nearest first, and then the coded byte, so that sorted
    events form a trie of contexts. Contexts run on across words, and hold spaces before the
    start of a text.
    """
    pad = b" " * ORDER
    row = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.int64)
    events = row[ORDER:].copy()
    for back in range(1, ORDER + 1):
        events |= row[ORDER - back : len(row) - back] << (8 * (ORDER + 1 - back))
    gaps = np.cumsum([len(text) + ORDER for text in texts])[:-1] - ORDER
    kept = np.ones(len(events), bool)
    kept[(gaps[:, None] + np.arange(ORDER)).ravel()] = False
    return events[kept]


def document_events(words: list[bytes], docs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The events of documents given as tokens, in order, for about ``SLICE`` tokens at a time.

    Each word is followed by a space, and the end of a text is a second one.
    """
    texts, size = [], 0
    for tokens in docs:
        texts.append(b" ".join([words[token] for token in tokens.tolist()]) + b" ")
        size += len(tokens)
        if size >= SLICE:
            yield text_events(texts)
            texts, size = [], 0
    if texts:
        yield text_events(texts)


def phrase_digests(words: list[bytes], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit digest of each phrase in a row of tokens, and the place of its first token.

    A phrase ends with a word that closes a sentence; the end of a text is one of its own. The
    digest is a polynomial of the words' digests, the same in every block.
    """
    closes = np.array([word[-1:] in (b"", b".", b"!", b"?") for word in words])[tokens]
    ends_text = tokens == 0
    starts = np.flatnonzero(np.append(True, closes[:-1] | ends_text[1:]))
    lengths = np.diff(np.append(starts, len(tokens)))
    digests = np.array([xxhash.xxh64_intdigest(word) | 1 for word in words], np.uint64)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    found = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), SLICE):
        part, size = starts[first : first + SLICE], lengths[first : first + SLICE]
        some = tokens[part[0] : part[-1] + size[-1]]
        values = powers[np.arange(len(some)) - np.repeat(part - part[0], size)] * digests[some]
        found[first : first + SLICE] = np.add.reduceat(values, part - part[0])
    return found.view(np.int64), starts


def _blocks(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's documents into blocks, one row each."""
    number, size = TaskContext.get().partitionId() << 32, 0
    local: dict[bytes, int] = {b"": 0}
    docs: list[tuple[int, bool, np.ndarray]] = []

    def block() -> pa.RecordBatch:
        words = list(local)
        tokens = np.concatenate([x for _, _, x in docs])
        learnt = np.repeat([not held_out for _, held_out, _ in docs], [len(x) for _, _, x in docs])
        counts = np.zeros(len(words), np.int64)
        for _, held_out, some in docs:
            if not held_out:
                np.add.at(counts, some, 1)
        parts = []
        for events in document_events(words, [x for _, held_out, x in docs if not held_out]):
            parts.append(np.unique(events, return_counts=True))
        for events in document_events(words, [x for _, held_out, x in docs if held_out]):
            parts.append((found := np.unique(events), np.zeros(len(found), np.int64)))
        different, event_counts = _sums(*map(np.concatenate, zip(*parts, strict=True)))
        phrases, starts = phrase_digests(words, tokens)
        phrases, phrase_counts = _sums(phrases, learnt[starts])
        columns = {
            "ids": pa.array([doc for doc, _, _ in docs], pa.int64()),
            "held_out": pa.array([held_out for _, held_out, _ in docs], pa.bool_()),
            "lengths": pa.array([len(x) for _, _, x in docs], pa.int64()),
            "tokens": pa.array([zstandard.compress(tokens, 1)], pa.binary()),
            "words": pa.array(words, pa.binary()),
            "counts": pa.array(counts.astype(np.int64)),
            "events": pa.array(different),
            "event_counts": pa.array(event_counts.astype(np.int64)),
            "phrases": pa.array(phrases),
            "phrase_counts": pa.array(phrase_counts.astype(np.int64)),
        }
        lists = {
            name: values if name == "tokens" else pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            for name, values in columns.items()
        }
        return pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), **lists})

    for batch in source:
        for doc, held_out, value in zip(column_values(batch, "id"), column_values(batch, "held_out"), batch["text"], strict=True):
            text = value.as_py()
            tokens = [local.setdefault(word, len(local)) for word in (text or b"").lower().split()]
            docs.append((doc, held_out, np.array([*tokens, 0], np.int32)))
            size += len(text or b"")
            if size >= BLOCK_BYTES:
                yield block()
                number, size, local, docs = number + 1, 0, {b"": 0}, []
    if docs:
        yield block()


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the values of each."""
    different, which = np.unique(keys, return_inverse=True)
    return different, np.bincount(which, weights=values, minlength=len(different))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def event_scores(events: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of each event, learnt from the counts of all.

    ``events`` must hold all events of the contexts in them down to two bytes; ``short`` has the
    counts of (previous byte, byte) over the whole corpus for the contexts below.

    From the longest context down, a byte that followed it has its share of the occurrences, and
    one that did not escapes to the next shorter context with the share of the number of different
    followers. Followers of a longer context are excluded in the shorter one. What no context
    knows is uniform over the bytes left.
    """
    scores, open_ = np.zeros(len(events)), np.ones(len(events), bool)
    seen, seen_counts = events[counts > 0], counts[counts > 0]
    longer: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
    for order in range(ORDER, -1, -1):
        shift = 8 * (ORDER + 1 - order)

        def narrowed(full: np.ndarray, shift: int = shift) -> np.ndarray:
            return (full >> shift << 8) | (full & 255)

        if order >= 2:
            pairs, pair_counts = _sums(narrowed(seen), seen_counts)
        else:
            pairs, pair_counts = _sums(short[0] if order else short[0] & 255, short[1])
        contexts, totals = _sums(pairs >> 8, pair_counts)
        followers = np.bincount(np.searchsorted(contexts, pairs >> 8), minlength=len(contexts))
        taken, gone = np.zeros(len(events)), np.zeros(len(events))
        if longer is not None:
            # What the followers of the next longer context have of this one's occurrences.
            long_pairs, long_contexts, long_followers = longer
            short_pairs = ((long_pairs >> 16) << 8 | (long_pairs & 255)) if order else long_pairs & 255
            at, _ = _find(pairs, short_pairs)
            shared = np.bincount(np.searchsorted(long_contexts, long_pairs >> 8), weights=pair_counts[at])
            at, known = _find(long_contexts, events >> (shift - 8))
            taken = np.where(known, shared[at], 0)
            gone = np.where(known, long_followers[at], 0)
        at, known = _find(contexts, events >> shift)
        total, different = totals[at] - taken, followers[at] - gone
        pair_at, follows = _find(pairs, narrowed(events) if order else events & 255)
        useful = open_ & known & (different > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            scores += np.where(useful & follows, np.log10(pair_counts[pair_at] / (total + different)), 0)
            scores += np.where(useful & ~follows, np.log10(different / (total + different)), 0)
        open_ &= ~(useful & follows)
        longer = pairs, contexts, followers
    return scores - np.where(open_, np.log10(256 - len(pairs)) if len(pairs) < 256 else 0, 0)


def score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts that are not ``held_out``.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are
    lower-cased words and one end for each text. ``n_known`` are those seen in training,
    ``train_tokens`` all tokens there. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of its tokens by their smoothed frequency. Null counts as the empty text.

    Every byte is predicted from the bytes before it, across words. A word's probability is the mean
    of that of its bytes and of its frequency in training, which escapes to the bytes with the share
    of the number of different words. A phrase seen in training is also predicted as a whole; it
    escapes to its words with the share of phrases that occur once.

    Documents are cut into blocks with a dictionary each. Only the entries of the
    dictionaries are shuffled: a word or phrase has one row for each block that uses it, however
    frequent it is, and the answers return to the blocks.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), held_out.alias("held_out"), F.col(text_column).cast("binary").alias("text")
    )
    blocks = store(rows.mapInArrow(_blocks, BLOCKS), "blocks")

    def total_counts(entries: str, counts: str) -> tuple[DataFrame, int, int, int]:
        """The corpus count of each entry in each block; all, different and single training occurrences."""
        rows = blocks.select("block", F.posexplode(F.arrays_zip(entries, counts)).alias("place", "x"))
        same = Window.partitionBy(f"x.{entries}")
        first = F.min("block").over(same) == F.col("block")
        own, total = F.col(f"x.{counts}").alias("own"), F.sum(f"x.{counts}").over(same).alias("count")
        rows = store(rows.select("block", "place", own, total, first.alias("first")), entries)
        number = F.when(F.col("first"), F.col("count"))
        totals = rows.agg(F.sum(number), F.count_if(number > 0), F.count_if(number == 1)).first()
        # A block knows the count of what no other block adds to.
        return rows.where("count <> own").select("block", "place", "count"), *[x or 0 for x in totals]

    words, train_tokens, different, _ = total_counts("words", "counts")
    phrases, train_phrases, _, single = total_counts("phrases", "phrase_counts")
    escape = (single + 1) / (train_phrases + 2)

    events = blocks.select("block", F.posexplode(F.arrays_zip("events", "event_counts")).alias("place", "x"))
    events = events.select("block", "place", F.col("x.events").alias("event"), F.col("x.event_counts").alias("count"))
    totals = store(events.groupBy("event").agg(F.sum("count").alias("count")), "events")
    pair = F.shiftright("event", 8 * ORDER).bitwiseAND(255) * 256 + F.col("event").bitwiseAND(255)
    # At most 256 x 256 rows.
    short = totals.where("count > 0").groupBy(pair.alias("pair")).agg(F.sum("count").alias("count")).orderBy("pair").collect()
    short_counts = np.array([x["pair"] for x in short], np.int64), np.array([x["count"] for x in short], np.int64)

    def trie_scores(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(source, pa.schema([("event", pa.int64()), ("count", pa.int64())]))
        found, counts = table["event"].to_numpy(), table["count"].to_numpy()
        if len(found):
            values = event_scores(found, counts, short_counts)
            yield from pa.table({"event": found, "value": values}).to_batches(100_000)

    # All events that share the two nearest context bytes meet in one task.
    logs = totals.repartition(F.shiftright("event", 8 * (ORDER - 1))).mapInArrow(trie_scores, "event long, value double")
    event_logs = store(events.join(logs, "event").select("block", "place", "value"), "event-logs")
    answers = (
        event_logs.select("block", F.lit(0).alias("kind"), "place", "value")
        .union(words.select("block", F.lit(1), "place", F.col("count").cast("double")))
        .union(phrases.select("block", F.lit(2), "place", F.col("count").cast("double")))
    )

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        def values(name: str) -> np.ndarray:
            return block[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        kind, place, value = (found[x].to_numpy() for x in ("kind", "place", "value"))
        counts, phrase_counts = values("counts").astype(float), values("phrase_counts").astype(float)
        counts[place[kind == 1]] = value[kind == 1]
        phrase_counts[place[kind == 2]] = value[kind == 2]
        event_logs = value[kind == 0][np.argsort(place[kind == 0])]
        dictionary = block["words"][0].as_py()
        base = np.log10((counts + 0.1) / (train_tokens + 0.1 * (different + 1)))

        tokens = np.frombuffer(zstandard.decompress(block["tokens"][0].as_py()), np.int32)
        lengths = values("lengths")
        texts = np.append(0, np.cumsum(lengths)[:-1])
        events, sizes = values("events"), np.array([len(word) for word in dictionary]) + 1
        parts, done = [], 0
        for coded in document_events(dictionary, np.split(tokens, texts[1:])):
            ends = np.cumsum(sizes[tokens[done : done + len(coded)]])
            number = np.searchsorted(ends, len(coded)) + 1
            parts.append(np.add.reduceat(event_logs[np.searchsorted(events, coded)], np.append(0, ends[: number - 1])))
            done += number
        logs = np.concatenate(parts)
        if train_tokens:
            spelt = 10.0**logs
            with np.errstate(divide="ignore"):
                frequent = np.log10((counts[tokens] + different * spelt) / (train_tokens + different))
            logs = np.logaddexp2(logs / LOG2, frequent / LOG2) * LOG2 - LOG2
        digests, starts = phrase_digests(dictionary, tokens)
        seen = phrase_counts[np.unique(digests, return_inverse=True)[1]]
        by_words = np.add.reduceat(logs, starts) + np.log10(escape)
        with np.errstate(divide="ignore"):
            whole = np.log10((1 - escape) * seen / max(train_phrases, 1))
        scores = np.logaddexp2(whole / LOG2, by_words / LOG2) * LOG2
        return pa.table(
            {
                "id": values("ids"),
                "held_out": values("held_out").astype(bool),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((counts[tokens] > 0).astype(np.int64), texts),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": np.add.reduceat(base[tokens], texts),
                "score": np.add.reduceat(scores, np.searchsorted(starts, texts)),
            }
        )

    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = blocks.select("block", "ids", "held_out", "lengths", "tokens", "words", "counts", "events", "phrase_counts")
    answers = answers.withColumnRenamed("block", "home")
    return texts.groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(scored, schema)


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Whether a document stays out of training: every ``folds``-th by CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
