"""Keep or reject texts by quality rules, in the order that rejects most for the least time.

All counts and rules are column expressions. A text that one rule rejects skips the others, so
their order matters for time and never for the verdict. The order comes from a sample of rows on
which each rule is timed.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import written

SPACE = r"[\x20\x09-\x0D]+"
#: Rows, more or less, on which rules are timed.
SAMPLE_ROWS = 3000
WINDOW = 3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _covered(places: Column) -> Column:
    """How many words the windows at these ascending places cover."""
    steps = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(words: Column) -> Column:
    """Number of words inside a window of three words that the text holds more than once.

    Every window gets a number: its place in the lowest bits, as many as places need, and its hash
    in the others. Sorted, equal windows are neighbours that differ in these lowest bits alone.
    """

    def count(hashes: Column, places: Column) -> Column:
        marked = F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda x, i: F.shiftrightunsigned(F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)), 1)
            .bitwiseAND(-places)
            .bitwiseOR(i),
        )

        def repeated(marked: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                return x.bitwiseXOR(y) < places

            found = F.filter(marked, lambda x, i: same(x, F.get(marked, i - 1)) | same(x, F.get(marked, i + 1)))
            return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(places - 1)))

        return _with(_with(F.sort_array(marked), repeated), _covered)

    places = F.pow(F.lit(2), F.ceil(F.log2(F.size(words)))).cast("long")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    found = _with(hashes, lambda hashes: _with(places, lambda places: count(hashes, places)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0).cast("long"))


def counts(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def rules(text: Column, counts: dict[str, Column]) -> dict[str, Column]:
    """When each rule rejects a text. ``counts`` may be expressions or columns computed before."""
    n_words, n_lines = counts["n_words"], counts["n_lines"]
    lettered = F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*"))
    return {
        "few words": n_words < 50,
        "repeated passages": 100 * counts["n_repeat_words"] > 50 * n_words,
        "short or long words": (counts["word_chars"] < 3 * n_words) | (counts["word_chars"] > 10 * n_words),
        "symbols": 10 * counts["n_symbols"] > n_words,
        "duplicate lines": 10 * counts["n_dup_lines"] > 3 * n_lines,
        "words without letters": 5 * lettered < 4 * n_words,
        "cut-off lines": 10 * F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)[\x20\t]*$")) > 3 * n_lines,
        "bullets": 10 * F.regexp_count(text, F.lit(r"(?m)^[\x20\t]*[-*•‣][\x20\t]")) > 9 * n_lines,
    }


def _seconds(rows: DataFrame, value: Column) -> float:
    """The shorter of two runs that compute ``value`` for all rows."""
    taken = []
    for _ in range(2):
        start = time.perf_counter()
        rows.agg(F.count_if(value)).collect()
        taken.append(time.perf_counter() - start)
    return min(taken)


def sample(docs: DataFrame) -> DataFrame:
    """About ``SAMPLE_ROWS`` rows of ``docs``."""
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    return docs.sample(share, seed=1).repartition(4)


def best_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, each next one rejecting most of what is left of the sample for its time.

    Which rules reject a row is counted by combination, so rules that reject the same texts don't
    count twice.
    """
    sample = written(sample, "sample")
    idle = _seconds(sample, F.lit(True))
    cost = {name: max(_seconds(sample, rule) - idle, 1e-4) for name, rule in rules.items()}
    hits = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    left = [(set(row["hits"]), row["count"]) for row in sample.groupBy(hits.alias("hits")).count().collect()]
    order: list[str] = []
    while len(order) < len(rules):
        gains = {
            name: sum(n for hits, n in left if name in hits) / cost[name] for name in rules if name not in order
        }
        order.append(max(gains, key=lambda name: (gains[name], -cost[name])))
        left = [(hits, n) for hits, n in left if order[-1] not in hits]
    return order


def first_rejection(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a text, null if none does; later ones aren't computed."""
    found = F.when(F.lit(False), F.lit(""))
    for name in order:
        found = found.when(rules[name], F.lit(name))
    return found


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's counts and the rule that rejects it: id, the ``counts``, rejected_by.

    ``rejected_by`` is null for texts to keep. Where several rules reject a text, it names the one
    that came first, which may differ between runs. Null and empty texts have no words and are
    rejected; repeated rows each get their own; an empty table gives an empty result.
    """
    text = F.col("text")
    found = counts(text, F.col("words"))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.withColumn("words", words(text)).select("*", *[x.alias(name) for name, x in found.items()])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = rules(text, {name: F.col(name) for name in found})
    order = best_order(counted(sample(rows)), known)
    return counted(rows).withColumn("rejected_by", first_rejection(known, order)).drop("text", "words")


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Counts are part of the rules here, so a text that a cheap rule rejects is never counted further.
    """
    text = F.col(text_column)
    known = rules(text, counts(text, words(text)))
    return docs.where(first_rejection(known, best_order(sample(docs), known)).isNull())
