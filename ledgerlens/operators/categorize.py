"""Suggest categories for uncategorized expenses from the ledgers' categorized history.

The model is a frequency model learned with grouped aggregations:

1. payee key → its most frequent category among labelled rows of all ledgers;
2. otherwise a multinomial naive Bayes over narration words (add-one smoothing),
   scored with joins and sums per row;
3. otherwise the ledger's most frequent category, then the overall one.

``confidence`` is the winning label's share of the evidence used (rows of the payee
key, the normalised naive-Bayes posterior, or the fallback's share of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .spending import with_payee_key

UNCATEGORIZED = "Expenses:Uncategorized"


def _words(col: str = "narration"):
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 1))


def _mode(df: DataFrame, keys: list[str], label: str = "category") -> DataFrame:
    """Most frequent label per key (smallest label on ties) and its share of the key's rows."""
    counts = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(
        F.min_by(label, F.struct((-F.col("n")).alias("neg"), F.col(label))).alias(label),
        (F.max("n") / F.sum("n")).alias("confidence"),
    )


def suggest_categories(expenses: DataFrame) -> DataFrame:
    """One suggestion per uncategorized expense row: (ledger_id, txn_id, leg, category, confidence)."""
    # Every count below reads the expenses again, so their currency conversion must not run each time.
    rows = materialize(with_payee_key(expenses.select("ledger_id", "txn_id", "leg", "account", "category", "payee", "narration")))
    labelled = rows.filter(F.col("account") != UNCATEGORIZED)
    todo = rows.filter(F.col("account") == UNCATEGORIZED).select("ledger_id", "txn_id", "leg", "payee_key", "narration")

    by_payee = _mode(labelled.filter(F.col("payee_key").isNotNull()), ["payee_key"]).select(
        "payee_key", F.col("category").alias("payee_category"), F.col("confidence").alias("payee_confidence")
    )

    todo = materialize(todo.join(by_payee, "payee_key", "left"))

    # Naive Bayes over narration words, for the rows that no payee decides.
    vocab = labelled.select(F.explode(_words()).alias("word")).distinct().count()
    total_docs = labelled.count()
    prior = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
    prior = prior.withColumn("log_prior", F.log(F.col("docs") / F.lit(float(max(total_docs, 1)))))
    word_counts = labelled.select("category", F.explode(_words()).alias("word")).groupBy("category", "word").agg(
        F.count(F.lit(1)).alias("wn")
    )
    label_words = word_counts.groupBy("category").agg(F.sum("wn").alias("words"))
    todo_words = todo.filter(F.col("payee_category").isNull()).select("ledger_id", "txn_id", "leg", F.explode(_words()).alias("word"))
    known_words = todo_words.join(word_counts.select("word").distinct(), "word", "left_semi")
    n_words = known_words.groupBy("ledger_id", "txn_id", "leg").agg(F.count(F.lit(1)).alias("k"))
    hits = known_words.join(word_counts, "word").groupBy("ledger_id", "txn_id", "leg", "category").agg(
        F.sum(F.log(F.col("wn") + F.lit(1.0))).alias("hit_score"), F.count(F.lit(1)).alias("hit_words")
    )
    scored = (
        hits.join(prior.select("category", "log_prior"), "category")
        .join(label_words, "category")
        .join(n_words, ["ledger_id", "txn_id", "leg"])
        .withColumn(
            "score",
            F.col("log_prior")
            + F.col("hit_score")
            - F.col("k") * F.log(F.col("words") + F.lit(float(max(vocab, 1)))),
        )
    )
    w = Window.partitionBy("ledger_id", "txn_id", "leg")
    post = scored.withColumn("p", F.exp(F.col("score") - F.max("score").over(w)))
    nb = post.withColumn("p", F.col("p") / F.sum("p").over(w)).groupBy("ledger_id", "txn_id", "leg").agg(
        F.max_by("category", F.struct("p", F.col("category"))).alias("nb_category"), F.max("p").alias("nb_confidence")
    )

    by_ledger = _mode(labelled, ["ledger_id"]).select(
        "ledger_id", F.col("category").alias("ledger_category"), F.col("confidence").alias("ledger_confidence")
    )
    # The overall mode is one row; it enters the plan as two literals.
    top = (
        labelled.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("category", F.struct((-F.col("n")).alias("neg"), F.col("category"))).alias("c"), F.max("n").alias("n"))
        .first()
    )
    any_category = F.lit(top["c"] if top else None).cast("string")
    any_confidence = F.lit(float(top["n"]) / total_docs if top and top["n"] else None).cast("double")
    out = todo.join(nb, ["ledger_id", "txn_id", "leg"], "left").join(by_ledger, "ledger_id", "left")
    return out.select(
        "ledger_id",
        "txn_id",
        "leg",
        F.coalesce("payee_category", "nb_category", "ledger_category", any_category).alias("category"),
        F.coalesce("payee_confidence", "nb_confidence", "ledger_confidence", any_confidence).alias("confidence"),
    )
