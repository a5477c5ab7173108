"""Quality rules, Merkle proofs and ranked search against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import lexical_search, merkle, quality_rules


def quality_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(3)
    prose = " ".join(draw.choice("the river runs below a quiet town where people write long letters".split()) + str(i) for i in range(80))
    texts = [
        None,
        "",
        " \n\t ",
        "one two three",
        "a b c a b c a",
        prose,
        f"{prose}\n" * 3,
        prose.replace(" ", " # "),
        "🙂 é x\n🙂 é x\n\n",
        " ".join(draw.choice("abcd") for _ in range(30_000)),
        "1 22 333 " * 2 + " ".join(str(x) for x in range(1000, 1100)),
    ]
    docs = spark.createDataFrame(
        [(i, text, 7, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_words int, words string"
    )
    found = {row["id"]: row for row in quality_rules.judge(docs).collect()}
    assert {i: tuple(row)[1:7] for i, row in found.items()} == {i: quality_counts(text) for i, text in enumerate(texts)}
    assert [i for i, row in found.items() if row["rejected_by"] is None] == [5]
    assert found[10]["rejected_by"] == "words without letters"
    kept = quality_rules.keep_good(docs)
    assert [row["doc_id"] for row in kept.collect()] == [5] and kept.columns == docs.columns
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_quality_rules_run_in_order_of_rejections_for_their_time(spark, monkeypatch):
    costs = {"rare": 1.0, "cheap": 1.0, "same as cheap": 2.0, "slow": 200.0}
    seconds = iter([0.0, *costs.values()])
    monkeypatch.setattr(quality_rules, "_seconds", lambda rows, rule: next(seconds))
    x = F.col("id")
    rules = {"rare": x == 99, "cheap": x < 40, "same as cheap": x < 41, "slow": x < 90}
    assert quality_rules.best_order(spark.range(100), rules) == ["cheap", "rare", "same as cheap", "slow"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes):
    """The root of a list of digests, and each one's siblings from the lowest level up."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own, strict=True):
            first = i // 16 * 16
            path.append((nodes[first:i], nodes[i + 1 : first + 16]))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        own = [i // 16 for i in own]
    return nodes[0], paths


def test_merkle_proofs(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 300, "z": 1}
    rows = [(i, group, f"text {i}") for group, size in sizes.items() for i in range(size)]
    rows += [(5, "b", "text 5"), (5, "b", "another"), (None, "b", None)]
    random.Random(1).shuffle(rows)

    def leaf(row):
        return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: proofs([x for _, x in sorted(groups[name])]) for name in names}
    root, upper = proofs([trees[name][0] for name in names])
    wanted = Counter()
    for name, above in zip(names, upper, strict=True):
        for (_, own), path in zip(sorted(groups[name]), trees[name][1], strict=True):
            beside = "".join(x for before, after in path + above for x in before + after)
            wanted[own, trees[name][0], root, beside, root] += 1

    table = spark.createDataFrame(rows, "key long, place string, part string").repartition(5)
    leaves = table.withColumn("leaf", merkle.row_digest(*[F.col(x) for x in table.columns]))
    proved = merkle.manifest(leaves, "place", "key").select(
        "leaf", "subroot", "root", merkle.siblings(F.col("path")), merkle.folded(F.col("leaf"), F.col("path"))
    )
    assert Counter(map(tuple, proved.collect())) == wanted
    assert merkle.manifest(leaves.limit(0), "place", "key").count() == 0


def test_altered_rows_do_not_fold_to_the_root(spark):
    rows = spark.range(40).withColumn("leaf", merkle.row_digest(F.col("id")))
    altered = F.when(F.col("id") == 7, merkle.row_digest(F.lit(8))).otherwise(F.col("leaf"))
    proved = merkle.manifest(rows.withColumn("group", F.lit("g")), "group", "id")
    found = proved.where(merkle.folded(altered, F.col("path")) != F.col("root")).collect()
    assert [row["id"] for row in found] == [7]


def test_ranked_search_matches_full_scores(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 700)
    draw = random.Random(5)
    known = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(known, [1 / (i + 1) for i in range(60)], k=draw.randint(0, 30))) for _ in range(300)]
    texts += [texts[3]] * 40 + [None, "", "ÉCOLE École-w1", "w1 " * 5000]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, "w1 w2")]
    items = [(i, " ".join(draw.choices(known, k=8))) for i in range(12)] + [(50, None), (51, "..."), (52, "École, W1!"), (52, "École, W1!")]

    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    counts = [(i, Counter(split((text or "").translate(lower)))) for i, text in docs]
    n_docs, n_terms = sum(bool(x) for _, x in counts), sum(x.total() for _, x in counts)
    held = Counter(term for _, x in counts for term in x)
    wanted = set()
    for item, text in items:
        scores = []
        for i, x in counts:
            short = 75 + 25 * x.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * x[term] // (1000 * x[term] + 12 * short))
                for term in split((text or "").translate(lower))
                if term in x
            )
            if score:
                scores.append((-score, i is not None, i or 0, i))
        wanted |= {(item, place, i, -score) for place, (score, _, _, i) in enumerate(sorted(scores)[:20], 1)}

    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(row) for row in lexical_search.rank_documents(table, asked).collect()} == wanted
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0
