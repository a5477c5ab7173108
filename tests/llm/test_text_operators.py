"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, chunks, packing, personal_data, pieces, ppm, simhash, token_counts, toxicity

ODD = [None, "", " ", "one", "Two words", "a  b \n c\n\n  d ", "x" * 3000, "é!!!! ---- don't I'll ' s", "日本語 12 123456"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, extra=False):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    return docs if extra else docs.drop("fingerprint")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(300)]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 90))) + pick.choice([".", "!", "\n"]) for _ in range(120)]
    return ODD + made + made[:20] + [made[0] + " end"]


def test_near_duplicates_match_all_pairs(spark, texts):
    found = simhash.near_duplicates(table(spark, texts, extra=True)).toPandas()
    prints = found["fingerprint"].to_numpy().view(np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 2
    labels = found["id"].to_numpy().copy()
    for _ in range(len(labels)):
        labels = np.array([labels[row].min() for row in linked])
    assert labels.tolist() == found["component"].tolist()
    assert prints[found["id"].tolist().index(0)] == 0
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_close_pairs_of_a_dense_group():
    prints = np.random.default_rng(1).integers(0, 256, 200).astype(np.uint64)
    left, right = simhash.close_pairs(np.zeros(200, int), prints, 2)
    wanted = {(i, j) for i in range(200) for j in range(i) if (int(prints[i]) ^ int(prints[j])).bit_count() <= 2}
    assert {(max(a, b), min(a, b)) for a, b in zip(left.tolist(), right.tolist(), strict=True)} == wanted


def test_ids_equal_the_rank_tokenizer(spark, texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    made = bpe.merge_table(bpe.read_ranks(path))
    ranks = {token: rank for rank, token in made.tokens.items()}
    wanted = tiktoken.Encoding("test", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.round_trip(table(spark, texts), path).collect():
        ids = wanted.encode_ordinary(texts[row["id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["id"]] or "").encode()).hexdigest()


def test_unigram_counts_match_every_segmentation():
    model = token_counts.UnigramModel({bytes([x]): x for x in range(256)} | {b"ab": 3, b"abc": 9, b"bc": 5, b"ca": 1})

    def best(word):
        if not word:
            return 0.0, 0
        options = [(model.scores[word[:i]], *best(word[i:])) for i in range(1, len(word) + 1) if word[:i] in model.scores]
        return max((score + rest, count + 1) for score, rest, count in options)

    pick = random.Random(1)
    words = {bytes(pick.choices(b"abc", k=pick.randint(1, 9))) for _ in range(200)}
    for word, (count, score) in model.segment(words).items():
        assert score == pytest.approx(best(word)[0]) and count == best(word)[1]


def test_packing_is_gapless_and_keeps_all_ids(spark, texts):
    path = tokenizer("byte_bpe_50k.json")
    wanted_by = tokenizers.Tokenizer.from_file(path)
    wanted_by.encode_special_tokens = True
    wanted = set()
    for doc, text in enumerate(texts):
        ids = [*wanted_by.encode(text or "", add_special_tokens=False).ids, 0]
        count = -(-len(ids) // 64)
        start, end = 0, len(ids) - 64 * (count - 1)
        for piece in range(count):
            wanted.add((doc, piece, start, end - start, zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))))
            start, end = end, end + 64
    packed = packing.pack(packing.cut_documents(table(spark, texts), path, length=64), capacity=64).toPandas()
    assert set(packed[["id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == wanted
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 64


def test_lower_bound_never_exceeds_a_packing():
    pick = random.Random(2)
    for _ in range(200):
        lengths = sorted([pick.randint(1, 20) for _ in range(pick.randint(1, 40))], reverse=True)
        assert -(-sum(lengths) // 20) <= packing.lower_bound(np.array(lengths), 20) <= max(packing.best_fit(lengths, 20)[0]) + 1


def test_chunks_shift_with_an_insertion():
    text = " ".join(str(x * x) for x in range(3000)).encode()
    own = chunks.chunk_lengths(text)
    assert b"".join(text[a:b] for a, b in zip([0, *chunks.boundaries(text)], chunks.boundaries(text), strict=False)) == text
    assert chunks.containment(own, chunks.chunk_lengths(b"something before " + text)) > 0.95
    assert chunks.likeness(own, chunks.chunk_lengths(b"")) == 0 and chunks.likeness({}, {}) == 1


def word_logs(learnt, words):
    """Prediction of a text's words, ends included, by partial matching with plain dictionaries."""
    seen = collections.defaultdict(collections.Counter)
    for known in learnt:
        text = b" " * 5 + b"".join(word + b" " for word in known)
        for place in range(5, len(text)):
            for order in range(6):
                seen[text[place - order : place]][text[place]] += 1
    text, place = b" " * 5 + b"".join(word + b" " for word in words), 5
    for word in words:
        total = 0.0
        for place in range(place, place + len(word) + 1):
            excluded: set[int] = set()
            for order in range(5, -1, -1):
                left = {x: n for x, n in seen.get(text[place - order : place], {}).items() if x not in excluded}
                if left and text[place] in left:
                    total += math.log10(left[text[place]] / (sum(left.values()) + len(left)))
                    break
                if left:
                    total += math.log10(len(left) / (sum(left.values()) + len(left)))
                    excluded |= set(left)
            else:
                total -= math.log10(256 - len(excluded))
        place += 1
        yield total


def test_language_scores_match_plain_dictionaries(spark):
    texts = ["the cat. THE dog sat", "the cat. and cat! ?", None, "", "zebra the Ünï catsat", "a b c the", *["the thing then"] * 9]

    def phrases(text):
        words = [x + b"|" * x.endswith((b".", b"!", b"?")) for x in (text or "").encode().lower().split()]
        return [tuple(x.split()) for x in b" ".join(words).split(b"|") if x.split()] + [(b"",)]

    learnt = [text for doc, text in enumerate(texts) if zlib.crc32(str(doc).encode()) % 10]
    whole = collections.Counter(x for text in learnt for x in phrases(text))
    train = collections.Counter(word for text in learnt for x in phrases(text) for word in x)
    total, different, number = sum(train.values()), len(train), sum(whole.values())
    escape = (sum(x == 1 for x in whole.values()) + 1) / (number + 2)
    known = [[word for x in phrases(text) for word in x] for text in learnt]
    for row in ppm.score(table(spark, texts), ppm.held_out(F.col("doc_id"))).collect():
        score = 0.0
        logs = word_logs(known, [word for x in phrases(texts[row["id"]]) for word in x])
        for phrase in phrases(texts[row["id"]]):
            words = 1.0
            for word, log in zip(phrase, logs, strict=False):
                words *= (10**log + (train[word] + different * 10**log) / (total + different)) / 2
            score += math.log10((1 - escape) * whole[phrase] / number + escape * words)
        assert row["score"] == pytest.approx(score)
        assert row["train_tokens"] == total


def test_words_are_predicted_from_the_words_before(spark):
    texts = ["big cat now. old dog now."] * 20 + ["big cat now", "big dog now"]
    rows = ppm.score(table(spark, texts), F.col("doc_id") >= 20).collect()
    expected, other = (row["score"] for row in sorted(rows, key=lambda row: row["id"])[-2:])
    # Both texts have equally frequent words, but only "cat" was seen after "big".
    assert expected > other + 0.5


def test_patterns_match_their_plain_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def kept(kind, text):
        digits = re.sub(r"\D", "", text)
        return {
            "email": True,
            "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")),
            "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    pick = random.Random(5)
    parts = ["a", "b@", "@", "1", ".", "22", "-", " ", "+1", "(", "4785380592391140", "é", "c.d", "300", "10.0.0.1"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        wanted = [(kind, *x.span()) for kind, rule in plain.items() for x in re.finditer(rule, text) if kept(kind, x[0])]
        assert personal_data.pattern_spans(text) == wanted


def test_field_adds_forms_that_patterns_miss(spark):
    # Invented numbers and addresses.
    lines = [f"call +1 ({200 + i}) 555-{1000 + i} or mail a{i}@b{i}.example.com at 10.0.{i}.1" for i in range(60)]
    docs = table(spark, [*lines, None, "", "call (212) 555-0000 now", "plain words, 12 of them"])
    field = personal_data.fit(personal_data.labelled_examples(docs))
    found = {row["id"]: row["spans"] for row in personal_data.find(docs, field).collect()}
    assert found[62] == "phone:5:19" and found[60] == found[61] == found[63] == ""
    clean = {row["doc_id"]: row["text"] for row in personal_data.mask(docs, field).collect()}
    assert clean[0] == "call <phone> or mail <email> at <ip>" and clean[60] is None


def test_toxicity_of_held_out_rows(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("klmnoprst", k=5)) for _ in range(200)]
    texts = [" ".join(pick.choices(words, k=40) + ["nastyword"] * (i % 5 == 0)) for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    found = {row["id"]: row["score"] for row in toxicity.score(docs, index).collect()}
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in range(602) if i != 600)
    assert toxicity.keep_clean(docs, index).count() == 482
    empty = toxicity.fit(docs, labels.limit(0))
    assert {row["score"] for row in toxicity.score(docs, empty).collect()} == {0.0}


def test_nearest_examples_match_all_cosines():
    pick = random.Random(8)
    tongues = [["".join(pick.choices(letters, k=4)) for _ in range(900)] for letters in ("abcdef", "klmnop", "rstuvwxyz")]
    texts = [" ".join(pick.choices(pick.choice(tongues), k=pick.randint(1, 60))).encode() for _ in range(700)]
    texts += [*texts[:40], b"", b"1 2 3"]
    counted = [toxicity.term_counts(text) for text in texts]
    index = toxicity.build_index(
        pa.table(
            {
                "id": pa.array(range(1000, 1000 + len(texts)), pa.int64()),
                "toxic": pa.array([int(i % 7 == 0) for i in range(len(texts))], pa.int64()),
                "terms": pa.array([list(x) for x in counted], pa.list_(pa.binary())),
                "counts": pa.array([list(x.values()) for x in counted], pa.list_(pa.int32())),
            }
        )
    )
    assert (index.rows < 0).any() and len(index.common) > 10

    seen = collections.Counter(x for found in counted for x in found)
    bad = collections.Counter(x for found in counted[::7] for x in found)
    total, share = len(texts), len(counted[::7]) / len(texts)
    worth = {
        x: abs(bad[x] - n * share) / math.sqrt(n * share * (1 - share) + 0.25) * (1 + math.log(total / n)) for x, n in seen.items()
    }

    def unit(found):
        weights = {x: (1 + math.log(n)) * worth[x] for x, n in found.items() if x in worth}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1
        return {x: weight / length for x, weight in weights.items()}

    examples = [unit(found) for found in counted]
    asked = [*texts[::25], b"", b"unheard words", texts[0] + b" " + texts[1]]
    for text, (cosines, near) in zip(asked, index.nearest(index.vectors(asked)), strict=True):
        own = unit(toxicity.term_counts(text))
        wanted = np.array([sum(weight * x.get(term, 0) for term, weight in own.items()) for x in examples])
        best = np.sort(wanted[wanted > 1e-5])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(cosines, best, atol=2e-5)
        assert np.allclose(wanted[index.ids[near] - 1000], cosines, atol=2e-5)


def test_rare_toxic_words_count_among_few_examples(spark):
    # Made-up words; each insult occurs in four examples only.
    pick = random.Random(6)
    words = ["".join(pick.choices("klmnoprst", k=5)) for _ in range(60)]
    insults = ["".join(pick.choices("abcdefg", k=8)) for _ in range(5)]
    texts = [" ".join(pick.choices(words, k=12) + [insults[i // 4 % 5]] * (i % 4 == 0)) for i in range(120)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    found = {row["id"]: row["score"] for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert min(found[i] for i in range(80, 120, 4)) > max(found[i] for i in range(80, 120) if i % 4)
