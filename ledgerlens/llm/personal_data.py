"""Personal data in texts: fixed patterns, and a conditional random field that adds to them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import batches_of, column_values

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match cannot begin inside a run of digits: it would have begun with the run.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_personal = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [2 * int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x // 10 + x % 10 for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: each @ with the characters before it that no earlier match took."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _local:
            start -= 1
        if start < at and (match := _domain.match(text, at + 1)):
            yield start, match.end()
            last = match.end()
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points of all fixed patterns, by kind and start."""
    if not _personal.search(text):
        return []
    found = [("email", start, end) for start, end in _emails(text)]
    for match in _ip.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _card.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _phone.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


# --- The random field. It reads stretches of words that hold a digit or an @; any other word is
# outside by definition, so stretches are independent and decoding them alone is exact.

_token = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
LABELS = ("outside", *KINDS)


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """(start, stretch) of neighbouring words, one space apart, that hold a digit or an @."""
    position, held, start = 0, [], 0
    for word in text.split(" "):
        for i, part in enumerate(re.split(r"(\s)", word)) if re.search(r"\s", word) else [(0, word)]:
            if i % 2 == 0 and _personal.search(part):
                if not held:
                    start = position
                held.append(part)
            elif held:
                yield start, " ".join(held)
                held = []
            position += len(part)
        position += 1
    if held:
        yield start, " ".join(held)


def shapes(stretch: str) -> list[tuple[str, int]]:
    """The shape and length of each token: d4 for four digits, a for letters, else the character."""
    found = []
    for match in _token.finditer(stretch):
        token = match[0]
        if token[0].isdecimal() and token.isascii():
            shape = f"d{min(len(token), 20)}"
            if 13 <= len(token) <= 19:
                shape += "+" if luhn(token) else "-"
            elif len(token) <= 3 and int(token) > 255:
                shape += ">"
        else:
            shape = "a" if token[0].isalpha() else token
        found.append((shape, len(token)))
    return found


def features(tokens: list[str]) -> list[list[str]]:
    """Names of what the field knows about each token: the shapes around it."""
    padded = ["^", "^", "^", *tokens, "$", "$", "$"]
    return [
        [
            f"0{padded[i]}",
            f"-{padded[i - 1]}{padded[i]}",
            f"+{padded[i]}{padded[i + 1]}",
            f"<{padded[i - 2]}{padded[i - 1]}{padded[i]}",
            f">{padded[i]}{padded[i + 1]}{padded[i + 2]}",
            f"={padded[i - 1]}{padded[i]}{padded[i + 1]}",
            f"~{''.join(padded[i - 3 : i + 4])}",
        ]
        for i in range(3, len(tokens) + 3)
    ]


class RandomField:
    """A linear-chain conditional random field over token shapes."""

    def __init__(self, names: dict[str, int], emission: np.ndarray, transition: np.ndarray):
        self.names, self.emission, self.transition = names, emission, transition
        self._known: dict[tuple[str, ...], list[int]] = {}

    def _scores(self, sequences: list[tuple[str, ...]]) -> np.ndarray:
        """Label scores of each token of sequences of one length: sequence, place, label."""
        scores = np.zeros((len(sequences), len(sequences[0]), len(LABELS)))
        for row, tokens in enumerate(sequences):
            for place, found in enumerate(features(list(tokens))):
                scores[row, place] = self.emission[[self.names[x] for x in found if x in self.names]].sum(axis=0)
        return scores

    def decode(self, sequences: Iterable[tuple[str, ...]]) -> list[list[int]]:
        """The likeliest labels of each sequence, by Viterbi over all new ones of one length at once."""
        sequences = list(sequences)
        by_length: dict[int, list[tuple[str, ...]]] = {}
        if len(self._known) > 100_000:
            self._known.clear()
        for tokens in set(sequences):
            if tokens not in self._known:
                by_length.setdefault(len(tokens), []).append(tokens)
        for length, group in by_length.items():
            scores = self._scores(group)
            best, back = scores[:, 0], []
            for place in range(1, length):
                steps = best[:, :, None] + self.transition
                back.append(steps.argmax(axis=1))
                best = steps.max(axis=1) + scores[:, place]
            labels = [best.argmax(axis=1)]
            for choice in reversed(back):
                labels.append(np.take_along_axis(choice, labels[-1][:, None], axis=1)[:, 0])
            self._known.update(zip(group, np.stack(labels[::-1], axis=1).tolist(), strict=True))
        return [self._known[tokens] for tokens in sequences]

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the field finds in each text."""
        places, sequences, sizes = [], [], []
        for number, text in enumerate(texts):
            if _personal.search(text):
                for start, stretch in stretches(text):
                    tokens = shapes(stretch)
                    places.append((number, start))
                    sequences.append(tuple([shape for shape, _ in tokens]))
                    sizes.append([size for _, size in tokens])
        found: list[list[Span]] = [[] for _ in texts]
        for (number, position), labels, lengths in zip(places, self.decode(sequences), sizes, strict=True):
            last = 0
            for label, size in zip(labels, lengths, strict=True):
                if label and label == last:
                    found[number][-1] = (*found[number][-1][:2], position + size)
                elif label:
                    found[number].append((LABELS[label], position, position + size))
                last, position = label, position + size
        return found


def fit(examples: Iterable[tuple[str, list[Span]]], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> RandomField:
    """Train a field on labelled texts by gradient ascent on the likelihood of their labels.

    ``examples`` are (text, spans) with one kind at most for each character. The work grows with the
    different shape sequences in them. Without examples the field finds nothing.
    """
    weights: dict[tuple[tuple[str, ...], tuple[int, ...]], float] = {}
    for text, spans in examples:
        for start, stretch in stretches(text):
            labels, position = [], start
            tokens = shapes(stretch)
            for _, size in tokens:
                inside = [LABELS.index(kind) for kind, a, b in spans if a <= position < b]
                labels.append(inside[0] if inside else 0)
                position += size
            key = tuple([shape for shape, _ in tokens]), tuple(labels)
            weights[key] = weights.get(key, 0) + 1
    names: dict[str, int] = {}
    groups: dict[int, list[tuple[np.ndarray, tuple[int, ...], float]]] = {}
    for (tokens, labels), count in weights.items():
        rows = np.array([[names.setdefault(x, len(names)) for x in found] for found in features(list(tokens))])
        groups.setdefault(len(tokens), []).append((rows, labels, 1 + np.log(count)))
    size = len(LABELS)
    emission, transition = np.zeros((len(names), size)), np.zeros((size, size))
    squares = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    batches = [
        (np.stack([x[0] for x in group]), np.eye(size)[np.array([x[1] for x in group])], np.array([x[2] for x in group]))
        for group in groups.values()
    ]
    for _ in range(steps if batches else 0):
        slopes = [-decay * emission, -decay * transition]
        for rows, truth, count in batches:
            scores = emission[rows].sum(axis=2)
            length = scores.shape[1]
            ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
            for place in range(1, length):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + transition, axis=1) + scores[:, place])
                after = scores[:, length - place] + behind[-1]
                behind.append(np.logaddexp.reduce(transition + after[:, None, :], axis=2))
            behind.reverse()
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            for place in range(length):
                share = np.exp(ahead[place] + behind[place] - total[:, None])
                slope = (truth[:, place] - share) * count[:, None]
                np.add.at(slopes[0], rows[:, place], slope[:, None, :])
                if place:
                    pair = ahead[place - 1][:, :, None] + transition + (scores[:, place] + behind[place])[:, None, :]
                    seen = truth[:, place - 1, :, None] * truth[:, place, None, :]
                    slopes[1] += ((seen - np.exp(pair - total[:, None, None])) * count[:, None, None]).sum(axis=0)
        for values, slope, square in zip((emission, transition), slopes, squares, strict=True):
            square += slope**2
            values += rate * slope / np.sqrt(square)
    return RandomField(names, emission, transition)


def labelled_examples(docs: DataFrame, most: int = 2000) -> list[tuple[str, list[Span]]]:
    """Stretches of at most ``most`` documents, labelled by the fixed patterns.

    The documents are taken in the order of a hash of their text. Each phone number comes again as
    people also write it, without the plus and without the country code, so that the field learns
    forms which the patterns miss.
    """
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    last = texts.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    texts = texts.where(F.col("hash") <= last).dropDuplicates(["hash"]).orderBy("hash")
    examples: list[tuple[str, list[Span]]] = [("1" * digits, []) for digits in range(1, 13)]  # plain numbers
    for row in texts.toLocalIterator():
        spans = pattern_spans(row["text"])
        for start, stretch in stretches(row["text"]):
            inside = [(k, a - start, b - start) for k, a, b in spans if start <= a and b <= start + len(stretch)]
            examples.append((stretch, inside))
            for kind, a, b in inside:
                number = stretch[a + 1 : b]
                if kind == "phone" and len(number) > 10:
                    _, _, local = number.partition(" ")
                    examples += [(x, [("phone", 0, len(x))]) for x in (number, local) if len(x) > 7]
    return examples


def all_spans(text: str, added: list[Span]) -> tuple[list[Span], list[Span]]:
    """The fixed spans of a text, and all: those and the added ones that overlap none of them."""
    fixed = pattern_spans(text)
    new = [x for x in added if all(x[2] <= start or end <= x[1] for _, start, end in fixed)]
    return fixed, sorted([*fixed, *new], key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def written_spans(spans: list[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for kind, start, end in spans])


def find(docs: DataFrame, field: RandomField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, pattern_spans, spans) of every whole text, each a list of kind:start:end.

    Offsets are in code points, the end exclusive; spans are in the order of ``KINDS`` and start.
    Null counts as the empty text.
    """
    schema = pa.schema([("id", pa.int64()), ("pattern_spans", pa.string()), ("spans", pa.string())])

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in source:
            texts = [text or "" for text in column_values(batch, "text")]
            for doc, text, added in zip(column_values(batch, "id"), texts, field.spans(texts), strict=True):
                fixed, spans = all_spans(text, added)
                yield doc, written_spans(fixed), written_spans(spans)

    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return read.mapInArrow(
        lambda source: batches_of(rows(source), schema), "id long, pattern_spans string, spans string"
    )


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of overlapping spans replaced by the kind of its first, as in <email>."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= position:
            parts += [text[position:start], f"<{kind}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def mask(docs: DataFrame, field: RandomField, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` masked; null stays null and no row goes."""
    names = docs.columns
    at = names.index(text_column)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(at).to_pylist()
            found = field.spans([text or "" for text in texts])
            clean = [text and masked(text, all_spans(text, x)[1]) for text, x in zip(texts, found, strict=True)]
            columns = [*batch.columns[:at], pa.array(clean, pa.string()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(batches, docs.schema)
