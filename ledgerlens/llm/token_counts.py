"""Token counts under a unigram model, with forward scores shared along a trie of words."""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import read_ranks
from ledgerlens.llm.common import column_values
from ledgerlens.llm.pieces import PieceValues, pre_tokens


class UnigramModel:
    """Token log probabilities by Zipf's law: a token's share falls with its rank + 2.7."""

    def __init__(self, ranks: dict[bytes, int]):
        total = math.log(sum(1 / (rank + 2.7) for rank in ranks.values()))
        self.scores = {token: -math.log(rank + 2.7) - total for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))

    def segment(self, words: set[bytes]) -> dict[bytes, tuple[int, float]]:
        """Tokens and log probability of the likeliest segmentation of each word.

        In sorted order the words walk their trie depth first. ``best`` and ``count`` hold
        the forward score and token count of each node on the way from the root, so that a
        prefix shared by many words is scored once.
        """
        found = {}
        best, count = [0.0], [0]
        last = b""
        get, longest = self.scores.get, self.longest
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            if word[:most] == last[:most]:
                shared = most
            else:
                while word[shared] == last[shared]:
                    shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, tokens = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None and (score := best[start] + score) > top:
                        top, tokens = score, count[start] + 1
                best.append(top)
                count.append(tokens)
            found[word] = count[-1], best[-1]
            last = word
        return found


@lru_cache(maxsize=2)
def unigram_model(rank_file: bytes) -> UnigramModel:
    lines = map(bytes.split, rank_file.splitlines())
    return UnigramModel({base64.b64decode(line[0]): int(line[1]) for line in lines if line})


@lru_cache(maxsize=2)
def piece_counts(rank_file: bytes) -> PieceValues:
    """Pieces with their counts; tasks that follow each other in a Python process share it."""
    model = unigram_model(rank_file)
    return PieceValues(lambda pieces: _counted(model, pieces))


def _counted(model: UnigramModel, pieces: list[str]) -> Iterator[tuple[int, int, float]]:
    """Pre-tokens, tokens and log probability of each piece."""
    parts = [[word.encode() for word in pre_tokens(piece)] for piece in pieces]
    words = model.segment({word for part in parts for word in part})
    for part in parts:
        yield len(part), sum(words[word][0] for word in part), sum(words[word][1] for word in part)


def count_tokens(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text in its likeliest segmentation.

    Returns (id, n_words, n_tokens, log_probability) per row; ``n_words`` counts the matches
    of the split pattern, the logarithm is natural. Null and empty texts have zeros. The
    vocabulary must hold every single byte, so that each text has a segmentation.
    """
    rank_file = read_ranks(rank_path)
    schema = pa.schema(
        [("id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64()), ("log_probability", pa.float64())]
    )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = piece_counts(rank_file)
        for batch in source:
            rows = [
                (sum([x[0] for x in found]), sum([x[1] for x in found]), math.fsum([x[2] for x in found]))
                for found in values.of(column_values(batch, "text"))
            ]
            columns = [pa.array([row[i] for row in rows], schema.field(i + 1).type) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(batches, "id long, n_words long, n_tokens long, log_probability double")
