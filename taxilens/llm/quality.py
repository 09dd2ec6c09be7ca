"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.samples import bounded_sample
from taxilens.llm.texts import SLICE_BYTES, WHITE_SPACE, WordHasher, kept, map_texts, mix, release_memory, slices

#: Single words and pairs are hashed to this many weights.
BUCKETS = 1 << 18
#: Training reads about this many labelled documents at most, in so many tasks and passes.
MOST_TRAINING_DOCS = 20_000
TRAINING_TASKS = 4
PASSES = 3

#: FTRL-Proximal: learning rate, its smoothing, and the two regularisation strengths.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5

_REPEATED = np.uint64(11)
_CAPITALS = np.uint64(13)


def _word_classes() -> np.ndarray:
    """White space separates words; runs of letters and digits and runs of marks are words."""
    classes = np.full(256, 2, np.uint8)
    classes[list(WHITE_SPACE)] = 0
    classes[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    return classes


class Features:
    """Sparse vectors of hashed word n-grams, of length 1 each."""

    def __init__(self):
        self.hasher = WordHasher(_word_classes(), lower=False)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket numbers and values of each text; both are empty for a text without words.

        A word that repeats the one before it, and a word of two or more
        capitals, are replaced by a common sign, so that the model can learn
        from repetition and shouting whatever the words are.
        """
        words, first, end, at = self.hasher(texts)
        data = np.frombuffer(b"".join(t.encode() for t in texts.to_pylist()), np.uint8)
        small = np.concatenate([[0], np.cumsum((data < 65) | (data > 90))])
        words = np.where((small[end] == small[first]) & (end - first > 1), _CAPITALS, words)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        words = np.where(again & (words != _CAPITALS), _REPEATED, words)
        single = mix(words) >> np.uint64(46)
        pairs = mix(mix(words[:-1]) + words[1:]) >> np.uint64(46)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            found, counts = np.unique(np.concatenate([single[a:b], pairs[a:max(a, b - 1)]]), return_counts=True)
            values = np.sqrt(counts)
            yield found.astype(np.int64), values / max(np.sqrt((values * values).sum()), 1e-9)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int],
                      passes: int = PASSES) -> np.ndarray:
    """Weights and, last, the bias after ``passes`` over the examples.

    Per coordinate, FTRL-Proximal keeps the sum of adjusted gradients and of
    their squares.  The weights that minimise the regularised loss so far
    follow from them in closed form, so only an example's own coordinates are
    ever touched.
    """
    adjusted, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        z = adjusted[at]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(examples)).tolist():
            at, x = np.append(examples[i][0], BUCKETS), np.append(examples[i][1], 1.0)
            w = weights(at)
            gradient = (_probability(w @ x) - labels[i]) * x
            more = squares[at] + gradient**2
            adjusted[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = more
    return weights(slice(None))


@dataclass
class QualityModel:
    """One weight per bucket and, last, the bias."""

    weights: np.ndarray

    def score(self, features: tuple[np.ndarray, np.ndarray]) -> float:
        return _probability(self.weights[features[0]] @ features[1] + self.weights[-1])


def train_quality(docs: DataFrame, labels: DataFrame, most_docs: int = MOST_TRAINING_DOCS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on the documents that ``labels`` marks 1 or 0, ``most_docs`` at most.

    Each of ``TRAINING_TASKS`` tasks trains on its share; their weights are
    averaged.  Null labels are left out, null texts count as empty.  Without
    any labelled document, every text scores 0.5.
    """
    marked = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    marked = bounded_sample(marked.where("id is not null and label in (0, 1)"), "id", most_docs)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).join(marked, "id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, examples, wanted = kept("quality features", Features), [], []
        for batch in batches:
            for first, end in slices(batch.column(0), SLICE_BYTES):
                examples += features(batch.column(0).slice(first, end - first))
            wanted += batch.column(1).to_pylist()
        if examples:
            weights = follow_the_leader(examples, wanted).astype("<f4").tobytes()
            del examples
            release_memory()
            yield pa.RecordBatch.from_arrays(
                [pa.array([weights]), pa.array([len(wanted)], pa.int64())], names=["weights", "docs"])

    parts = (rows.select("text", "label").repartition(TRAINING_TASKS)
             .mapInArrow(train, "weights binary, docs long").toArrow().to_pylist())
    if not parts:
        return QualityModel(np.zeros(BUCKETS + 1))
    return QualityModel(np.average([np.frombuffer(p["weights"], "<f4") for p in parts], axis=0,
                                   weights=[p["docs"] for p in parts]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: ``score``, the probability of label 1, and ``predicted``, 1 from 0.5 on.

    The model, a vector of fixed length, is broadcast.  Null and empty texts
    get the score of the bias alone.  Every row gives a row.  Other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        features, score = kept("quality features", Features), shared.value.score

        def rate(texts: pa.Array) -> list[pa.Array]:
            scores = np.array([score(f) for f in features(texts)], float)
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return rate

    return map_texts(docs, id_col, text_col, "score double, predicted int", start)
