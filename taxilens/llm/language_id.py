"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.samples import bounded_sample
from taxilens.llm.texts import map_texts

#: n-grams of 1 to this many characters, hashed to this many buckets.
LONGEST_GRAM = 3
BUCKETS = 1 << 15
#: Training reads about this many labelled documents at most.
MOST_TRAINING_DOCS = 20_000
TRAINING_TASKS = 16

_PIECE = 1 << 18
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of ``text``, in arrays of bounded size.

    Letters are lower-cased; everything else counts as a space.
    """
    for first in range(0, len(text), _PIECE):
        piece = text[max(0, first - LONGEST_GRAM + 1):first + _PIECE].lower()
        letters = "".join(c if c.isalpha() else " " for c in piece) if not piece.isascii() else piece
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
        if piece.isascii():
            codes = np.where((codes >= 97) & (codes <= 122), codes, 32).astype(np.uint32)
        rolled = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST_GRAM, len(codes))):
            rolled = (rolled[:len(codes) - n] + codes[n:]) * _MULTIPLIERS[n]
            rolled ^= rolled >> np.uint32(15)
            yield rolled % np.uint32(BUCKETS)


def _gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all ``texts`` as triples: number of the text, bucket and count.

    A bucket may come up in several triples of a text, whose counts add up.
    """
    of, buckets, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        for grams in _grams(text):
            found, times = np.unique(grams, return_counts=True)
            of.append(np.full(len(found), i))
            buckets.append(found)
            counts.append(times)
    return np.concatenate(of), np.concatenate(buckets), np.concatenate(counts)


@dataclass
class LanguageModel:
    """``languages`` and, per bucket and language, the log probability of an n-gram."""

    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Each text's likeliest language and its probability; ``und`` with 0 for a text without letters.

        The texts are scored together, as one sparse matrix of n-gram counts
        times the log probabilities.
        """
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))] if self.languages else []
        if known:
            of, buckets, counts = _gram_counts([texts[i] for i in known])
            logs = self.priors + np.stack([np.bincount(of, counts * of_language[buckets], len(known))
                                           for of_language in self.log_probabilities.T], axis=1)
            best = logs.argmax(1)
            sure = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            for i, language, score in zip(known, best.tolist(), sure.tolist()):
                languages[i], scores[i] = self.languages[language], score
        return languages, scores


def train_languages(docs: DataFrame, most_docs: int = MOST_TRAINING_DOCS, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count n-grams per language in the documents that name one, ``most_docs`` at most.

    Each of ``TRAINING_TASKS`` tasks sends one row of counts per language to
    the driver.  Documents without text or language are left out.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"),
                       F.col(f"`{text_col}`").alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_of: dict[str, int] = {}
        grams_of: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs_of[lang] = docs_of.get(lang, 0) + 1
                counts = grams_of.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in _grams(text):
                    counts += np.bincount(grams, minlength=BUCKETS)
        if docs_of:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(docs_of)), pa.array(list(docs_of.values()), pa.int64()),
                 pa.array([grams_of[lang].astype("<i8").tobytes() for lang in docs_of])],
                names=["lang", "docs", "grams"])

    counted = (bounded_sample(rows, "id", most_docs).select("lang", "text").repartition(TRAINING_TASKS)
               .mapInArrow(count, "lang string, docs long, grams binary").toArrow().to_pylist())
    languages = sorted({row["lang"] for row in counted})
    documents, grams = np.zeros(len(languages)), np.full((BUCKETS, len(languages)), 0.1)
    for row in counted:
        documents[languages.index(row["lang"])] += row["docs"]
        grams[:, languages.index(row["lang"])] += np.frombuffer(row["grams"], "<i8")
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)), np.log(grams / grams.sum(0)))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: ``lang_pred`` and ``score``, the probability that the model gives it.

    The model, a matrix of fixed height, is broadcast.  A null text or one
    without any letter gives ``und`` with score 0, as does a model trained on
    no documents.  Every row gives a row.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        predict = shared.value.predict

        def identify(texts: pa.Array) -> list[pa.Array]:
            languages, scores = predict(texts.to_pylist())
            return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

        return identify

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", start)
