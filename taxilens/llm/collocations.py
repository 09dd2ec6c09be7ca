"""Phrases of two or three words that stand together more often than their parts suggest.

Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks,
and pieces into words at spaces and tabs.  All counts are per language (null
is ``und``).

1. Words are counted.  Only words that occur ``least`` times can be part of a
   phrase that does.
2. Each place in a text where such words follow each other is a suffix, which
   is routed to a group by the hash of its two leading words, equal ones of a
   slice of text as one row.  Where both pairs turn out frequent, it is routed
   once more by three words.  So neither a frequent word nor a frequent pair
   with many continuations fills a group.
3. Each group sorts its suffixes by a multikey quicksort.  It splits them by
   their first word into smaller, equal and larger ones, goes on with the next
   word among equal ones, and gives up a part as soon as it has fewer than
   ``least`` occurrences.  What is equal to the full depth is a phrase with
   its count.

Words are told apart by 63-bit hashes of language and word.  Null texts count
as empty; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.stored import stored
from taxilens.llm.texts import ASCII_LOWER, WordHasher, mix, raw_bytes, release_memory, slices, word_bytes

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Bytes of text whose equal words and suffixes are counted before they leave their task.
SLICE = 2 << 20
#: Frequent words that every task can name by a short number: 16 MB.  Others go by their hash.
MOST_WORDS = 2_000_000
#: Bits of the filter for frequent pairs: 4 MB.
BITS = 1 << 25
#: Words of text for each group of suffixes that one task sorts at once.
WORDS_PER_GROUP = 500_000


class Words:
    """Cuts texts into words; finds each word's hash with its language, and its piece."""

    def __init__(self):
        self.hasher = WordHasher(word_bytes(BREAKS + b" \t"))
        self.breaks = np.isin(np.arange(256), list(BREAKS))

    def __call__(self, langs: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Key, piece, first byte and end of every word, and the text that it stands in."""
        hashes, first, end, at = self.hasher(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        coded = langs.dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                          for name in coded.dictionary.to_pylist()], np.uint64)
        keys = mix(hashes + salts[np.asarray(coded.indices)][text]) >> np.uint64(1)
        passed = np.cumsum(self.breaks[raw_bytes(texts)[0]])
        return keys.astype(np.int64), passed[first] + text, first, end, text


def _strings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings between bytes ``first`` and ``end`` of ``data``."""
    ends = np.concatenate([[0], np.cumsum(end - first)])
    chars = data[np.repeat(first - ends[:-1], end - first) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(chars)])


def _source(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        langs, texts = batch.columns
        for first, end in slices(texts, SLICE):
            yield langs.slice(first, end - first), texts.slice(first, end - first)
        release_memory()


def word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, word, key and n for every word, and a row with the word '' for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for langs, texts in _parts(batches):
            keys, _, first, end, text = words(langs, texts)
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            data = ASCII_LOWER[raw_bytes(texts)[0]]
            names = ["lang", "word", "key", "n"]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[at])), _strings(data, first[at], end[at]),
                                              pa.array(found), pa.array(n)], names=names)
            in_text = np.bincount(text, minlength=len(texts))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int64)),
                                              pa.array(in_text)], names=names)

    counted = _source(docs, text_col, lang_col).mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def frequent_phrases(words: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """One pointer to each distinct column of ``words`` whose weights add up to ``least``, and that sum.

    A multikey three-way quicksort: all parts are split at once by the word
    in the middle of each, and parts below ``least`` are given up.
    """
    depths, n = words.shape
    order, part, depth = np.arange(n), np.zeros(n, np.int64), np.zeros(1, np.int64)
    pointers, sums = [order[:0]], [weights[:0]]
    while len(order):
        sizes = np.bincount(part)
        first = np.cumsum(sizes) - sizes
        word = words[depth[part], order]
        pivot = word[first + sizes // 2][part]
        side = (word >= pivot).astype(np.int64) + (word > pivot)
        split = part * 3 + side
        counts = np.bincount(split, minlength=3 * len(sizes))
        begin = np.cumsum(counts) - counts
        # Each element moves behind those of its part and side that stand before it.
        place = np.empty(len(order), np.int64)
        for s in range(3):
            chosen = np.flatnonzero(side == s)
            rank = np.arange(len(chosen))
            own = counts[s::3]
            place[chosen] = begin[split[chosen]] + rank - (np.cumsum(own) - own)[part[chosen]]
        moved = np.empty_like(order)
        moved[place] = order
        kept = counts > 0
        total = np.zeros(len(counts), weights.dtype)
        total[kept] = np.add.reduceat(weights[moved], begin[kept])
        deeper = np.repeat(depth, 3)
        deeper[1::3] += 1
        done = (deeper == depths) & (total >= least)
        pointers.append(moved[begin[done]])
        sums.append(total[done])
        goes_on = (deeper < depths) & (total >= least)
        order = moved[np.repeat(goes_on, counts)]
        part = np.repeat(np.arange(goes_on.sum()), counts[goes_on])
        depth = deeper[goes_on]
    return np.concatenate(pointers), np.concatenate(sums)


def _distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where distinct pairs of small numbers first stand, the number of each pair, and how many equal it."""
    pairs = first * (second.max(initial=0) + 1) + second
    _, at, number, n = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
    return at, number, n


def _hash(words: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(words[0]), np.uint64)
    for word in words:
        out = mix(out + word.astype(np.uint64))
    return out


def _bits(slots: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits with those of all ``slot`` set; its size does not depend on their number."""
    words = (slots.groupBy(F.expr("int(slot div 64)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow())
    table = np.zeros(BITS // 64, np.int64)
    table[np.asarray(words["word"])] = np.asarray(words["bits"])
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


class PhraseCounter:
    """Counts the phrases of a number of words that occur ``least`` times and are made of frequent ``words``."""

    def __init__(self, source: DataFrame, words: DataFrame, n_words: int, least: int, most_words: int):
        known = words.count()
        cut = words.approxQuantile("n", [1 - most_words / known], most_words / known / 4)[0] if known > most_words else 0
        keys = np.sort(np.asarray(words.where(F.col("n") > cut).select("key").toArrow()["key"]).astype(np.int64))
        self.source, self.least, self.complete = source, least, known <= most_words
        self.numbers = source.sparkSession.sparkContext.broadcast(keys)
        self.groups = n_words // WORDS_PER_GROUP + 1

    def count(self, size: int, shorter: DataFrame | None = None) -> DataFrame:
        """Keys ``w1``, ``w2``, ... of each phrase of ``size`` words and its count ``a``.

        Phrases of three words need ``shorter``, the result for two: only places
        where both pairs are among them are routed.
        """
        numbers, complete, groups, least = self.numbers, self.complete, self.groups, self.least
        frequent = None if shorter is None else self.source.sparkSession.sparkContext.broadcast(np.packbits(_bits(shorter)))
        names = [f"w{i + 1}" for i in range(size)]

        def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cut_words, table = Words(), np.append(numbers.value, -1)
            for langs, texts in _parts(batches):
                key, piece, *_ = cut_words(langs, texts)
                place = np.searchsorted(table[:-1], key)
                # A frequent word goes by its place in the table from 1 on, a rare one by 0, an unknown one by its negated key.
                word = np.where(table[place] == key, place + 1, 0 if complete else ~key)
                local = np.unique(word, return_inverse=True)[1]
                begins = (word[:-1] != 0) & (word[1:] != 0) & (piece[:-1] == piece[1:])
                if frequent is not None:
                    slot = (_hash([word[:-1], word[1:]]) % np.uint64(BITS)).astype(np.int64)
                    begins &= frequent.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1
                    begins = begins[:-1] & begins[1:]
                starts = np.flatnonzero(begins)
                at, number, n = _distinct(local[starts], local[starts + 1])
                if size == 3:
                    at, _, n = _distinct(number, local[starts + 2])
                found = [word[starts[at] + i] for i in range(size)]
                route = (_hash(found) % np.uint64(groups)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (route, *found, n))), names=["route", *names, "n"])
                release_memory()

        def sort(rows: pa.Table) -> pa.Table:
            found = np.stack([np.asarray(rows[c]) for c in names])
            at, a = frequent_phrases(found, np.asarray(rows["n"]), least)
            found = found[:, at]
            slot = (_hash(list(found)) % np.uint64(BITS)).astype(np.int64)
            keys = np.where(found > 0, np.append(numbers.value, 0)[np.maximum(found, 1) - 1], ~found)
            release_memory()
            return pa.table(list(map(pa.array, (*keys, a, slot))), names=[*names, "a", "slot"])

        columns = ", ".join(f"{c} long" for c in names)
        return (self.source.mapInArrow(suffixes, f"route long, {columns}, n long")
                .groupBy("route").applyInArrow(sort, f"{columns}, a long, slot long"))


def _score(l: str, r: str) -> Column:
    """1,000,000 a² / (l r), rounded down; exact for counts of up to 15 digits."""
    return F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
                  f" div (cast({l} as decimal(15,0)) * cast({r} as decimal(15,0)))")


def collocations(docs: DataFrame, least: int = 10, top: int = 2_000, covered: int = 50, text_col: str = "text",
                 lang_col: str = "lang", most_words: int = MOST_WORDS) -> DataFrame:
    """Each language's ``top`` phrases by score, with their counts.

    A phrase cut in two parts scores 1,000,000 a² / (l r), where a, l and r
    count the phrase and its parts; its lowest-scoring cut holds.  Phrases of
    two words are left out if a phrase of three that holds them occurs at
    least ``covered`` times for 100 occurrences of theirs.  Of equal scores the
    more frequent phrase comes first, then the smaller in byte order.
    """
    counted = stored(word_counts(docs, text_col, lang_col).where((F.col("n") >= least) | (F.col("word") == "")), "word_counts")
    totals = counted.where("word = ''").select("lang", F.col("n").alias("n_words"))
    words = counted.where("word != ''").where(F.col("n") >= least)
    n_words = totals.agg(F.sum("n_words")).first()[0] or 0
    counter = PhraseCounter(_source(docs, text_col, lang_col), words, n_words, least, most_words)
    pairs = stored(counter.count(2), "pair_counts")
    triples = stored(counter.count(3, pairs), "triple_counts").drop("slot")
    part = lambda name, first, second: pairs.select(F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(name))
    inside = (triples.select("a", F.inline(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))))
              .groupBy("w1", "w2").agg(F.max("a").alias("longer")))
    free = pairs.join(inside, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer", "slot")
    triples = triples.join(part("f12", "w1", "w2"), ["w1", "w2"]).join(part("f23", "w2", "w3"), ["w2", "w3"])
    found = free.select("w1", "w2", F.lit(None).cast("long").alias("w3"), "a", F.lit(None).cast("long").alias("f12"),
                         F.lit(None).cast("long").alias("f23")).unionByName(triples)
    named = lambda i: words.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"f{i}"),
                                   *([F.col("lang")] if i == 1 else []))
    found = found.join(named(1), "w1").join(named(2), "w2").join(named(3), "w3", "left")
    cut = lambda k, l, r: F.struct(_score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    best = F.when(F.col("w3").isNull(), cut(1, "f1", "f2")).otherwise(F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")))
    scored = found.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", best.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return (ranked.join(F.broadcast(totals) if totals.count() < 100_000 else totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    F.col("n_words").alias("n"), F.col("score").cast("long").alias("score")))
