"""Operators on documents: hand-made odd rows, and brute-force versions on small texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxilens.llm.exact_dedup import exact_duplicates
from taxilens.llm.language_id import BUCKETS, LanguageModel, _grams, identify_languages, train_languages
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.llm.notices import find_notices
from taxilens.llm.packing import pack
from taxilens.llm.quality import score_quality, train_quality
from taxilens.llm.source_mixing import mix_sources, source_rates
from taxilens.llm.token_counts import count_tokens
from taxilens.llm.token_files import read_tokens, write_tokens

SCHEMA = "doc_id long, text string, lang string, source string, copy string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_texts() -> list[str | None]:
    """Made-up texts: random words, edited copies of some, and odd cases."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(30, 90))) for _ in range(40)]
    for text in list(texts[:12]):
        for _ in range(5):
            copy = text.split(" ")
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \n\t", "one", "One", "two words", "two  words", "!?", "a b\n\nc ", "日本語 テキスト",
            "x" * 5_000, "w " * 40_000, "it's <|endoftext|> here"]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_exact_duplicates_equal_a_dictionary(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    got = by_id(exact_duplicates(docs))
    assert len(got) == len(texts)
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert tuple(got[i])[1:] == (keep, len(ids), i == keep, hashlib.sha256(plain.encode()).hexdigest())


@pytest.mark.parametrize("size, similarity", [(3, (85, 100)), (5, (80, 100))])
@pytest.mark.parametrize("block", [2_000, 10])
def test_near_duplicates_equal_all_pairs(docs, texts, size, similarity, block, monkeypatch):
    monkeypatch.setattr("taxilens.llm.near_duplicates.BLOCK_DOCS", block)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and similarity[1] * len(a & b) >= similarity[0] * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = by_id(near_duplicates(docs, size, similarity))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_token_counts_equal_the_library_even_in_tiny_chunks(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORD_BPE)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for chunk, overlap in ((32_768, 256), (200, 4)):
        got = by_id(count_tokens(docs, WORD_BPE, 50, chunk=chunk, overlap=overlap))
        assert {i: r.n_tokens for i, r in got.items()} == want
        assert all(r.over_limit == (r.n_tokens > 50) for r in got.values())
        assert all(got[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))


def test_token_files_and_packing_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    write_tokens(docs, f"{scratch}/tokens", BYTE_BPE, 2)
    got, start = by_id(read_tokens(spark, f"{scratch}/tokens").select("doc_id", "ids", "start")), 0
    for i, ids in sorted(want.items()):
        assert (got[i].ids, got[i].start) == (ids, start)
        start += len(ids)

    pieces = sorted(pack(docs, BYTE_BPE, 2, 100).collect(), key=lambda p: (p.sequence_id, p.offset))
    rebuilt: dict[int, list[int]] = {}
    for place, piece in enumerate(pieces):
        before = pieces[place - 1] if place else None
        same = before is not None and before.sequence_id == piece.sequence_id
        assert piece.offset == (before.offset + before.length if same else 0)
        assert same or before is None or before.offset + before.length == 100
        assert piece.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece.ids))
        assert piece.start == len(rebuilt.setdefault(piece.doc_id, []))
        rebuilt[piece.doc_id] += piece.ids
    assert rebuilt == want


def test_notices_are_found_exactly_and_with_errors(spark):
    # Made-up notices, some with typing errors.
    rows = [(0, "Licensed under CC-BY 4.0, cc by."), (1, "the GNU General Publik License"), (2, None),
            (3, "All  Rights\nReserved"), (4, "small rights reserved"), (5, "éall rights reserved"), (6, "acc by")]
    got = by_id(find_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    found = {i: [(m.label, m.first_word, m.errors) for m in r.matches] for i, r in got.items()}
    assert found[0] == [("cc-by", 2, 0), ("cc-by", 6, 0)]
    assert found[1] == [("gpl", 2, 1)]
    assert (got[2].n_words, found[2]) == (0, [])
    assert found[3] == [("reserved", 0, 0)]
    assert all(m[2] > 0 for i in (4, 5) for m in found[i]) and found[6] == []


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.lpad("id", 6, "0")).alias("text"),
        F.when(F.col("id") % 10 == 0, None).otherwise("big").alias("source"), F.lit(1).alias("copy"))
    mixed = mix_sources(docs, {None: 0.5, "big": 0.5}).cache()
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] - 3_000) < 300 and abs(counts["big"] - 3_000) < 300
    assert mixed.exceptAll(mix_sources(docs, {None: 0.5, "big": 0.5})).isEmpty()
    rates = {r.source: r.rate for r in source_rates(docs, {None: 1.0}).collect()}
    assert rates == {None: pytest.approx(10), "big": 0}


def test_classifiers_learn_and_score_every_row(spark, docs, texts):
    # Made-up sentences in two invented languages; shouting marks low quality.
    pick = random.Random(5)
    rows = []
    for i in range(400):
        words = pick.choices(["the", "with", "then"] if i % 2 else ["der", "und", "nicht"], k=20)
        rows.append((i, " ".join(words).upper() + "!!" if i % 3 == 0 else " ".join(words),
                     "en" if i % 2 else "de", int(i % 3 != 0)))
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train, test = known.where("doc_id < 300"), known.where("doc_id >= 300")
    languages = train_languages(train)
    guessed = identify_languages(test, languages).join(test, "doc_id")
    assert guessed.where("lang_pred <> lang").count() == 0
    model = train_quality(train, train)
    assert score_quality(test, model).join(test, "doc_id").where("predicted <> quality").count() == 0

    odd = by_id(identify_languages(docs, languages))
    assert len(odd) == len(texts)
    assert all(odd[i].lang_pred == "und" for i, t in enumerate(texts) if not any(map(str.isalpha, t or "")))
    assert all(0 <= r.score <= 1 for r in [*odd.values(), *score_quality(docs, model).collect()])


def test_languages_are_scored_together_as_each_text_alone():
    pick = np.random.default_rng(6)
    model = LanguageModel(["de", "en", "fr"], np.log([0.5, 0.3, 0.2]), np.log(pick.uniform(0.1, 1, (BUCKETS, 3))))
    texts = ["ein Wort", "", "two words", "123", "été " * 5, "long text " * 30_000]
    languages, scores = model.predict(texts)
    for text, language, score in zip(texts, languages, scores):
        if not any(map(str.isalpha, text)):
            assert (language, score) == ("und", 0.0)
            continue
        counts = sum(np.bincount(grams, minlength=BUCKETS) for grams in _grams(text))
        logs = model.priors + counts @ model.log_probabilities
        assert language == model.languages[logs.argmax()]
        assert score == pytest.approx(1 / np.exp(logs - logs.max()).sum())


def test_pipeline_decides_about_each_row_on_its_own(spark, scratch):
    """Rows without an id, rows that repeat one, and different texts that share one; all made up."""
    pick = random.Random(8)
    good = lambda: " ".join(pick.choices(["river", "stone", "walks", "under", "green", "light"], k=60))
    bad = lambda: " ".join(pick.choices(["BUY", "NOW", "CHEAP", "CLICK"], k=60))
    schema = "doc_id long, text string"
    spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(200)], schema).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")

    def left(stage, rows):
        out = stage(spark, spark.createDataFrame(rows, schema), scratch)
        assert out.columns == ["doc_id", "text"]
        return Counter(map(tuple, out.collect()))

    a, b, c = good(), good(), good()
    junk = bad()
    assert left(corpus_pipeline.keep_quality, [(None, junk), (None, a), (1, junk), (1, b)]) == Counter(
        [(None, a), (1, b)])
    rows = [(9, a), (3, a), (3, b), (4, b), (4, b), (None, c), (None, c)]
    assert left(corpus_pipeline.drop_exact_duplicates, rows) == Counter([(3, a), (3, b), (None, c)])
    near = [(i, text + " end" * (n % 2)) for n, (i, text) in enumerate(rows)]
    kept = left(corpus_pipeline.drop_near_duplicates, near)
    assert Counter((i, text.replace(" end", "")) for i, text in kept.elements()) == Counter(
        [(3, a), (3, b), (None, c)])


def test_empty_tables_give_empty_results(nothing, docs):
    model = train_languages(nothing)
    results = [exact_duplicates(nothing), near_duplicates(nothing), count_tokens(nothing, WORD_BPE),
               pack(nothing, BYTE_BPE, 1), find_notices(nothing), mix_sources(nothing),
               identify_languages(nothing, model)]
    assert all(r.count() == 0 for r in results)
    unlabelled = nothing.withColumn("quality", F.lit(1))
    assert {r.score for r in score_quality(docs, train_quality(docs, unlabelled)).collect()} == {0.5}
