"""Token alignment against a plain walk over each text's tokens."""

import hashlib
import os
from collections import Counter

import pytest

from taxilens.llm import alignment
from taxilens.llm.alignment import align_tokens

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Texts made up for this test, with white space, scripts and special strings that are easy to get wrong.
TEXTS = [
    "The cab waits.", "  two  spaces ", " lead", "tail ", "\n\nlines\n more\n", "", None, " ", "\t", "x",
    "<s> a </s> <|endoftext|>b <unk>", "▁odd", "a ▁ b", "naïve café 100.50$", "出租车在机场等候。司机获取数据，然后出发！",
    "タクシーは空港で待っています。", "택시 공항", "it's they'll 'tis ''s", "a b 　 c d", "\x1c x\x00y \x85",
    "emoji 🚕🚖 é", "İstanbul'DA. GELDİ.", "The cab waits.", "x" * 300, "ab 12 " * 200, "数据获取" * 150,
    "one,two;three." * 60, "word\nline " * 90, "\n" * 150, " " * 170, "'s" * 120,
]


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=B)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rows = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i)))
             for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, now, at_a, at_b, b = [], ([], []), 0, 0, list(b)
        for i, x in a:
            now[0].append(i)
            at_a += len(x)
            while b and at_b < at_a:
                j, y = b.pop(0)
                now[1].append(j)
                at_b += len(y)
            if at_a == at_b:
                groups.append(now)
                now = ([], [])
        rows.append(groups)
    counts = Counter((g[0][-1], g[1][-1]) for groups in rows for g in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for groups in rows:
        links = [(g[0][-1], g[1][-1]) for g in groups]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return out


@pytest.mark.parametrize("chunk, most_pairs, rounds", [(100_000, 1_000_000, 1), (64, 50, 2), (7, 5, 7)])
def test_equals_a_plain_walk(spark, monkeypatch, chunk, most_pairs, rounds):
    if rounds > 2:
        monkeypatch.setattr(alignment, "FAN_IN", 3)
        monkeypatch.setattr(alignment, "ROUNDS", rounds)
    docs = spark.createDataFrame([(i, t, "odd") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")
    found = align_tokens(docs, A, B, chunk=chunk, most_pairs=most_pairs)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    rows = {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}
    assert [rows[i] for i in range(len(TEXTS))] == expected(TEXTS)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a cab"), (1, "a cab"), (None, "x " * 50), (None, None)], "doc_id long, text string")
    rows = align_tokens(docs, A, B, chunk=20, most_pairs=1).collect()
    assert sorted(r.n_groups for r in rows) == [0, 2, 2, 51]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0
