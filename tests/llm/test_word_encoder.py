"""Word-by-word encoding against the tokenizers library, for every letter and digit."""

import os
import sys

import numpy as np
import pyarrow as pa
import pytest

from taxilens.llm.word_encoder import word_encoder


@pytest.mark.parametrize("name, space_matters", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
@pytest.mark.parametrize("text", ["GELD{}.", "ANKARA {}, a"])
def test_every_letter_before_a_mark(name, space_matters, text):
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), space_matters)
    texts = [text.format(c) for c in map(chr, range(sys.maxunicode)) if c.isalnum()]
    ids, at = encoder.encode(pa.array(texts))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert np.diff(at).tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_turkish_capitals():
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), False)
    assert np.diff(encoder.encode(pa.array(["GELDİ.", "ANKARA ŞEHRİ."]))[1]).tolist() == [5, 7]
