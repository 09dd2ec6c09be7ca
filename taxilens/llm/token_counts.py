"""Token counts of whole texts; huge texts are encoded in overlapping chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from taxilens.llm.texts import map_texts, raw_bytes
from taxilens.llm.word_encoder import word_encoder

#: Characters of a chunk and of the part that neighbouring chunks share at first.
CHUNK = 32_768
OVERLAP = 256


def _token_starts(tokenizer, text: str, first: int, end: int) -> np.ndarray:
    """Where in ``text`` each token of the chunk from ``first`` to ``end`` starts."""
    offsets = tokenizer.encode(text[first:end], add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + first


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoding at most about ``chunk`` characters at once.

    Neighbouring chunks share ``overlap`` characters.  They are joined at the
    last place in them where both start a token right after white space.
    Such a place is stable: the tokenizer drops white space and joins nothing
    across it, so no token behind the place depends on text before it.  If
    the shared part has no such place, it is widened; if even a whole chunk
    has none, the chunk grows.
    """
    total, begin, size = 0, 0, chunk
    while begin + size < len(text):
        end = begin + size
        starts = _token_starts(tokenizer, text, begin, end)
        shared, joint = overlap, None
        while joint is None and shared < size:
            again = _token_starts(tokenizer, text, end - shared, min(end + shared, len(text)))
            common = np.intersect1d(starts, again)
            joint = next((p for p in common[::-1].tolist() if p > begin and text[p - 1] in " \n"), None)
            shared *= 2
        if joint is None:
            size *= 2
            continue
        total += int(np.searchsorted(starts, joint))
        begin, size = joint, chunk
    return total + len(tokenizer.encode(text[begin:], add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per document: ``n_bytes`` of UTF-8, ``n_tokens`` and whether these exceed ``limit``.

    Counts are those of the ``tokenizers`` library for the whole text, without
    added special tokens.  The tokenizer must drop white space; texts of more
    than ``chunk`` characters are encoded in chunks (``count_in_chunks``).

    A null text counts as empty and has no tokens.  Every row gives a row, also
    repeated ones and those without an id.  Other columns are not read.
    """
    def start():
        encoder = word_encoder(tokenizer_path, False)

        def count(texts: pa.Array) -> list[pa.Array]:
            long = np.asarray(pc.greater(pc.utf8_length(texts), chunk))
            ends = encoder.encode(pc.if_else(pa.array(long), "", texts))[1]
            counts = np.diff(ends)
            for i in np.flatnonzero(long).tolist():
                counts[i] = count_in_chunks(encoder.tokenizer, texts[i].as_py(), chunk, overlap)
            return [pa.array(np.diff(raw_bytes(texts)[1])), pa.array(counts), pa.array(counts > limit)]

        return count

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long, over_limit boolean", start)
