"""Token ids of whole texts, with each distinct word encoded once per worker.

A tokenizer of the ``tokenizers`` library first splits a text by a pattern
that keeps letters, marks and white space apart, then encodes each piece on
its own.  So a text may be cut before any single space between two visible
characters, and between a letter and the marks behind it, without changing
its ids.  Natural text repeats most of its words; looking
them up is several times faster than encoding them again.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxilens.llm.texts import kept

#: Words remembered per worker; when full, the memory starts anew.
MOST_WORDS = 750_000

_SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space or line break that does not stand between two visible characters.
_LOOSE_SPACE = f"^[ \n]|[ \n]$|[ \n][{_SPACES}]|[{_SPACES}][ \n]"
_CUT = re.compile(r"(?<=\S)(?= \S)")

#: ASCII marks that are a piece of their own behind letters and digits; an apostrophe may not be.
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


def byte_characters() -> list[str]:
    """The visible character by which byte-level tokenizers show each byte.

    Visible Latin-1 characters stand for themselves; the others get the
    characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


def word_encoder(path: str, space_matters: bool = True) -> "WordEncoder":
    """The worker's encoder for the tokenizer at ``path``; it remembers words between tasks."""
    def load() -> WordEncoder:
        from tokenizers import Tokenizer

        return WordEncoder(Tokenizer.from_file(path), space_matters)

    return kept(("words", path, space_matters), load)


def gather(pool: np.ndarray, begins: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``pool`` at ``places`` in a row, and where each begins; run i begins at ``begins[i]``."""
    first = begins[places]
    counts = begins[places + 1] - first
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(first - ends[:-1], counts)
    at += np.arange(ends[-1])
    return pool[at], ends


def _strings(texts: pa.Array) -> list[str]:
    """``texts.to_pylist()``, several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _offsets(lists: pa.Array) -> np.ndarray:
    at = np.asarray(lists.offsets).astype(np.int64)
    return at - at[0]


class WordEncoder:
    """Encodes arrays of texts as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    ``space_matters`` says that a word's ids depend on a space before it; set
    it to False for tokenizers that drop white space.
    """

    def __init__(self, tokenizer, space_matters: bool = True):
        self.tokenizer = tokenizer
        self.space_matters = space_matters
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()
                   if t.special and not t.normalized]
        self.mark = special[0] if special else None
        plain = tokenizer.normalizer is None and type(tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        #: For such tokenizers a word of letters is one piece, which the model can encode directly.
        self.characters = dict(enumerate(byte_characters())) if plain and space_matters else None
        self._forget()

    def _forget(self) -> None:
        #: A word's place in ``begins``; a word without a space before it has the key ``(word,)``.
        self.known: dict[str | tuple[str], int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of short texts and how many each has.

        Texts are encoded together with a special token between them, which
        separates texts for the tokenizer and shows where each one's ids end.
        """
        if self.mark is None or any(self.mark in t for t in texts):
            codes = [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return (np.array([i for ids in codes for i in ids], np.uint32),
                    np.fromiter(map(len, codes), np.int64, len(codes)))
        joined = self.tokenizer.encode_batch_fast([self.mark.join([*texts, ""])], add_special_tokens=False)
        ids = np.array(joined[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.tokenizer.token_to_id(self.mark))
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_new`` for words of letters only, perhaps with a space before them."""
        model, characters = self.tokenizer.model, self.characters
        shown = "\n".join(words).encode().decode("latin-1").translate(characters).split(characters[10])
        codes = [[token.id for token in model.tokenize(w)] for w in shown]
        return (np.fromiter(chain.from_iterable(codes), np.uint32),
                np.fromiter(map(len, codes), np.int64, len(codes)))

    def _places(self, words: list) -> np.ndarray:
        """Where ``begins`` holds each word, after encoding the words not yet known."""
        new = list(dict.fromkeys(w for w in words if w not in self.known))
        pools, sizes, space = [self.pool], [], " " if self.space_matters else ""
        if self.characters:
            new.sort(key=lambda w: not (w[0] if isinstance(w, tuple) else w).isalpha())
        for first in range(0, len(new), 2_000):
            part = [w[0] if isinstance(w, tuple) else space + w for w in new[first:first + 2_000]]
            letters = self.characters and all(w.lstrip(" ").isalpha() for w in part)
            ids, counts = self._encode_letters(part) if letters else self._encode_new(part)
            pools.append(ids)
            sizes.append(counts)
        if new:
            self.known.update(zip(new, range(len(self.begins) - 1, len(self.begins) + len(new))))
            self.pool = np.concatenate(pools)
            self.begins = np.concatenate(
                [self.begins, self.begins[-1] + np.cumsum(np.concatenate(sizes))])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _words(self, words: pa.Array, after_space: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and where each word's ids begin."""
        stems = pc.ascii_rtrim(words, characters=_MARKS)
        stems = pc.if_else(pc.utf8_is_alnum(stems), stems, words)
        if self.tokenizer.normalizer:
            # "İ" becomes "i" and a dot of its own, which the tokenizer reads together with the marks.
            last = pc.utf8_slice_codeunits(stems, -1)
            odd = [c for c in pc.unique(last).to_pylist()
                   if c and not self.tokenizer.normalizer.normalize_str(c)[-1:].isalnum()]
            stems = pc.if_else(pc.is_in(last, pa.array(odd, words.type)), words, stems)
        marks = np.asarray(pc.subtract(pc.binary_length(words), pc.binary_length(stems)))
        marked = np.flatnonzero(marks)
        tails = [(w[-n:],) for w, n in zip(_strings(words.take(pa.array(marked))), marks[marked].tolist())]
        names = _strings(stems)
        places = np.full((len(words), 2), self._places([("",)])[0])
        places[:, 0] = self._places(names if after_space else [(w,) for w in names])
        places[marked, 1] = self._places(tails)
        ids, begins = self._gather(places.ravel())
        return ids, begins[::2]

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places`` in a row, and where each word's ids begin."""
        return gather(self.pool, self.begins, places)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids begin (and the last end)."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if len(self.known) > MOST_WORDS or len(self.pool) > 8 * MOST_WORDS:
            self._forget()
        if self.space_matters:
            loose = np.asarray(pc.match_substring_regex(texts, _LOOSE_SPACE))
            lines = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), "\n")
        else:
            loose = np.zeros(len(texts), bool)
            lines = pc.split_pattern(pc.replace_substring(texts, "\n", " "), "\n")
        line_at = _offsets(lines)
        words = pc.split_pattern(lines.flatten(), " ")
        at = _offsets(words)
        coded = words.flatten().dictionary_encode()
        code = np.asarray(coded.indices).astype(np.int64)
        pool, begins = self._words(coded.dictionary, True)
        if self.space_matters:
            # A line's first word has no space before it, and a line break before it unless it begins a text.
            firsts, which = np.unique(code[at[:-1]], return_inverse=True)
            more, more_begins = self._words(coded.dictionary.take(pa.array(firsts)), False)
            code[at[:-1]] = len(begins) - 1 + which
            begins = np.concatenate([begins[:-1], more_begins + len(pool)])
            pool = np.concatenate([pool, more])
            breaks = np.setdiff1d(np.arange(1, len(at) - 1), line_at)
            line_break = self._gather(self._places([("\n",)]))[0]
            code = np.insert(code, at[breaks], len(begins) - 1)
            begins = np.append(begins, begins[-1] + len(line_break))
            pool = np.concatenate([pool, line_break])
            at = at + np.searchsorted(breaks, np.arange(len(at)))
        ids, ends = gather(pool, begins, code)
        offsets = ends[at[line_at]]
        return self._with_loose(texts, loose, ids, offsets) if loose.any() else (ids, offsets)

    def _with_loose(self, texts: pa.Array, loose: np.ndarray, ids: np.ndarray,
                    offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of texts with irregular spaces, cut only where that is safe, in their places."""
        parts = np.split(ids, offsets[1:-1])
        for i in np.flatnonzero(loose).tolist():
            first, *rest = _CUT.split(texts[i].as_py())
            parts[i] = self._gather(self._places([(first,), *[w[1:] for w in rest]]))[0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
