"""Licence scans: fuzzy search for short notices by exact seeds and bounded-error matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxilens.llm.texts import ASCII_LOWER, map_texts, raw_bytes


@dataclass(frozen=True)
class Notice:
    """A phrase in lower case, its label, and how many characters may differ."""

    phrase: str
    label: str
    errors: int = 0


#: Phrases that name a licence or reserve rights.  Longer ones tolerate typing and OCR errors.
NOTICES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 1),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("public domain", "public-domain", 1),
    Notice("mit license", "mit"),
    Notice("apache license", "apache", 1),
    Notice("bsd license", "bsd"),
    Notice("mozilla public license", "mpl", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)

#: ASCII letters and digits and all other characters beyond ASCII make words.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

MATCH = "array<struct<phrase: string, label: string, first_word: long, errors: int, text: string>>"


def seeds(notice: Notice) -> list[tuple[int, str]]:
    """The phrase in one piece more than it may have errors, each with its place.

    Wherever the phrase stands with so few errors, one piece stands unharmed.
    """
    n = notice.errors + 1
    cuts = [len(notice.phrase) * i // n for i in range(n + 1)]
    return [(a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds notices in a text of lower-case words with single spaces between and around them."""

    def __init__(self, notices: tuple[Notice, ...]):
        import regex

        self.notices = [(n, seeds(n), regex.compile(f"(?b)(?<= )(?:{regex.escape(n.phrase)}){{e<={n.errors}}}(?= )"))
                        for n in notices]

    def __call__(self, text: str) -> list[dict]:
        """Every place of every notice: exact ones, and others within the allowed errors."""
        found = []
        for notice, pieces, pattern in self.notices:
            phrase, size, slack = notice.phrase, len(notice.phrase), notice.errors
            exact, near = set(), []
            for place, piece in pieces:
                at = text.find(piece)
                while at >= 0:
                    begin = at - place
                    if begin > 0 and text.startswith(phrase, begin) and text[begin - 1] == " " \
                            and text[begin + size:begin + size + 1] == " ":
                        exact.add(begin)
                    elif slack:
                        near.append(begin)
                    at = text.find(piece, at + 1)
            spans = [(begin, begin + size, 0) for begin in exact]
            reached = 0
            for begin in sorted(near):
                if begin < reached or any(begin + d in exact for d in range(-slack, slack + 1)):
                    continue
                window = text[max(0, begin - slack - 1):begin + size + slack + 1]
                match = pattern.search(window)
                if match and match.end() - match.start() >= size - slack:
                    a = max(0, begin - slack - 1) + match.start()
                    b = a + match.end() - match.start()
                    if not any(a < e + size and e < b for e in exact):
                        spans.append((a, b, sum(match.fuzzy_counts)))
                        reached = b
            found += [{"phrase": phrase, "label": notice.label, "begin": a, "errors": e, "text": text[a:b]}
                      for a, b, e in spans]
        found.sort(key=lambda f: (f["begin"], f["phrase"]))
        words, seen = 0, 1
        for match in found:
            begin = match.pop("begin")
            words += text.count(" ", seen, begin)
            seen = begin
            match["first_word"] = words
        return found


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words`` and ``matches``, every place where a notice stands.

    A match has the notice's ``phrase`` and ``label``, the number of its
    ``first_word`` (from 0), its ``errors`` (inserted, missing or changed
    characters) and the ``text`` found, as lower-case words.  Each notice is cut
    into one piece more than its allowed errors; exact hits of a piece are
    checked by matching with bounded errors around them.

    Case (A-Z) and everything between words are ignored.  A null text counts
    as empty, and such texts have no words and no matches.  Every row gives a
    row.  Other columns are not read.
    """
    plain = ASCII_LOWER.copy()
    plain[[b for b in SEPARATORS if not 65 <= b <= 90]] = 32
    table = plain.tobytes()

    def start():
        find = NoticeFinder(notices)

        def scan(texts: pa.Array) -> list[pa.Array]:
            data, at = raw_bytes(texts)
            whole = data.tobytes().translate(table)
            counts, matches = [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                words = whole[a:b].split()
                counts.append(len(words))
                matches.append(find(f" {b' '.join(words).decode()} ") if words else [])
            kind = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()),
                                       ("first_word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())]))
            return [pa.array(np.array(counts, np.int64)), pa.array(matches, kind)]

        return scan

    return map_texts(docs, id_col, text_col, f"n_words long, matches {MATCH}", start)
