"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE (A, a ``tokenizers`` file) and a SentencePiece model (B) cut
a text at different places.  Where both end a token at the same byte, a group
of tokens ends that covers the same bytes in both, and the last A and B token
of the group are linked.

A long text is cut into chunks of bytes that tasks encode on their own.  What
a task knows about its chunk is a fragment: the tokens before the first place
where both tokenizers end one (still open to the left), the groups closed in
between, and the tokens behind the last such place (still open to the right).
Two neighbouring fragments compose into one, and in which order neighbours are
composed makes no difference, so the fragments of a text meet in a tree.

A text that is null, empty or not given back byte for byte by either
tokenizer has no tokens.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.stored import stored
from taxilens.llm.texts import kept, map_texts, raw_bytes, release_memory, runs
from taxilens.llm.word_encoder import byte_characters, gather

#: Characters of a chunk of a long text.
CHUNK = 32_768
#: Fragments composed by one task of a round.  Two rounds suffice for the longest text that a column can hold.
FAN_IN, ROUNDS = 256, 2
#: Pairs of ids, the most frequent ones, whose counts every task gets: 16 MB.  The others are joined.
MOST_PAIRS = 1_000_000
#: Bytes of text that a task aligns at once.
SLICE = 1 << 20
#: Words that a worker remembers; when full, the memory starts anew.
MOST_WORDS = 250_000
#: Links that a task looks up at once.
LINKS_AT_ONCE = 500_000

_SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A space that is not followed by a visible character, or stands behind another white one.
_LOOSE_SPACE = f" $| [{_SPACES}]|[{_SPACES}] "
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
#: Places where no A token goes on: before white space, and between a letter or digit and a mark.
_A_ENDS = re.compile(r"(?<=\S)(?=\s)|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣])(?=[.,;:!?。，、；：！？])")


class Tokens(NamedTuple):
    """Token ids in order and the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray

    def part(self, first: int, end: int | None) -> "Tokens":
        return Tokens(self.ids[first:end], self.ends[first:end])

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(*(np.concatenate(x) for x in zip(self, other)))


class Encoded(NamedTuple):
    """What one tokenizer made of all pieces seen so far: piece i has the ids from ``begins[i]`` on."""

    ids: np.ndarray
    begins: np.ndarray
    changed: np.ndarray

    def of(self, places: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of texts made of pieces, where each text's ids begin (and the last end), and which texts they change."""
        ids, ends = gather(self.ids, self.begins, places)
        changed = np.concatenate([[0], np.cumsum(self.changed[places])])
        return ids, ends[at], changed[at[1:]] > changed[at[:-1]]


_NOTHING = Encoded(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool))


class Vocabulary:
    """A tokenizer's way to encode pieces of running text, and the bytes of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self.encode, self.tokens = encode, pa.array(token_bytes)
        self.lengths = np.array([len(b) for b in token_bytes])

    def add(self, known: Encoded, pieces: list[str]) -> Encoded:
        """``known`` with further pieces behind the others."""
        codes = self.encode(pieces)
        ids = np.fromiter(chain.from_iterable(codes), np.int32)
        ends = np.cumsum(np.fromiter(map(len, codes), np.int64, len(codes)))
        data, at = raw_bytes(self.tokens.take(pa.array(ids)))
        ours, begins = data.tobytes(), [0, *at[ends].tolist()]
        changed = [ours[i:j] != p.encode() for i, j, p in zip(begins, begins[1:], pieces)]
        return Encoded(np.concatenate([known.ids, ids]), np.concatenate([known.begins, known.begins[-1] + ends]),
                       np.concatenate([known.changed, changed]))


class Aligner:
    """Both tokenizers of a worker, which encode texts word by word and each distinct word once.

    A text may be cut before a single space between visible characters, since
    neither tokenizer joins anything across such a place.
    """

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        tokenizer, model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
        tokenizer.encode_special_tokens = True
        byte = {c: i for i, c in enumerate(byte_characters())}
        entries = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        shown = [p.replace("▁", " ") for p in pieces]
        if any(" " in p.lstrip(" ") or "\n" in p for p in shown):
            raise ValueError(f"{b_path} has pieces that go on behind a space or line break")
        #: Neighbouring characters within pieces: between any others, no B token goes on.
        self.joined = {p[i:i + 2] for p in shown for i in range(len(p) - 1)}

        def encode_a(words: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        def encode_b(words: list[str]) -> list[list[int]]:
            # The model adds a space.  Other pieces come behind a line break, which is one token and changes nothing.
            plain = [w[:1] == " " and w[1:2].strip() != "" for w in words]
            codes = model.encode([w[1:] if p else "\n" + w for p, w in zip(plain, words)], num_threads=1)
            return [ids if p else ids[2:] for p, ids in zip(plain, codes)]

        self.a = Vocabulary(encode_a, [bytes(byte.get(c, 0) for c in e) for e in entries])
        self.b = Vocabulary(encode_b, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else s.encode()
                                       for i, (p, s) in enumerate(zip(pieces, shown))])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_a = self.known_b = _NOTHING

    def _places(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece, after encoding those not yet known."""
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = list(dict.fromkeys(map(pieces.__getitem__, missing.tolist())))
            self.known_a, self.known_b = self.a.add(self.known_a, new), self.b.add(self.known_b, new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            places[missing] = [self.known[pieces[i]] for i in missing.tolist()]
        return places

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts in order, and where each text's pieces begin (and the last end)."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        loose = np.asarray(pc.match_substring_regex(texts, _LOOSE_SPACE))
        lists = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
        at = np.asarray(lists.offsets).astype(np.int64)
        at -= at[0]
        words = lists.flatten()
        coded = words.dictionary_encode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ").to_numpy(zero_copy_only=False).tolist()
        places = self._places(spaced)[np.asarray(coded.indices)]
        # A text's first word has no space before it; most texts begin with a space, so it is empty.
        places[at[:-1]] = self._places(words.take(pa.array(at[:-1])).to_pylist())
        if loose.any():
            parts = np.split(places, at[1:-1])
            for i in np.flatnonzero(loose).tolist():
                parts[i] = self._places(_BEFORE_WORD.split(texts[i].as_py()))
            places, at = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return places, at


@lru_cache(maxsize=1)
def _marked_ids(n: int) -> pa.Array:
    """The numbers below ``n``, each with the mark behind it: first all with ",", then with "|", then with ";"."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)])


def group_text(a: Tokens, b: Tokens, a_last: np.ndarray, b_last: np.ndarray) -> pa.Array:
    """Each token with its mark, in the order of groups; ``*_last`` says which tokens end a group's half."""
    group_a = np.cumsum(a_last) - a_last
    group_b = np.cumsum(b_last) - b_last
    b_ends = np.concatenate([[0], np.flatnonzero(b_last) + 1])
    a_ends = np.flatnonzero(a_last) + 1
    n = 1 << max(16, int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length())
    named = np.empty(len(a.ids) + len(b.ids), np.int64)
    named[np.arange(len(a.ids)) + b_ends[group_a]] = a.ids + a_last * n
    named[np.arange(len(b.ids)) + a_ends[group_b]] = b.ids + b_last * (2 * n)
    return _marked_ids(n).take(pa.array(named))


def aligner(a_path: str, b_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files; it remembers words between tasks."""
    return kept(("alignment", a_path, b_path), lambda: Aligner(a_path, b_path))


def common_ends(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Which A and which B tokens end at a byte where the other tokenizer ends one too."""
    return np.isin(a.ends, b.ends, assume_unique=True), np.isin(b.ends, a.ends, assume_unique=True)


class Fragment(NamedTuple):
    """What is known of a run of bytes: open tokens, closed groups, open tokens.

    Without a common end, ``closed`` is None and ``left`` has all tokens.
    Otherwise the tokens of ``left`` run up to the first common end.
    """

    left: tuple[Tokens, Tokens]
    closed: tuple[bytes, np.ndarray, np.ndarray] | None
    right: tuple[Tokens, Tokens]


_NONE = Tokens(np.zeros(0, np.int32), np.zeros(0, np.int64))


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of neighbouring tokens, which may begin and end at different bytes."""
    a_last, b_last = common_ends(a, b)
    if not a_last.any():
        return Fragment((a, b), None, (_NONE, _NONE))
    (a1, *_, a2), (b1, *_, b2) = (np.flatnonzero(x)[[0, -1]] + 1 for x in (a_last, b_last))
    inner_a, inner_b, a_ends, b_ends = a.part(a1, a2), b.part(b1, b2), a_last[a1:a2], b_last[b1:b2]
    text = raw_bytes(group_text(inner_a, inner_b, a_ends, b_ends))[0].tobytes()
    return Fragment((a.part(0, a1), b.part(0, b1)), (text, inner_a.ids[a_ends], inner_b.ids[b_ends]),
                    (a.part(a2, None), b.part(b2, None)))


def compose(first: Fragment, second: Fragment) -> Fragment:
    """The fragment of two neighbouring runs of bytes; associative."""
    behind = first.left if first.closed is None else first.right
    middle = fragment(behind[0] + second.left[0], behind[1] + second.left[1])
    right = middle.right if second.closed is None else second.right
    if first.closed is None:
        closed = [middle.closed, second.closed]
        left = middle.left
    elif middle.closed is None:
        # Without a common end of its own, the middle is still open, and so is the second run.
        return Fragment(first.left, first.closed, middle.left)
    else:
        closed, left = [first.closed, as_group(middle.left), middle.closed, second.closed], first.left
    found = [c for c in closed if c is not None]
    return Fragment(left, tuple(_join(x) for x in zip(*found)) if found else None, right)


def _join(parts: tuple) -> bytes | np.ndarray:
    return b"".join(parts) if isinstance(parts[0], bytes) else np.concatenate(parts)


def as_group(open_tokens: tuple[Tokens, Tokens]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The closed group of tokens that begin and end together."""
    a, b = open_tokens
    last = [np.arange(len(x.ids)) == len(x.ids) - 1 for x in (a, b)]
    return raw_bytes(group_text(a, b, *last))[0].tobytes(), a.ids[-1:], b.ids[-1:]


ALIGNED = ("n_a long, n_b long, n_groups long, groups_sha256 string, "
           "links_a array<int>, links_b array<int>")


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.astype(np.int32)))


def align_texts(tools: Aligner, texts: pa.Array) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for whole texts, all at once."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    places = tools.pieces(spaced)
    (a_ids, a_at, a_odd), (b_ids, b_at, b_odd) = tools.known_a.of(*places), tools.known_b.of(*places)
    if a_odd.any() or b_odd.any():
        return align_texts(tools, pc.if_else(pa.array(a_odd | b_odd), "", texts))
    # Both tokenizers cover the same bytes, so tokens of all texts can be compared by their ends at once.
    a, b = Tokens(a_ids, np.cumsum(tools.a.lengths[a_ids])), Tokens(b_ids, np.cumsum(tools.b.lengths[b_ids]))
    ends = np.zeros(max([0, *a.ends[-1:]]) + 1, np.uint8)
    ends[a.ends] += 1
    ends[b.ends] += 1
    a_last, b_last = ends[a.ends] == 2, ends[b.ends] == 2
    data, token_at = raw_bytes(group_text(a, b, a_last, b_last))
    text_at = token_at[a_at + b_at].tolist()
    buffer = memoryview(data)
    hashes = [hashlib.sha256(buffer[i:j - 1]).hexdigest() if j > i else ""
              for i, j in zip(text_at[:-1], text_at[1:])]
    link_at = np.concatenate([[0], np.cumsum(a_last)])[a_at]
    return [pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(np.diff(link_at)), pa.array(hashes),
            _lists(a_ids[a_last], link_at), _lists(b_ids[b_last], link_at)]


def _chunks(tools: Aligner, text: str, size: int) -> Iterator[tuple[int, int, str, int, str]]:
    """Number, and first byte and text for A and for B, of the chunks of a long text.

    A chunk begins near a multiple of ``size`` characters, for each tokenizer
    at the next place where none of its tokens goes on.
    """
    cuts = [(0, 0)]
    while min(cuts[-1]) < len(text):
        a, b = (max(len(cuts) * size, p) for p in cuts[-1])
        found = _A_ENDS.search(text, a)
        while b < len(text) and text[b - 1:b + 1] in tools.joined:
            b += 1
        cuts.append((found.end() if found else len(text), min(b, len(text))))
    a_byte = b_byte = 0
    for number, ((a, b), (a_end, b_end)) in enumerate(zip(cuts, cuts[1:])):
        yield number, a_byte, text[a:a_end], b_byte, text[b:b_end]
        a_byte += len(text[a:a_end].encode())
        b_byte += len(text[b:b_end].encode())


def _align_long(docs: DataFrame, a_path: str, b_path: str, chunk: int) -> DataFrame:
    """The columns of ``ALIGNED`` for long texts, whose chunks are encoded in parallel and composed in a tree."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(a_path, b_path)
        for batch in batches:
            for row in range(len(batch)):
                key, doc, text = (c[row] for c in batch.columns)
                number, a_byte, a_text, b_byte, b_text = zip(*_chunks(tools, " " + text.as_py(), chunk))
                n = len(number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * n, pa.int64()), pa.array([doc.as_py()] * n, doc.type),
                     pa.array(number, pa.int32()), *map(pa.array, (a_byte, a_text, b_byte, b_text))],
                    names=["key", "id", "part", "a_byte", "a_text", "b_byte", "b_text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(a_path, b_path)
        for batch in batches:
            for i in range(len(batch)):
                tokens, changed = [], False
                for name, vocabulary in (("a", tools.a), ("b", tools.b)):
                    places = tools.pieces(batch.column(f"{name}_text").slice(i, 1))
                    ids, _, odd = (tools.known_a if name == "a" else tools.known_b).of(*places)
                    first = batch.column(f"{name}_byte")[i].as_py()
                    tokens.append(Tokens(ids, np.cumsum(vocabulary.lengths[ids]) + first))
                    changed |= bool(odd[0])
                known = None if changed else fragment(*tokens)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(i, 1) for c in ("key", "id", "part")],
                     pa.array([pickle.dumps(known)])], names=["key", "id", "part", "fragment"])
            release_memory()

    def composed(rows: pa.Table) -> Fragment | None:
        whole, *others = map(pickle.loads, rows.sort_by("part")["fragment"].to_pylist())
        for other in others:
            whole = None if whole is None or other is None else compose(whole, other)
        return whole

    def merge(rows: pa.Table) -> pa.Table:
        return pa.table({"key": rows["key"][:1], "id": rows["id"][:1],
                         "part": pa.array([rows["part"][0].as_py() // FAN_IN], pa.int32()),
                         "fragment": [pickle.dumps(composed(rows))]})

    def finish(rows: pa.Table) -> pa.Table:
        """The result for a text whose last fragments are ``rows``; it begins and ends with its groups."""
        whole, counts = composed(rows), [0, 0]
        groups, links_a, links_b = b"", _NONE.ids, _NONE.ids
        if whole is not None:
            groups, links_a, links_b = (_join(x) for x in zip(as_group(whole.left), whole.closed or (b"", *_NONE)))
            marks = np.frombuffer(groups, np.uint8)
            second = np.cumsum(marks == ord("|")) - np.cumsum(marks == ord(";"))
            # Behind each id of a half stands ",", but for the last one.
            counts = [int(((marks == ord(",")) & (second == half)).sum()) + len(links_a) for half in (0, 1)]
        digest = hashlib.sha256(groups[:-1]).hexdigest() if groups else ""
        one = np.array([0, len(links_a)])
        return pa.table([rows["id"][:1], *[pa.array([n], pa.int64()) for n in (*counts, len(links_a))],
                         pa.array([digest]), _lists(links_a, one), _lists(links_b, one)],
                        names=["id", *[c.split()[0] for c in ALIGNED.split(", ")]])

    parts = (docs.select(F.monotonically_increasing_id().alias("key"), "id", "text")
             .mapInArrow(cut, f"key long, id {kind}, part int, a_byte long, a_text string, b_byte long, b_text string"))
    fragments = f"key long, id {kind}, part int, fragment binary"
    tree = parts.repartition("key", "part").mapInArrow(encode, fragments)
    for _ in range(ROUNDS - 1):
        tree = tree.groupBy("key", F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, fragments)
    return tree.groupBy("key").applyInArrow(finish, f"id {kind}, {ALIGNED}")


def aligned_texts(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                  chunk: int = CHUNK) -> DataFrame:
    """Per document: numbers of tokens and groups, the SHA-256 of all groups, and the ids linked.

    The digest is that of ``a1,a2|b1;a3|b2,b3``: A ids, then B ids of each
    group; it is '' for a text without tokens.  Repeated and null ids keep a row each.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"),
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    long = F.char_length("text") > chunk

    def start():
        tools = aligner(a_path, b_path)
        return lambda texts: align_texts(tools, texts)

    short = map_texts(source.where(~long), "id", "text", ALIGNED, start, SLICE)
    return short.unionByName(_align_long(source.where(long), a_path, b_path, chunk)).withColumnRenamed("id", id_col)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts, and whether no A id is linked with the B id more often."""
    links = aligned.select(F.inline(F.arrays_zip(F.col("links_a").alias("a"), F.col("links_b").alias("b"))))
    pairs = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    top = pairs.groupBy("b").agg(F.max("n").alias("top"))
    return pairs.join(top, "b").select("a", "b", "n", (F.col("n") == F.col("top")).alias("best"))


def _scored(aligned: DataFrame, pairs: DataFrame, most: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` of its links.

    The counts of the ``most`` most frequent pairs go to every task; the few
    links that have another pair are looked up in a join.
    """
    n = max(pairs.count(), 1)
    least = pairs.approxQuantile("n", [1 - most / n], most / n / 4)[0] if n > most else 0
    top = pairs.where(F.col("n") > least).toArrow()
    keys = np.asarray(top["a"]).astype(np.int64) << 32 | np.asarray(top["b"])
    order = np.argsort(keys)
    table = aligned.sparkSession.sparkContext.broadcast(
        [x[order] for x in (keys, np.asarray(top["n"]), np.asarray(top["best"].combine_chunks().cast(pa.int8())))])
    names, run = [c for c in aligned.columns if c not in ("links_a", "links_b")], uuid.uuid4().hex
    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in names)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = kept(("linked pairs", run), lambda: [np.append(x, x.dtype.type(0)) for x in table.value])
        for whole in batches:
            offsets = np.asarray(whole.column("links_a").offsets).astype(np.int64)
            for first, end in runs(offsets, LINKS_AT_ONCE):
                batch, at = whole.slice(first, end - first), offsets[first:end + 1] - offsets[first]
                a, b = (np.asarray(batch.column(c).flatten()).astype(np.int64) for c in ("links_a", "links_b"))
                key = a << 32 | b
                place = np.searchsorted(known[:-1], key)
                found = (known[place] == key) & (place < len(known) - 1)
                sums = [np.concatenate([[0], np.cumsum(np.where(found, x[place], 0), dtype=np.int64)])[at]
                        for x in (best, counts)]
                rare_at = np.concatenate([[0], np.cumsum(~found)])[at]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in names], *[pa.array(np.diff(s)) for s in sums],
                     pa.ListArray.from_arrays(pa.array(rare_at.astype(np.int32)), pa.array(key[~found]))],
                    names=[*names, "n_best", "count_sum", "rare"])
            release_memory()

    looked_up = stored(aligned.mapInArrow(look_up, f"{fields}, n_best long, count_sum long, rare array<long>")
                       .withColumn("row", F.monotonically_increasing_id()), "links_looked_up")
    rare = looked_up.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("k"))
    others = pairs.where(F.col("n") <= least).select(
        (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("key"), "n", F.col("best").cast("long").alias("best"))
    more = rare.join(others, "key").groupBy("row").agg(F.sum(F.col("k") * F.col("best")).alias("more_best"),
                                                       F.sum(F.col("k") * F.col("n")).alias("more_sum"))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return (looked_up.join(more, "row", "left")
            .select(*names, plus("n_best", "more_best"), plus("count_sum", "more_sum")))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Per document: its tokens, groups and links, and how usual its links are among all documents.

    ``n_best`` counts the links whose pair is the most frequent of its B id
    (ties included); ``count_sum`` adds up how often each link's pair occurs.
    """
    aligned = stored(aligned_texts(docs, a_path, b_path, id_col, text_col, chunk), "aligned_texts")
    pairs = stored(linked_pairs(aligned), "linked_pairs")
    return _scored(aligned, pairs, most_pairs).withColumn("n_links", F.col("n_groups"))
