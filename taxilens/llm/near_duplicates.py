"""Near duplicates by circulant MinHash, banding and exact Jaccard similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.llm.components import connected_components
from taxilens.llm.id_filter import possibly_among
from taxilens.llm.stored import stored
from taxilens.llm.texts import (
    SLICE_BYTES, WHITE_SPACE, WordHasher, kept, map_texts, mix, release_memory, shingles, slices, word_bytes,
)

#: Signature coordinates per band and number of bands.  Two sets of similarity
#: 0.8 miss each other in all bands once in 20,000 times, of 0.85 once in two million.
BAND_ROWS = 5
BANDS = 25

#: Shingles fall into this many slots, which both permutations rearrange.
SLOTS = 1 << 20

#: A task compares at most about this many documents and bytes of text at once.
BLOCK_DOCS = 2_000
BLOCK_BYTES = 16 << 20

_SHINGLES_AT_ONCE = 1 << 14


class CirculantMinHash:
    """MinHash signatures from two permutations of the slots.

    The first permutation places the shingles.  The second is shifted round
    by one slot for each further coordinate, so coordinate k of a placed
    shingle p is entry p + k: all coordinates of a shingle lie side by side in
    one table.
    """

    def __init__(self, coordinates: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.place = random.permutation(SLOTS).astype(np.int64)
        ranks = random.permutation(SLOTS).astype(np.uint32)
        self.ranks = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The signature of a non-empty set."""
        slots = self.place[(hashes >> np.uint64(44)).astype(np.int64)]
        return np.min([self.ranks[slots[i:i + _SHINGLES_AT_ONCE]].min(0)
                       for i in range(0, len(slots), _SHINGLES_AT_ONCE)], axis=0)


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and one key for each band."""
    def start():
        hasher, minhash = kept("minhash", lambda: (
            WordHasher(word_bytes(WHITE_SPACE)), CirculantMinHash(BAND_ROWS * BANDS)))

        def sign(texts: pa.Array) -> list[pa.Array]:
            words, _, _, at = hasher(texts)
            sets = shingles(words, at, size)
            some = [i for i, s in enumerate(sets) if len(s)]
            bands = np.zeros((len(sets), BANDS), np.uint64)
            if some:
                signed = np.stack([minhash(sets[i]) for i in some]).reshape(len(some), BANDS, BAND_ROWS)
                keys = np.arange(BANDS, dtype=np.uint64)[None] * np.ones((len(some), 1), np.uint64)
                for j in range(BAND_ROWS):
                    keys = mix(keys + signed[:, :, j])
                bands[some] = keys
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([BANDS * bool(len(s)) for s in sets])]), pa.int32()),
                pa.array(bands[some].ravel().view(np.int64)))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests), lists]

        return sign

    return map_texts(docs, id_col, text_col, "n_shingles long, digest binary, bands array<long>", start)


def linked_sets(sets: list[np.ndarray], labels: list[int], numerator: int, denominator: int) -> list[int]:
    """Per set, a number that it shares with all sets it is linked to, directly or through others.

    Sets with equal ``labels`` are known to be connected.  Starting from any
    set, each newly reached one is compared with all sets not reached yet,
    through one shared array of marks.  A dense group is thus reached in a few
    comparisons, and no comparison that could add a link is left out.
    """
    sizes = np.array([len(s) for s in sets])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(code, np.cumsum(sizes)[:-1])
    by_label: dict[int, list[int]] = {}
    for i, label in enumerate(labels):
        by_label.setdefault(label, []).append(i)
    marks = np.zeros(code.max() + 1, np.int32)
    group, left = np.full(len(sets), -1), np.arange(len(sets))
    flat, starts = code, np.cumsum(sizes) - sizes
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        reached = list(by_label[labels[first]])
        group[reached] = first
        stale = len(reached)
        while reached:
            i = reached.pop()
            if 4 * stale >= len(left):
                left = left[group[left] < 0]
                flat = np.concatenate([own[j] for j in left]) if len(left) else code[:0]
                starts = np.cumsum(sizes[left]) - sizes[left]
                stale = 0
            if not len(left):
                break
            marks[own[i]] = 1
            shared = np.add.reduceat(marks[flat], starts)
            marks[own[i]] = 0
            near = left[shared * denominator >= (sizes[i] + sizes[left] - shared) * numerator]
            for j in near.tolist():
                if group[j] < 0:
                    more = by_label[labels[j]]
                    group[more] = first
                    reached += more
                    stale += len(more)
    return group.tolist()


def _compare(rows: DataFrame, size: int, numerator: int, denominator: int) -> DataFrame:
    """Links ``a, b`` among the documents ``id, label, text`` that share a ``block``; a star per component."""
    def compare(table: pa.Table) -> pa.Table:
        hasher = WordHasher(word_bytes(WHITE_SPACE))
        sets: list[np.ndarray] = []
        for chunk in table.column("text").chunks:
            for first, end in slices(chunk, SLICE_BYTES):
                words, _, _, at = hasher(chunk.slice(first, end - first))
                sets += shingles(words, at, size)
        ids = np.asarray(table.column("id"))
        group = linked_sets(sets, table.column("label").to_pylist(), numerator, denominator)
        del sets
        release_memory()
        return pa.table({"a": ids, "b": ids[group]})

    return rows.groupBy("block").applyInArrow(compare, StructType.fromDDL("a long, b long"))


def _joined(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with ``label`` replaced by the component that it belongs to."""
    roots = components.select(F.col("node").alias("label"), F.col("component").alias("root"))
    return (members.join(roots, "label", "left")
            .withColumn("label", F.coalesce("root", "label")).drop("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: tuple[int, int] = (80, 100),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the group of near duplicates that it belongs to.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``similarity``, a fraction of
    whole numbers.  Words are separated by white space and compared without
    regard to the case of A-Z.  Returns ``id_col, n_shingles, component_id``
    (the smallest id that can be reached over links) and ``kept``, true for
    that document.  Ids must be whole numbers.

    Documents with equal sets count once from the start.  Circulant MinHash
    bands then gather candidates into clusters, and inside each cluster the
    full sets are compared.  A cluster of more than ``BLOCK_DOCS`` documents is
    compared in three steps: within blocks of it; among a sample over all
    blocks, which connects the blocks' main groups; and last, every document
    outside the cluster's largest group with all blocks.  So no task holds a
    whole cluster, and no possible link is left out.

    A document with fewer words has its whole sequence as its only shingle.
    Documents without words are linked with nothing.  Rows that repeat an id
    count as one document; a row without an id belongs to no group and is kept.  Other columns are not read.
    """
    numerator, denominator = similarity
    id_ = F.col(f"`{id_col}`")
    signed = stored(_signatures(docs, id_col, text_col, shingle_words)
                    .withColumnRenamed(id_col, "id"), "signatures")
    usable = signed.where("id is not null and n_shingles > 0")
    by_set = stored(usable.groupBy("digest").agg(F.min("id").alias("first")), "equal_sets")

    firsts = usable.join(by_set.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    keys = firsts.select("id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    clusters = stored(connected_components(
        keys.join(buckets, "band").select(F.col("id").alias("a"), "b")), "clusters")

    texts = docs.select(id_.alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
                        .alias("text"))
    sized = clusters.join(firsts.groupBy(F.col("id").alias("node")).agg(F.max("n_shingles").alias("n_shingles")), "node")
    needed = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES)).cast("int")
    weights = sized.groupBy("component").agg(needed.alias("blocks"))
    members = stored(sized.join(weights, "component").select(
        F.col("node").alias("id"), "component", "blocks", "n_shingles", F.col("node").alias("label"),
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("part")), "members")

    texts = possibly_among(texts, members)

    def compared(rows: DataFrame) -> DataFrame:
        return _compare(rows.join(texts, "id").select("id", "label", "text", "block"),
                        shingle_words, numerator, denominator)

    links = stored(compared(members.withColumn("block", F.struct("component", "part"))), "links")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        # So far each document was compared in one block, so its one link names its group.
        large = stored(_joined(large, links.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()),
                       "block_groups")
        sampled = large.where(F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")) == 0)
        among = stored(compared(sampled.withColumn("block", F.struct("component"))), "links")
        # Groups are compared as wholes, so all sampled documents of a group agree on the one that it joins.
        joining = (sampled.join(among, F.col("id") == F.col("a"))
                   .select(F.col("label").alias("node"), F.col("b").alias("component")).distinct())
        links = links.unionByName(among)
        large = stored(_joined(large, joining), "large_clusters")
        main = (large.groupBy("component", "label").count().groupBy("component")
                .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
        rest = large.join(main, "component").where("label <> main").drop("main")
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        slices = rest.groupBy("component").agg(needed.alias("slices"))
        asking = (rest.join(slices, "component")
                  .withColumn("slice", F.pmod(F.xxhash64("id", F.lit(2)), F.col("slices")).cast("int"))
                  .withColumn("part", F.explode(every)))
        asked = (large.join(slices, "component")
                 .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
        both = (asking.unionByName(asked).withColumn("block", F.struct("component", "part", "slice"))
                .dropDuplicates(["id", "block"]))
        links = stored(links.unionByName(compared(both)), "links")

    groups = connected_components(links)
    classes = (by_set.join(groups, by_set["first"] == groups["node"], "left")
               .select("digest", F.coalesce("component", "first").alias("component_id")))
    return (signed.select("id", "n_shingles", "digest")
            .join(classes, "digest", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0),
                                               F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
