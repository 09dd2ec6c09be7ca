"""Fingerprints against plain counting of byte triplets, and on odd texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from taxilens.llm.fingerprints import BUCKETS, bucket_counts, fingerprint, likeness
from taxilens.llm.texts import mix

TEXTS = ["the cab waits at the stand", "", "a", "ab", "é🚕é", "x" * 5000, "the cab waits at the stand"]


def test_triplets_stay_inside_their_text():
    counts = bucket_counts(pa.array(TEXTS))
    for text, row in zip(TEXTS, counts):
        data = text.encode()
        triplets = [int.from_bytes(data[i:i + 3], "little") for i in range(len(data) - 2)]
        bucket = (mix(np.array(triplets, np.uint64)) % np.uint64(BUCKETS)).tolist()
        assert {i: n for i, n in enumerate(row.tolist()) if n} == Counter(bucket)


def test_equal_texts_and_nulls(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "i int, text string")
    prints = rows.select("i", fingerprint("text").alias("print"))
    found = {r.i: r.print for r in prints.collect()}
    assert found[0] == found[6] and found[1] == found[7] and len({found[i] for i in (0, 1, 4, 5)}) == 4
    other = prints.where("i = 0").select(F.col("print").alias("first"))
    near = {r.i: r.near for r in prints.crossJoin(other).select("i", likeness("print", "first").alias("near")).collect()}
    assert near[0] == near[6] == 1 and all(0 <= n < 1 for i, n in near.items() if i not in (0, 6))
    assert prints.select(likeness("print", F.lit(None).cast("string")).alias("x")).where("x is not null").count() == 0
