"""Fare earned per block of at least 25 miles, per community area.

Per area (area_id, null as 0), trips are taken in export_seq order and two
totals are kept: miles and fare (fare alone, nulls as 0).  Each trip is
added; once the miles total reaches ``min_miles`` a block closes with both
totals and both reset to 0 (the overshoot is not carried).

This is a running total that resets, which no window function expresses.
It is computed in three Spark stages so that a hot area, which may hold a
third of all trips, is spread over many tasks:

1. Identical copies (rows sharing export_seq) are collapsed map-side into
   one row with a copy count.  Each area's trips are cut into ordered
   chunks by export_seq range, and each chunk is summarised: how it maps an
   incoming open miles total to blocks closed and outgoing totals.  The
   summary has a few rows, at most one per distinct incoming total.
2. Per area, the small summaries are chained in chunk order, which fixes
   each chunk's true incoming totals and its first block number.
3. Every chunk is scanned again in parallel from its true incoming totals,
   emitting blocks (or labelling trips with their latest closed block).

Trips with negative miles can take an open total below 0.  The summaries then
cover incoming totals down to the sum of all negative miles.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.values import area_or_zero
from taxilens.operators import mileage_scan

# The scan runs in Python workers; ship its code with the tasks so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(mileage_scan)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MIN_MILES = Decimal("25.00")
DEFAULT_CHUNK_ROWS = 2_000_000

BLOCKS_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("block_no", T.IntegerType()),
    T.StructField("closing_seq", T.LongType()),
    T.StructField("block_miles_c", T.LongType()),
    T.StructField("block_fare_c", T.LongType()),
])

OPTIONS_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("export_seq", T.LongType()),
    T.StructField("pickup_area", T.IntegerType()),
    T.StructField("dropoff_area", T.IntegerType()),
    T.StructField("block_miles_c", T.LongType()),
    T.StructField("block_fare_c", T.LongType()),
    T.StructField("label_block_no", T.LongType()),
    T.StructField("chunk", T.IntegerType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("closes", T.LongType()),
    T.StructField("first_m", T.LongType()),
    T.StructField("first_f", T.LongType()),
    T.StructField("exit_m", T.LongType()),
    T.StructField("exit_f", T.LongType()),
    T.StructField("last_m", T.LongType()),
    T.StructField("last_f", T.LongType()),
])

ENTRY_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("open_m", T.LongType()),
    T.StructField("open_f", T.LongType()),
    T.StructField("block_offset", T.LongType()),
    T.StructField("prev_m", T.LongType()),
    T.StructField("prev_f", T.LongType()),
])


def _hundredths(value: Decimal | float | str) -> int:
    scaled = Decimal(str(value)) * 100
    if scaled != scaled.to_integral_value() or scaled <= 0:
        raise ValueError("min_miles must be a positive amount in hundredths of a mile")
    return int(scaled)


def _scan_input(trips: DataFrame, with_route: bool) -> DataFrame:
    """The columns the scan reads, in hundredths, with null areas as 0."""
    cols = [
        area_or_zero("area_id").alias("area_id"),
        F.col("export_seq"),
        (F.coalesce(F.col("trip_miles"), F.lit(0)) * 100).cast("bigint").alias("miles_c"),
        (F.coalesce(F.col("fare"), F.lit(0)) * 100).cast("bigint").alias("fare_c"),
    ]
    if with_route:
        cols += [area_or_zero("pickup_area").alias("pickup_area"),
                 area_or_zero("dropoff_area").alias("dropoff_area")]
    return trips.select(*cols)


def _collapse_copies(rows: DataFrame) -> DataFrame:
    carried = [c for c in rows.columns if c not in ("area_id", "export_seq", "chunk")]
    return (rows.groupBy("area_id", "export_seq", "chunk")
            .agg(*[F.first(c).alias(c) for c in carried], F.count(F.lit(1)).alias("copies")))


def _with_chunks(rows: DataFrame, chunk_rows: int) -> tuple[DataFrame, int]:
    """Add a chunk number that grows with export_seq; returns (rows, lowest open total).

    Chunks begin at quantiles of export_seq, so they stay even wherever the
    numbers lie.  Copies of a trip count individually, which only makes chunks
    smaller.  An area's open miles are never below the sum of all negative
    miles, 0 if there are none.
    """
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.least("miles_c", F.lit(0))).alias("lowest")).first()
    chunks = math.ceil(stats["n"] / max(1, chunk_rows))
    lowest = int(stats["lowest"] or 0)
    if chunks < 2:
        return rows.withColumn("chunk", F.lit(0)), lowest
    placed = rows.withColumn("place", F.col("export_seq").cast("double"))
    cuts = placed.approxQuantile("place", [i / chunks for i in range(1, chunks)], 0.25 / chunks)
    cut = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="place", outputCol="range")
    return cut.transform(placed).withColumn("chunk", F.col("range").cast("int")).drop("place", "range"), lowest


class _ChunkSummaries:
    """Folds sorted rows into one summary per (area, chunk), slice by slice."""

    def __init__(self, threshold: int, lowest: int):
        self.threshold = threshold
        self.lowest = lowest
        self.key = None
        self.summary = None
        self.out: list[tuple] = []

    def add(self, key, miles: np.ndarray, fares: np.ndarray, copies: np.ndarray) -> None:
        if key != self.key:
            self.flush()
            self.key = key
            self.summary = mileage_scan.Summary(self.threshold, self.lowest)
        self.summary.add(miles, fares, copies)

    def flush(self) -> None:
        if self.summary is not None:
            self.out.extend(self.key + row for row in self.summary.rows())
        self.summary = None

    def take(self) -> pd.DataFrame | None:
        if not self.out:
            return None
        frame = pd.DataFrame(self.out, columns=SUMMARY_SCHEMA.names).astype(
            {"last_m": "Int64", "last_f": "Int64"})
        self.out = []
        return frame


def _summaries(clustered: DataFrame, threshold: int, lowest: int) -> DataFrame:
    """One summary per (area, chunk), streamed over rows sorted within partitions."""
    def summarize(batches):
        chunks = _ChunkSummaries(threshold, lowest)
        for pdf in batches:
            miles = pdf["miles_c"].to_numpy(np.int64)
            fares = pdf["fare_c"].to_numpy(np.int64)
            copies = pdf["copies"].to_numpy(np.int64)
            for a, b in _segments(pdf):
                key = (int(pdf["area_id"].iat[a]), int(pdf["chunk"].iat[a]))
                chunks.add(key, miles[a:b], fares[a:b], copies[a:b])
            frame = chunks.take()
            if frame is not None:
                yield frame
        chunks.flush()
        frame = chunks.take()
        if frame is not None:
            yield frame

    return (clustered.select("area_id", "chunk", "export_seq", "miles_c", "fare_c", "copies")
            .sortWithinPartitions("area_id", "chunk", "export_seq")
            .mapInPandas(summarize, SUMMARY_SCHEMA))


def _chain(summaries: DataFrame) -> DataFrame:
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "lo"], kind="stable")
        chunks = pdf["chunk"].to_numpy()
        lo = pdf["lo"].to_numpy(np.int64)
        starts = np.flatnonzero(np.r_[True, chunks[1:] != chunks[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        cols = {c: pdf[c].to_numpy(dtype=object) for c in SUMMARY_SCHEMA.names[4:]}
        open_m = open_f = offset = 0
        prev_m = prev_f = None
        out = []
        for a, b in zip(starts, ends):
            i = a + int(np.searchsorted(lo[a:b], open_m, side="right")) - 1
            out.append((int(chunks[a]), open_m, open_f, offset, prev_m, prev_f))
            closes = int(cols["closes"][i])
            if closes == 0:
                open_m += int(cols["exit_m"][i])
                open_f += int(cols["exit_f"][i])
                continue
            if closes >= 2:
                prev_m, prev_f = int(cols["last_m"][i]), int(cols["last_f"][i])
            else:
                prev_m = open_m + int(cols["first_m"][i])
                prev_f = open_f + int(cols["first_f"][i])
            open_m, open_f = int(cols["exit_m"][i]), int(cols["exit_f"][i])
            offset += closes
        res = pd.DataFrame(out, columns=ENTRY_SCHEMA.names[1:])
        res.insert(0, "area_id", int(pdf["area_id"].iloc[0]))
        return res.astype({c: "Int64" for c in ENTRY_SCHEMA.names[2:]})

    return summaries.groupBy("area_id").applyInPandas(chain, ENTRY_SCHEMA)


def _ordered_with_entries(rows: DataFrame, threshold: int, chunk_rows: int) -> DataFrame:
    """Rows clustered by (area_id, chunk), sorted by export_seq, with incoming totals."""
    chunked, lowest = _with_chunks(rows, chunk_rows)
    by_chunk = _collapse_copies(chunked).repartition("area_id", "chunk")
    entries = _chain(_summaries(by_chunk, threshold, lowest))
    clustered = by_chunk.join(entries, ["area_id", "chunk"])
    return clustered.sortWithinPartitions("area_id", "chunk", "export_seq")


def _segments(pdf: pd.DataFrame):
    area = pdf["area_id"].to_numpy()
    chunk = pdf["chunk"].to_numpy()
    change = np.flatnonzero((area[1:] != area[:-1]) | (chunk[1:] != chunk[:-1])) + 1
    starts = np.r_[0, change]
    ends = np.r_[change, len(pdf)]
    return zip(starts, ends)


class _SliceState:
    """Open totals of the (area, chunk) segment being scanned across Arrow batches."""

    def __init__(self):
        self.key = None

    def enter(self, pdf: pd.DataFrame, a: int) -> None:
        key = (pdf["area_id"].iat[a], pdf["chunk"].iat[a])
        if key == self.key:
            return
        self.key = key
        self.open_m = int(pdf["open_m"].iat[a])
        self.open_f = int(pdf["open_f"].iat[a])
        self.block_no = int(pdf["block_offset"].iat[a])
        prev_m = pdf["prev_m"].iat[a]
        self.prev = None if pd.isna(prev_m) else (int(prev_m), int(pdf["prev_f"].iat[a]))


PIECE = 1_000_000


class _Buffer:
    """Collects output columns and releases them as frames of about PIECE rows."""

    def __init__(self):
        self.parts: list[dict[str, np.ndarray]] = []
        self.rows = 0

    def add(self, part: dict[str, np.ndarray]):
        self.parts.append(part)
        self.rows += len(next(iter(part.values())))
        if self.rows >= PIECE:
            yield self.release()

    def release(self) -> pd.DataFrame:
        frame = pd.DataFrame({c: np.concatenate([p[c] for p in self.parts])
                              for c in self.parts[0]})
        self.parts, self.rows = [], 0
        return frame

    def drain(self):
        if self.parts:
            yield self.release()


def _pieces(total: int):
    for start in range(0, total, PIECE):
        yield start, min(total, start + PIECE)


def _block_rows(threshold: int):
    def emit(batches):
        out = _Buffer()
        for frame in _block_frames(batches, threshold):
            yield from out.add(frame)
        yield from out.drain()
    return emit


def runs_of_sorted(seq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and lengths of runs of equal values in a sorted array."""
    if len(seq) == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    starts = np.r_[0, np.flatnonzero(seq[1:] != seq[:-1]) + 1]
    return starts, np.diff(np.r_[starts, len(seq)])


def block_parts(area: int, block_no: int, seq: np.ndarray, segments):
    """Block rows from scan segments: yields column dicts and the next block number."""
    for seg in segments:
        if seg[0] == "rows":
            _, _, _, rows, bm, bf = seg
            if len(rows):
                yield _blocks_frame(area, block_no, seq[rows], bm, bf), block_no + len(rows)
                block_no += len(rows)
            continue
        _, i, _, _, _, closes, block0, block = seg
        for lo, hi in _pieces(closes):
            n = hi - lo
            bm = np.full(n, block[0] if block else 0, dtype=np.int64)
            bf = np.full(n, block[1] if block else 0, dtype=np.int64)
            if lo == 0:
                bm[0], bf[0] = block0
            yield _blocks_frame(area, block_no, np.full(n, seq[i]), bm, bf), block_no + n
            block_no += n


def _block_frames(batches, threshold: int):
    state = _SliceState()
    for pdf in batches:
        for a, b in _segments(pdf):
            state.enter(pdf, a)
            part = pdf.iloc[a:b]
            segments, state.open_m, state.open_f = mileage_scan.scan_runs(
                part["miles_c"].to_numpy(np.int64), part["fare_c"].to_numpy(np.int64),
                part["copies"].to_numpy(np.int64), state.open_m, state.open_f, threshold)
            for frame, state.block_no in block_parts(
                    np.int32(part["area_id"].iat[0]), state.block_no,
                    part["export_seq"].to_numpy(np.int64), segments):
                yield frame


def _blocks_frame(area, block_no: int, closing_seq, bm, bf) -> dict[str, np.ndarray]:
    n = len(bm)
    return ({
        "area_id": np.full(n, area, dtype=np.int32),
        "block_no": (block_no + 1 + np.arange(n)).astype(np.int32),
        "closing_seq": np.asarray(closing_seq, dtype=np.int64),
        "block_miles_c": np.asarray(bm, dtype=np.int64),
        "block_fare_c": np.asarray(bf, dtype=np.int64)})


def _option_rows(threshold: int):
    def emit(batches):
        out = _Buffer()
        for frame in _option_frames(batches, threshold):
            yield from out.add(frame)
        yield from out.drain()
    return emit


def _option_frames(batches, threshold: int):
    state = _SliceState()
    for pdf in batches:
        for a, b in _segments(pdf):
            state.enter(pdf, a)
            part = pdf.iloc[a:b]
            segments, state.open_m, state.open_f = mileage_scan.scan_runs(
                part["miles_c"].to_numpy(np.int64), part["fare_c"].to_numpy(np.int64),
                part["copies"].to_numpy(np.int64), state.open_m, state.open_f, threshold)
            cols = {c: part[c].to_numpy() for c in
                    ("area_id", "export_seq", "pickup_area", "dropoff_area", "chunk")}
            for seg in segments:
                if seg[0] == "rows":
                    frame = _label_rows(state, cols, seg)
                else:
                    frame = _label_copies(state, cols, seg)
                yield from frame


def _label_frame(cols, index, miles, fares, labels) -> dict[str, np.ndarray]:
    return ({
        "area_id": cols["area_id"][index].astype(np.int32),
        "export_seq": cols["export_seq"][index].astype(np.int64),
        "pickup_area": cols["pickup_area"][index].astype(np.int32),
        "dropoff_area": cols["dropoff_area"][index].astype(np.int32),
        "block_miles_c": np.asarray(miles, dtype=np.int64),
        "block_fare_c": np.asarray(fares, dtype=np.int64),
        "label_block_no": np.asarray(labels, dtype=np.int64),
        "chunk": cols["chunk"][index].astype(np.int32)})


def _label_rows(state: "_SliceState", cols, seg):
    _, start, stop, rows, bm, bf = seg
    n = stop - start
    latest = np.searchsorted(rows - start, np.arange(n), side="right") - 1
    closed_here = latest >= 0
    pick = np.maximum(latest, 0)
    miles = bm[pick] if len(rows) else np.zeros(n, dtype=np.int64)
    fares = bf[pick] if len(rows) else np.zeros(n, dtype=np.int64)
    labels = state.block_no + latest + 1
    if state.prev is not None:
        miles = np.where(closed_here, miles, state.prev[0])
        fares = np.where(closed_here, fares, state.prev[1])
        keep = np.ones(n, dtype=bool)
    else:
        keep = closed_here
    if len(rows):
        state.prev = (int(bm[-1]), int(bf[-1]))
        state.block_no += len(rows)
    if keep.any():
        index = np.arange(start, stop)[keep]
        yield _label_frame(cols, index, miles[keep], fares[keep], labels[keep])


def _label_copies(state: "_SliceState", cols, seg):
    _, i, copies, first, period, closes, block0, block = seg
    base = state.block_no
    for lo, hi in _pieces(copies):
        j = np.arange(lo + 1, hi + 1, dtype=np.int64)
        if closes:
            since = j - first
            done = np.where(since >= 0, since // period + 1, 0)
        else:
            done = np.zeros(len(j), dtype=np.int64)
        miles = np.where(done >= 2, block[0] if block else 0, block0[0] if block0 else 0)
        fares = np.where(done >= 2, block[1] if block else 0, block0[1] if block0 else 0)
        if state.prev is not None:
            miles = np.where(done == 0, state.prev[0], miles)
            fares = np.where(done == 0, state.prev[1], fares)
            keep = np.ones(len(j), dtype=bool)
        else:
            keep = done > 0
        if keep.any():
            index = np.full(int(keep.sum()), i)
            yield _label_frame(cols, index, miles[keep].astype(np.int64),
                               fares[keep].astype(np.int64), (base + done)[keep])
    if closes:
        state.prev = block if closes >= 2 else block0
        state.block_no += closes


def _as_money(cents: str, precision: int):
    return (F.col(cents).cast(f"decimal({precision},0)") / 100).cast(f"decimal({precision},2)")


def mileage_blocks(trips: DataFrame, min_miles: Decimal | float | str = DEFAULT_MIN_MILES,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """area_id, block_no, closing_seq, block_miles, block_fare for every closed block."""
    threshold = _hundredths(min_miles)
    ordered = _ordered_with_entries(_scan_input(trips, False), threshold, chunk_rows)
    blocks = ordered.mapInPandas(_block_rows(threshold), BLOCKS_SCHEMA)
    return blocks.select("area_id", "block_no", "closing_seq",
                         _as_money("block_miles_c", 20).alias("block_miles"),
                         _as_money("block_fare_c", 22).alias("block_fare"))


def _labelled_trips(trips: DataFrame, min_miles, chunk_rows: int) -> DataFrame:
    threshold = _hundredths(min_miles)
    ordered = _ordered_with_entries(_scan_input(trips, True), threshold, chunk_rows)
    return (ordered.mapInPandas(_option_rows(threshold), OPTIONS_SCHEMA)
            .withColumns({"block_miles": _as_money("block_miles_c", 20),
                          "block_fare": _as_money("block_fare_c", 22)}))


def area_income_options(trips: DataFrame, min_miles: Decimal | float | str = DEFAULT_MIN_MILES,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each trip's route labelled with the latest block closed at or before it.

    Trips before their area's first close, and areas that never close a
    block, give no row.
    """
    return _labelled_trips(trips, min_miles, chunk_rows).select(
        "area_id", "export_seq", "pickup_area", "dropoff_area", "block_miles", "block_fare")


def income_options_report(trips: DataFrame,
                          min_miles: Decimal | float | str = DEFAULT_MIN_MILES,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One record per area: options = routes with their latest block, in export order.

    Identical copies share export_seq but may carry different blocks (the
    second copy can close one), so the label's block number keeps them in
    scan order.
    """
    labelled = _labelled_trips(trips, min_miles, chunk_rows)
    entry = F.struct("export_seq", "label_block_no", "pickup_area", "dropoff_area",
                     "block_miles", "block_fare")
    # Sort within each (area, chunk) in parallel; per area only the chunk
    # lists are ordered and joined.
    per_chunk = (labelled.groupBy("area_id", "chunk")
                 .agg(F.sort_array(F.collect_list(entry)).alias("part")))
    parts = F.sort_array(F.collect_list(F.struct("chunk", "part")))

    def option(o):
        return F.struct(
            o["pickup_area"].alias("pickup_area"), o["dropoff_area"].alias("dropoff_area"),
            o["block_miles"].alias("block_miles"), o["block_fare"].alias("block_fare"))

    return (per_chunk.groupBy("area_id").agg(parts.alias("parts"))
            .select("area_id", F.transform(F.flatten(F.transform("parts", lambda p: p["part"])),
                                           option).alias("options")))


def max_income_block_per_area(trips: DataFrame,
                              min_miles: Decimal | float | str = DEFAULT_MIN_MILES,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per area, the closed block with the largest fare (ties to the smaller block_no).

    ``max_by`` over (block_fare, -block_no) aggregates map-side, so a hot
    area's many blocks never meet in one window partition.
    """
    blocks = mileage_blocks(trips, min_miles, chunk_rows)
    best = F.max_by(F.struct("block_no", "closing_seq", "block_miles", "block_fare"),
                    F.struct(F.col("block_fare"), -F.col("block_no")))
    return (blocks.groupBy("area_id").agg(best.alias("b"))
            .select("area_id", "b.block_no", "b.closing_seq", "b.block_miles", "b.block_fare"))


# DuckDB text for the same blocks: a recursive walk that advances one trip per
# area at a time, used to check the chunked Spark scan.
MILEAGE_WALK_SQL = """
WITH RECURSIVE t AS (
  SELECT coalesce(area_id, 0) AS area_id, export_seq,
         coalesce(pickup_area, 0) AS pickup_area, coalesce(dropoff_area, 0) AS dropoff_area,
         CAST(coalesce(trip_miles, 0) AS DECIMAL(20,2)) AS m,
         CAST(coalesce(fare, 0) AS DECIMAL(22,2)) AS f,
         row_number() OVER (PARTITION BY coalesce(area_id, 0) ORDER BY export_seq) AS rn
  FROM trips
), walk AS (
  SELECT area_id, rn, export_seq, pickup_area, dropoff_area, m >= 25 AS closed,
         CAST(CASE WHEN m >= 25 THEN 0 ELSE m END AS DECIMAL(20,2)) AS open_m,
         CAST(CASE WHEN m >= 25 THEN 0 ELSE f END AS DECIMAL(22,2)) AS open_f,
         m AS total_m, f AS total_f, CASE WHEN m >= 25 THEN 1 ELSE 0 END AS block_no
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.area_id, t.rn, t.export_seq, t.pickup_area, t.dropoff_area,
         w.open_m + t.m >= 25,
         CAST(CASE WHEN w.open_m + t.m >= 25 THEN 0 ELSE w.open_m + t.m END AS DECIMAL(20,2)),
         CAST(CASE WHEN w.open_m + t.m >= 25 THEN 0 ELSE w.open_f + t.f END AS DECIMAL(22,2)),
         w.open_m + t.m, w.open_f + t.f,
         w.block_no + CASE WHEN w.open_m + t.m >= 25 THEN 1 ELSE 0 END
  FROM walk w JOIN t ON t.area_id = w.area_id AND t.rn = w.rn + 1
)
"""

MILEAGE_BLOCKS_SQL = MILEAGE_WALK_SQL + """
SELECT area_id, CAST(block_no AS INTEGER) AS block_no, export_seq AS closing_seq,
       total_m AS block_miles, total_f AS block_fare
FROM walk WHERE closed
"""

AREA_INCOME_OPTIONS_SQL = MILEAGE_WALK_SQL + """
SELECT * FROM (
  SELECT area_id, export_seq, pickup_area, dropoff_area,
         last_value(CASE WHEN closed THEN total_m END IGNORE NULLS) OVER w AS block_miles,
         last_value(CASE WHEN closed THEN total_f END IGNORE NULLS) OVER w AS block_fare
  FROM walk
  WINDOW w AS (PARTITION BY area_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE block_miles IS NOT NULL
"""

MAX_INCOME_BLOCK_PER_AREA_SQL = MILEAGE_WALK_SQL + """
SELECT area_id, block_no, closing_seq, block_miles, block_fare FROM (
  SELECT area_id, CAST(block_no AS INTEGER) AS block_no, export_seq AS closing_seq,
         total_m AS block_miles, total_f AS block_fare,
         row_number() OVER (PARTITION BY area_id ORDER BY total_f DESC, block_no) AS rn
  FROM walk WHERE closed
) WHERE rn = 1
"""
