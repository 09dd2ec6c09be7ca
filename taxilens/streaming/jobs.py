"""Reports maintained by Structured Streaming queries.

Progress is kept in a checkpoint folder, so a stopped query resumes where
it left off.  Sinks are exactly-once: tables are kept as
:class:`MergeOnReadTable` folders with one complete folder per micro-batch
(a replayed batch finds its folder done); appends go to Spark's file sink
or to per-batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.functions.calendar import trip_date
from taxilens.functions.values import area_or_zero, money_or_zero
from taxilens.operators import income, popularity, tolls
from taxilens.operators.dedup import merge_trip_versions
from taxilens.operators.mileage import DEFAULT_MIN_MILES, mileage_blocks
from taxilens.operators.trips import cancelled_trips, trips_with_company
from taxilens.plans.reports import publish, publish_ingest
from taxilens.schema import INGESTED_SCHEMA, TRIPS_SCHEMA
from taxilens.streaming.tables import MergeOnReadTable


def run_to_end(query) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_per_key(keys: list[str], value_columns: list[str]):
    """Merge rule for update-mode rows: each key keeps the row of its latest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*value_columns, "_batch"), F.col("_batch"))
        return (rows.groupBy(*keys).agg(newest.alias("_row"))
                .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_columns],
                        F.col("_row._batch").alias("_batch")))
    return merge


def _aggregate_table(spark: SparkSession, schema: T.StructType, keys: list[str],
                     table_path: str, compact_every: int) -> MergeOnReadTable:
    values = [c for c in schema.names if c not in keys]
    stored = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    return MergeOnReadTable(spark, table_path, stored, newest_per_key(keys, values),
                            compact_every)


def maintain_aggregate(spark: SparkSession, aggregate: DataFrame, keys: list[str],
                       table_path: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 20):
    """Run a streaming aggregate in update mode and keep its result as a table.

    Each micro-batch carries the new totals of only the keys it touched;
    they are stored with the batch id, and the table holds each key's newest
    row (see :class:`MergeOnReadTable`), so a batch costs its own size and
    never rewrites the table.  Returns the query (already finished when
    ``available_now``).
    """
    table = _aggregate_table(spark, aggregate.schema, keys, table_path, compact_every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def read_aggregate(spark: SparkSession, schema: T.StructType, keys: list[str],
                   table_path: str) -> DataFrame:
    """The current rows of a table kept by :func:`maintain_aggregate`."""
    return (_aggregate_table(spark, schema, keys, table_path, 1).read()
            .select(*schema.names))


def streaming_daily_tolls(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Daily tolls per company kept current as trips arrive; late exports count."""
    return _maintain_and_read(spark, tolls.tolls_by_day(trips), ["company", "trip_date"],
                              out_dir)


def streaming_quarterly_income(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Quarterly income (fare + tips) per company kept current as trips arrive."""
    return _maintain_and_read(spark, income.quarterly_income(trips),
                              ["company", "year", "quarter"], out_dir)


def _cancellations_per_day(trips: DataFrame) -> DataFrame:
    return (cancelled_trips(trips_with_company(trips))
            .select("company", trip_date("trip_start_ts").alias("trip_date"))
            .groupBy("company", "trip_date").agg(F.count(F.lit(1)).alias("cancelled")))


def streaming_cancellations_by_day(spark: SparkSession, trips: DataFrame, out_dir: str
                                   ) -> DataFrame:
    """Cancelled trips per named company and day, kept current as trips arrive."""
    return _maintain_and_read(spark, _cancellations_per_day(trips), ["company", "trip_date"],
                              out_dir)


def streaming_hotspot_counts(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Visits per named company and area, kept current as trips arrive."""
    return _maintain_and_read(spark, popularity.company_area_visit_counts(trips),
                              ["company", "area"], out_dir)


def streaming_daily_tolls_late_cutoff(spark: SparkSession, trips: DataFrame, out_dir: str,
                                      allowed_lateness: str = "120 days") -> DataFrame:
    """Daily tolls per company with bounded state.

    A trip counts only if it was exported less than ``allowed_lateness``
    after the start of its day.  Later exports, trips without a start and
    trips that start after their export (a wrong date) are discarded.  The
    same lateness is the watermark on the trip day: a day's state is dropped
    when the stream has moved that far past it.  Trips arrive in export order,
    so a kept trip is never behind the watermark.  Each batch writes the new
    totals of the days it touches, so recent days are there too, and the
    result equals tolls_by_day over the kept trips.
    """
    day = F.to_timestamp(trip_date("trip_start_ts"))
    exported = F.col("exported_at").cast("timestamp")
    in_time = (day <= exported) & (exported < day + F.expr(f"INTERVAL {allowed_lateness}"))
    daily = (trips.where(F.col("trip_start_ts").isNotNull() & in_time)
             .select("company", day.alias("day"), money_or_zero("tolls").alias("tolls"))
             .withWatermark("day", allowed_lateness)
             .groupBy("company", "day").agg(F.sum("tolls").alias("tolls"))
             .select("company", F.to_date("day").alias("trip_date"), "tolls"))
    return _maintain_and_read(spark, daily, ["company", "trip_date"], out_dir)


def streaming_latest_trip_versions(spark: SparkSession, trips: DataFrame, out_dir: str,
                                   compact_every: int = 20) -> DataFrame:
    """A current-trips table upserted per micro-batch; the newest export wins.

    Each batch stores only its own newest version per trip_id; the table is
    the newest version across the latest compacted snapshot and the batches
    after it, so a batch never rewrites the whole table.
    """
    table = MergeOnReadTable(spark, f"{out_dir}/table", TRIPS_SCHEMA,
                             lambda rows: merge_trip_versions(None, rows), compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append(merge_trip_versions(None, batch), batch_id)

    query = (trips.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return table.read()


#: What an area carries from one micro-batch to the next.
OPEN_TOTALS_SCHEMA = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("open_miles", T.DecimalType(20, 2)),
    T.StructField("open_fare", T.DecimalType(22, 2)),
    T.StructField("blocks", T.IntegerType()),
    T.StructField("last_seq", T.LongType()),
])


def _add_to_blocks(batch: DataFrame, before: DataFrame, min_miles, blocks_path: str) -> DataFrame:
    """Write the blocks that ``batch`` closes and return the totals of the areas it touches.

    An area's open totals enter the scan as one more trip ahead of the batch.
    They are below ``min_miles``, so that trip never closes a block itself.
    What closed blocks do not account for stays open.
    """
    trips = batch.select(area_or_zero("area_id").alias("area_id"), "export_seq",
                         F.coalesce("trip_miles", F.lit(0)).alias("trip_miles"),
                         F.coalesce("fare", F.lit(0)).alias("fare"))
    areas = (trips.groupBy("area_id")
             .agg(F.min("export_seq").alias("first"), F.max("export_seq").alias("last"),
                  F.sum("trip_miles").alias("miles"), F.sum("fare").alias("fares"))
             .join(before, "area_id", "left"))
    order = areas.agg(F.min("first").alias("first"), F.min(
        F.when(F.col("first") < F.col("last_seq"), F.col("first"))).alias("late")).first()
    if order["late"] is not None:
        raise ValueError(f"trip {order['late']} arrived after later trips of its area; "
                         "mileage blocks need trips in export_seq order")

    carried = before.select("area_id", F.lit((order["first"] or 0) - 1).cast("bigint").alias("export_seq"),
                            F.col("open_miles").alias("trip_miles"), F.col("open_fare").alias("fare"))
    closed = (mileage_blocks(trips.unionByName(carried), min_miles)
              .join(before.select("area_id", "blocks"), "area_id", "left")
              .withColumn("block_no", F.col("block_no") + F.coalesce("blocks", F.lit(0))).drop("blocks"))
    publish(closed, blocks_path)

    sums = (batch.sparkSession.read.schema(closed.schema).parquet(blocks_path).groupBy("area_id")
            .agg(F.sum("block_miles").alias("closed_miles"), F.sum("block_fare").alias("closed_fares"),
                 F.max("block_no").alias("closed_blocks")))
    zero = F.lit(0)
    totals = areas.join(sums, "area_id", "left").select(
        "area_id",
        (F.coalesce("open_miles", zero) + F.col("miles") - F.coalesce("closed_miles", zero)).alias("open_miles"),
        (F.coalesce("open_fare", zero) + F.col("fares") - F.coalesce("closed_fares", zero)).alias("open_fare"),
        F.coalesce("closed_blocks", "blocks", zero).alias("blocks"),
        F.col("last").alias("last_seq"))
    return totals.select(*[F.col(f.name).cast(f.dataType) for f in OPEN_TOTALS_SCHEMA])


def streaming_mileage_blocks(spark: SparkSession, trips: DataFrame, out_dir: str,
                             min_miles=DEFAULT_MIN_MILES) -> DataFrame:
    """Close mileage blocks per area as trips arrive in export order.

    Each micro-batch runs the chunked scan of :func:`mileage_blocks`, so a busy
    area is spread over many tasks however large the batch.  Open totals and
    block counts per area are kept as a table from batch to batch.  A
    replayed batch starts from the totals before it and leaves complete
    folders alone.  A trip that arrives after a later one of its area, in
    export order, stops the stream with an error.
    """
    def close(batch: DataFrame, batch_id: int) -> None:
        table = _aggregate_table(batch.sparkSession, OPEN_TOTALS_SCHEMA, ["area_id"], f"{out_dir}/totals", 20)
        totals = _add_to_blocks(batch, table.read(batch_id - 1).drop("_batch"), min_miles,
                                f"{out_dir}/blocks/batch={batch_id:012d}")
        table.append(totals.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    query = (trips.writeStream.foreachBatch(close)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(f"{out_dir}/blocks").drop("batch")


def streaming_ingest_trip_export(spark: SparkSession, lines: DataFrame, out_dir: str
                                 ) -> DataFrame:
    """Ingest export lines as they arrive: accepted lines are appended to
    ``out_dir/trips``, rejected ones to ``out_dir/rejects``, one folder per
    micro-batch, each written once even when a batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_ingest(batch, f"{out_dir}/trips/batch={batch_id:012d}",
                       f"{out_dir}/rejects/batch={batch_id:012d}")

    query = (lines.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    schema = T.StructType(INGESTED_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    return (spark.read.schema(schema).parquet(f"{out_dir}/trips")
            .select(*INGESTED_SCHEMA.names))


def _maintain_and_read(spark: SparkSession, aggregate: DataFrame, keys: list[str],
                       out_dir: str) -> DataFrame:
    maintain_aggregate(spark, aggregate, keys, f"{out_dir}/table", f"{out_dir}/checkpoint")
    return read_aggregate(spark, aggregate.schema, keys, f"{out_dir}/table")
