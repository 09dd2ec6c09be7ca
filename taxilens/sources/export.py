"""Ingest of the raw CSV trip export into the typed trips table.

The export arrives as text lines (file_name, line_no, line).  Each line is a
CSV record of the 24 trip fields.  Headers repeat at the start of every file
(and sometimes mid-file); short lines and lines whose last field is blank are
rejected.  Everything is column expressions, so the whole ingest is one
narrow, codegen'd stage per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions import parsing as P
from taxilens.schema import (
    FLOAT_FIELDS, INT_FIELDS, MONEY_FIELDS, N_TRIP_FIELDS, TIME_FIELDS, TRIP_FIELDS,
)

HEADER_SECOND_FIELD = "Taxi ID"


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread the lines over all cores when the input has fewer splits than that.

    Parsing is CPU-bound; a small export in one Parquet row group would
    otherwise be parsed by one task.  Inputs that already arrive in many
    splits are left alone, so large exports are not shuffled.
    """
    try:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        splits = lines.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as is
        return lines
    return lines.repartition(cores) if splits < cores else lines


def _parsed(lines: DataFrame, *keep: str) -> DataFrame:
    # Exploding a one-element array makes the parsed fields a column of their
    # own: later filters read it instead of re-running the parse per condition.
    return lines.select("file_name", "line_no", *keep,
                        F.explode(F.array(P.csv_fields(F.col("line")))).alias("fields"))


def _is_header(fields):
    return F.get(fields, 1).eqNullSafe(F.lit(HEADER_SECOND_FIELD))


def scan_trip_lines(lines: DataFrame) -> DataFrame:
    """Each export line's CSV fields as text, header records dropped.

    Columns: file_name, line_no, fields (array<string>, all fields, trailing
    empty ones kept, quoted fields unquoted).
    """
    return _parsed(spread_lines(lines)).where(~_is_header(F.col("fields")))


def _keep_complete(records: DataFrame) -> DataFrame:
    kept = P.kept_field_count(F.col("fields"))
    return (records.where(kept >= N_TRIP_FIELDS)
            .withColumn("fields", F.slice(F.col("fields"), 1, N_TRIP_FIELDS)))


def drop_short_records(records: DataFrame) -> DataFrame:
    """Keep records with all 24 trip fields once trailing empty fields are dropped.

    A blank 24th field therefore drops the record; a 25th field is ignored.
    Output fields hold exactly the first 24 values.
    """
    return _keep_complete(records)


def _typed_default(name: str, text: Column) -> Column:
    if name in INT_FIELDS:
        sql_type = "bigint" if name.endswith("_tract") else "int"
        return P.int_or_zero(text, sql_type)
    if name in MONEY_FIELDS:
        return P.money_or_zero(text)
    if name in FLOAT_FIELDS:
        return P.number_or_zero(text, "decimal(10,2)" if name == "trip_miles" else "double")
    if name in TIME_FIELDS:
        return P.export_timestamp(text)
    return text


def _typed_as_coded(name: str, text: Column) -> Column:
    if name in INT_FIELDS:
        return P.strict_int_or_zero(text, "bigint" if name.endswith("_tract") else "int")
    if name in MONEY_FIELDS:
        return P.money_first_char_dropped(text)
    if name in FLOAT_FIELDS:
        return P.number_or_zero(text, "decimal(10,2)" if name == "trip_miles" else "double")
    if name in TIME_FIELDS:
        return P.export_timestamp(text)
    return text


def type_trip_fields(records: DataFrame, as_coded: bool = False) -> DataFrame:
    """Turn 24 text fields into the typed trip columns in one projection."""
    convert = _typed_as_coded if as_coded else _typed_default
    fields = F.col("fields")
    typed = [convert(name, F.get(fields, i)).cast(dtype).alias(name)
             for i, (name, dtype) in enumerate(TRIP_FIELDS)]
    return records.select("file_name", "line_no", *typed)


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse every line once: file_name, line_no, line, fields and reason.

    reason is null for a line that becomes a trip, 'header' when its second
    field is exactly 'Taxi ID', and 'short' when fewer than 24 fields remain
    after trailing empty ones are dropped.  The typed trips and the
    rejects are both cut from it.
    """
    fields = F.col("fields")
    short = P.kept_field_count(fields) < N_TRIP_FIELDS
    reason = F.when(_is_header(fields), F.lit("header")).when(short, F.lit("short"))
    return _parsed(spread_lines(lines), "line").withColumn("reason", reason)


def accepted_trips(parsed: DataFrame) -> DataFrame:
    """The typed trips of parsed lines without a reject reason."""
    records = (parsed.where(F.col("reason").isNull())
               .select("file_name", "line_no",
                       F.slice(F.col("fields"), 1, N_TRIP_FIELDS).alias("fields")))
    return type_trip_fields(records)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, reason and the original line of every rejected line."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def ingest_trip_export(lines: DataFrame) -> DataFrame:
    """Typed trips from the raw export: headers and short lines dropped.

    Integer fields are trimmed integers in range, else 0; money drops '$' and
    ',' ; timestamps fall back to midnight when only the date reads.  One row
    per accepted line, keyed by (file_name, line_no).
    """
    return accepted_trips(parse_export(lines))


def ingest_trip_export_as_coded(lines: DataFrame) -> DataFrame:
    """The legacy ingest: substring header test, plain comma split,
    first character of money dropped, strict 32-bit integers."""
    records = (spread_lines(lines).where(~F.col("line").contains(HEADER_SECOND_FIELD))
               .select("file_name", "line_no", P.plain_split(F.col("line")).alias("fields")))
    return type_trip_fields(_keep_complete(records), as_coded=True)


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Every export line that ingest_trip_export does not accept, with its reason.

    reason is 'header' when the second field is exactly 'Taxi ID', else
    'short' (fewer than 24 fields after trailing empty ones are dropped).
    """
    return rejected_lines(parse_export(lines))


def with_file_order(ingested: DataFrame, lines: DataFrame) -> DataFrame:
    """Give ingested trips an export_seq that follows file order.

    The raw export has no export_seq; its order is (file_name, line_no).
    Ranking through a global window would pull every row into one task, so
    the sequence is built from two parts: a dense rank of the file name
    (read from the unparsed ``lines``, one row per name) and the line number.
    Ordering by the packed value is the same as ordering by
    (file_name, line_no).
    """
    files = (lines.select("file_name").distinct()
             .withColumn("file_rank", F.dense_rank().over(
                 _file_window())))
    line_bits = 32
    seq = (F.col("file_rank").cast("bigint") * F.lit(1 << line_bits)) + F.col("line_no")
    return (ingested.join(files, "file_name")
            .withColumn("export_seq", seq)
            .drop("file_rank"))


def _file_window():
    from pyspark.sql import Window
    return Window.orderBy("file_name")
