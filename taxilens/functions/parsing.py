"""Text-to-value conversions for the raw CSV export.

The export holds 24 text fields per line.  Two rule sets exist: the default
one, which reads values the way their text means, and the as-coded one, which
keeps the legacy quirks (first character of money dropped, strict 32-bit
integers, no trimming).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field behind its comma: a double-quoted run (quotes doubled inside) with any text up
# to the next comma, or just such text.  Possessive repeats need no stack, however long a field is.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# Timestamp text in the export, e.g. '05/24/2014 01:15:00 PM'.
EXPORT_TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"
EXPORT_DATE_FORMAT = "MM/dd/yyyy"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, unquoting double-quoted ones.

    Empty fields are kept, also the first and last ones; an empty line gives
    [''].  Text after a closing quote belongs to the field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    quoted = r'^"([^"]*+(?:""[^"]*+)*+)"'

    def unquote(field: Column) -> Column:
        inside = F.regexp_extract(field, quoted, 1)
        behind = F.substring(field, F.length(inside) + 3, F.length(field))
        return F.when(field.rlike(quoted), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), behind)
                      ).otherwise(field)

    return F.transform(raw, unquote)


def plain_split(line: Column) -> Column:
    """Split on every comma, ignoring quotes, keeping trailing empty fields."""
    return F.split(line, ",", -1)


def kept_field_count(fields: Column) -> Column:
    """Number of fields once trailing empty ones are dropped."""
    first_nonempty_from_end = F.array_position(
        F.transform(F.reverse(fields), lambda f: f != F.lit("")), True)
    return F.when(first_nonempty_from_end == 0, F.lit(0)).otherwise(
        F.size(fields) - first_nonempty_from_end + 1)


def int_or_zero(text: Column, sql_type: str = "int") -> Column:
    """Trimmed text that is an integer within range, else 0 ('5.0' gives 0)."""
    t = F.trim(text)
    return F.coalesce(
        F.when(t.rlike(INTEGER_PATTERN), t.try_cast(sql_type)),
        F.lit(0).cast(sql_type))


def strict_int_or_zero(text: Column, sql_type: str = "int") -> Column:
    """Untrimmed signed digits fitting 32 bits, else 0 (' 5' and 11-digit tracts give 0)."""
    return F.coalesce(
        F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int")).cast(sql_type),
        F.lit(0).cast(sql_type))


def number_or_zero(text: Column, sql_type: str) -> Column:
    """A decimal number (surrounding spaces allowed), else 0; 'NaN' and '41.5d' are none."""
    t = F.trim(text)
    return F.coalesce(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(sql_type)), F.lit(0).cast(sql_type))


def money_or_zero(text: Column) -> Column:
    """'$12.50' and '"$1,234.50"' read as amounts; '-$3.00' is -3.00; else 0."""
    return number_or_zero(F.regexp_replace(text, r"[$,]", ""), "decimal(12,2)")


def money_first_char_dropped(text: Column) -> Column:
    """The as-coded money rule: drop the first character, whatever it is."""
    return number_or_zero(F.substring(text, 2, 2 ** 30), "decimal(12,2)")


def export_timestamp(text: Column) -> Column:
    """'MM/dd/yyyy hh:mm:ss AM' as timestamp_ntz.

    When only the date part (before the first space) reads, the time is
    midnight; a blank or unreadable date gives null.
    """
    full_ok = F.try_to_timestamp(text, F.lit(EXPORT_TIMESTAMP_FORMAT)).isNotNull()
    date_only = F.try_to_date(F.substring_index(text, " ", 1), EXPORT_DATE_FORMAT)
    return (F.when(full_ok, F.to_timestamp_ntz(text, F.lit(EXPORT_TIMESTAMP_FORMAT)))
            .otherwise(date_only.cast("timestamp_ntz")))
