"""Column helpers for record fields, all independent of the session time zone and ANSI mode."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    trim,
    typeof,
    unix_micros,
    when,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_DECIMAL_PATTERN = r"^ *([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?) *\z"


def to_int32(name: str) -> Column:
    """Cast a number or decimal string to int32, truncating toward zero. Overflow yields null."""
    return _cast_number(name, "int", "decimal(38, 27)")


def to_double(name: str) -> Column:
    """Cast a number or decimal string to double."""
    return _cast_number(name, "double", "double")


@cache
def _cast_number(name: str, kind: str, text_as: str) -> Column:
    """Cast a column to type `kind`, parsing strings as type `text_as` first.

    Schema inference types a field as string if any record has a string value for it. Spark
    constant-folds the type check.
    """
    value = col(name)
    parsed = regexp_extract(value.cast("string"), _DECIMAL_PATTERN, 1).try_cast(text_as)
    is_string = typeof(value) == "string"
    return when(is_string, parsed.try_cast(kind)).otherwise(value.try_cast(kind))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so its negation matches all remaining rows."""
    return coalesce(condition, lit(False))


def has_text(text: Column) -> Column:
    """Check whether a string contains a non-space character. Never returns null."""
    return holds(trim(text) != "")


def positive_or_null(name: str) -> Column:
    """Return the value if positive, else null. Sources use 0 or -1 for unknown amounts."""
    return when(col(name) > 0, col(name))


def total(values: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(((micros - pmod(micros, lit(DAY))) / DAY).cast("int"))


def genre_ids(genres_col: str = "genres") -> Column:
    """Return the distinct non-null ids in a genre array, or an empty array if it is null."""
    ids = array_distinct(array_compact(col(f"{genres_col}.id")))
    return coalesce(ids, array().cast("array<bigint>"))


def release_year(date_col: str = "ReleaseDate") -> Column:
    """Extract the leading four-digit year from a release date, even if the rest is malformed."""
    return regexp_extract(date_col, "^[0-9]{4}", 0).try_cast("int")


def record_fields(*field_names: str) -> list[Column]:
    """Project fields of the nested record as top-level columns."""
    return [col(f"movies.{name}").alias(name) for name in field_names]


@cache
def silver_fields(typed: bool = True) -> tuple[Column, ...]:
    """Project the six silver columns from the record. If `typed` is false, RunTime is not cast."""
    runtime = to_int32("movies.RunTime") if typed else col("movies.RunTime")
    return (
        to_int32("movies.Id").alias("movie_id"),
        to_double("movies.Budget").alias("Budget"),
        col("movies.OriginalLanguage").alias("OriginalLanguage"),
        to_double("movies.Revenue").alias("Revenue"),
        to_double("movies.Price").alias("Price"),
        runtime.alias("RunTime"),
    )
