"""Build the genre and language lookup tables and the tables that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from refinery.functions.fields import has_text
from refinery.operators.lookup import lookup
from refinery.operators.ordered import with_row_number
from refinery.operators.ranking import most_frequent
from refinery.operators.records import get_latest_records
from refinery.schema import GENRE_SCHEMA
from refinery.sources.scratch import stage
from refinery.sources.table import Table

# Lookup table column for the record field OriginalLanguage; note the different casing.
LANGUAGE_COLUMN = "Originallanguage"


def is_named_genre(genre: Column) -> Column:
    """Check whether a genre entry has an id and a non-empty name."""
    return genre["id"].isNotNull() & (genre["name"] != "")


def genre_entries(df: DataFrame) -> DataFrame:
    """Explode the genre arrays and return the id and name of each named entry.

    With schema inference, one malformed array or entry causes all to be read as JSON strings.
    """
    genres = col("movies.genres")
    data_type = df.select("movies.genres").schema[0].dataType
    if data_type == StringType():
        genres = from_json(genres, ArrayType(GENRE_SCHEMA))
    elif data_type.elementType == StringType():
        genres = transform(genres, lambda entry: from_json(entry, GENRE_SCHEMA))
    entries = df.select(explode(genres).alias("genre"))
    return entries.filter(is_named_genre(col("genre"))).select("genre.id", "genre.name")


def languages(df: DataFrame) -> DataFrame:
    """Select each record's language, dropping nulls. Relies on case-insensitive name resolution."""
    return df.select(f"movies.{LANGUAGE_COLUMN}").filter(
        col(LANGUAGE_COLUMN).isNotNull()
    )


def genre_lookup(df: DataFrame) -> DataFrame:
    """Return distinct genre (id, name) pairs. An id with several spellings has several rows."""
    return genre_entries(df).distinct()


def language_lookup(df: DataFrame, reproducible: bool = True) -> DataFrame:
    """Return the distinct languages, each with a surrogate key.

    If `reproducible`, ids are consecutive from 0 in byte order. Otherwise they are unique but
    depend on the partitioning, and no sort is needed.
    """
    distinct_languages = languages(df).distinct()
    if reproducible:
        return assign_language_ids(distinct_languages)
    return distinct_languages.select(
        monotonically_increasing_id().alias("id"), LANGUAGE_COLUMN
    )


def assign_language_ids(df: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive ids to distinct languages in byte order."""
    return with_row_number(df, [LANGUAGE_COLUMN], "id", start).select("id", *df.columns)


def find_new_languages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct languages missing from the lookup, with ids following its maximum id."""
    max_id = existing.agg(F.max("id")).first()[0]
    new_languages = incoming.join(existing, LANGUAGE_COLUMN, "left_anti")
    return assign_language_ids(new_languages, 0 if max_id is None else max_id + 1)


def extend_languages(bronze: DataFrame, table: Table) -> DataFrame:
    """Append new languages from bronze to the lookup and return them. Existing ids don't change."""
    if not table.exists():
        return table.write(language_lookup(bronze))
    return table.write(find_new_languages(languages(bronze).distinct(), table.read()))


def extend_genres(bronze: DataFrame, table: Table) -> DataFrame:
    """Append new genre (id, name) pairs from bronze to the lookup and return them."""
    incoming = genre_lookup(bronze)
    table.create(incoming.schema)
    return table.write(incoming.join(table.read(), ["id", "name"], "left_anti"))


def get_most_common_genre_names(df: DataFrame) -> DataFrame:
    """Return each genre id's most common non-blank name and its number of name `variants`."""
    return most_frequent(genre_entries(df).filter(has_text(col("name"))), "id", "name")


def upsert_genres(bronze: DataFrame, table: Table) -> DataFrame:
    """Upsert genres into the lookup, one name per id, and return each row with the action taken.

    Uses the most common spelling in bronze. Genres that are no longer in bronze are retained.
    """
    name, min_name = col("name"), col("first")
    existing = (
        table.read()
        .groupBy("id")
        .agg(F.min(name).alias("first"), F.max(name).alias("last"))
    )
    action = (
        when(name.isNull(), "kept")
        .when(min_name.isNull(), "inserted")
        .when((name == min_name) & (name == col("last")), "unchanged")
        .otherwise("updated")
    )
    merged = get_most_common_genre_names(bronze).join(existing, "id", "full")
    report = merged.select(
        "id",
        coalesce(name, min_name).alias("name"),
        action.alias("action"),
        coalesce("variants", lit(0)).alias("spellings"),
    )
    report = stage(report).rows
    table.overwrite(report, exclude=["action", "spellings"])
    return report


def build_genre_bridge(deliveries: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the movie-genre bridge table from the latest records, with position and lookup name."""
    ids = col("genres.id")
    entries = get_latest_records(deliveries, "genres").select(
        "Id",
        ids.alias("ids"),
        explode(array_distinct(array_compact(ids))).alias("genre_id"),
    )
    position = (array_position("ids", col("genre_id")) - 1).cast("int")
    bridge = entries.select("Id", "genre_id", position.alias("position"))
    names = genres.groupBy(col("id").alias("genre_id")).agg(
        F.min("name").alias("genre_name")
    )
    return lookup(bridge, names, "genre_id")


def normalise_languages(silver: DataFrame, table: Table) -> DataFrame:
    """Overwrite the lookup from silver, and return silver with languages replaced by their ids."""
    df = silver.withColumnRenamed("OriginalLanguage", LANGUAGE_COLUMN)
    table.overwrite(assign_language_ids(df.select(LANGUAGE_COLUMN).dropna().distinct()))
    return lookup(df, table.stored(), LANGUAGE_COLUMN).select(
        "movie_id",
        "Budget",
        col("id").alias("language_id"),
        "Revenue",
        "Price",
        "RunTime",
    )
