"""Jobs that build and use the genre and language lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from refinery.plans import lookups
from refinery.plans.genre_names import fill_genre_names
from refinery.queries import common_sql as sql
from refinery.sources.datasets import read_dataset, create_sandbox_zones


def build_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the genre lookup from the genre arrays of all bronze records.

    Silver does not store nested arrays, so SQL users resolve genre ids to names with this table.
    """
    genres = lookups.genre_lookup(read_dataset(spark, data_dir, "stored_bronze"))
    return create_sandbox_zones(spark, data_dir).genres.overwrite(genres)


BUILD_GENRE_LOOKUP_SQL = """
    SELECT DISTINCT genre.id, genre.name
    FROM (SELECT unnest(movies.genres) AS genre FROM stored_bronze)
    WHERE genre.id IS NOT NULL AND genre.name <> ''"""


def build_language_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the language lookup from all bronze records.

    Ids are assigned from 0 in byte order, so the same set of languages always gets the same ids.
    """
    languages = lookups.language_lookup(read_dataset(spark, data_dir, "stored_bronze"))
    return create_sandbox_zones(spark, data_dir).languages.overwrite(languages)


BUILD_LANGUAGE_LOOKUP_SQL = """
    SELECT row_number() OVER (ORDER BY Originallanguage) - 1 AS id, Originallanguage
    FROM (SELECT DISTINCT movies.OriginalLanguage AS Originallanguage FROM stored_bronze)
    WHERE Originallanguage IS NOT NULL"""


def extend_language_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new languages from bronze to the stored lookup and return the full lookup.

    A rebuild would reassign ids that other tables already reference.
    """
    table = create_sandbox_zones(spark, data_dir, "languages").languages
    existing = table.read()
    new = lookups.extend_languages(
        read_dataset(spark, data_dir, "stored_bronze"), table
    )
    return existing.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )


EXTEND_LANGUAGE_LOOKUP_SQL = """
    SELECT id, originallanguage AS Originallanguage, false AS is_new FROM stored_languages
    UNION ALL
    SELECT (SELECT coalesce(max(id), -1) FROM stored_languages)
           + row_number() OVER (ORDER BY unseen), unseen, true
    FROM (
        SELECT movies.OriginalLanguage AS unseen FROM stored_bronze
        EXCEPT SELECT originallanguage FROM stored_languages)
    WHERE unseen IS NOT NULL"""


def upsert_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze genres into the stored lookup, keeping one name per id.

    An id with multiple names causes join fan-out, so the most frequent spelling in bronze is kept.
    Returns each id with the action applied to it.
    """
    table = create_sandbox_zones(spark, data_dir, "genres").genres
    return lookups.upsert_genres(read_dataset(spark, data_dir, "stored_bronze"), table)


UPSERT_GENRE_LOOKUP_SQL = """
    WITH uses AS (
        SELECT genre.id, genre.name, count(*) AS uses
        FROM (SELECT unnest(movies.genres) AS genre FROM stored_bronze)
        WHERE genre.id IS NOT NULL AND trim(genre.name, ' ') <> '' GROUP BY ALL),
    winners AS (
        SELECT id, first(name ORDER BY uses DESC, name) AS winner, count(*) AS spellings
        FROM uses GROUP BY id),
    stored AS (SELECT id, list(name ORDER BY name) AS names FROM stored_genres GROUP BY id)
    SELECT id, coalesce(winner, names[1]) AS name,
           CASE WHEN winner IS NULL THEN 'kept' WHEN names IS NULL THEN 'inserted'
                WHEN names = [winner] THEN 'unchanged' ELSE 'updated' END AS action,
           coalesce(spellings, 0) AS spellings
    FROM winners FULL JOIN stored USING (id)"""


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the bridge table that links movies to the genre lookup.

    Silver drops the genre arrays, so queries by genre must join through this table.
    """
    deliveries = read_dataset(spark, data_dir, "movie_raw")
    bridge = lookups.build_genre_bridge(
        deliveries, read_dataset(spark, data_dir, "stored_genres")
    )
    return create_sandbox_zones(spark, data_dir).table("movie_genres").overwrite(bridge)


MOVIE_GENRE_BRIDGE_SQL = f"""
    SELECT movie AS Id, genre_id, (min(place) - 1)::INTEGER AS position,
           (SELECT min(name) FROM stored_genres WHERE stored_genres.id = genre_id) AS genre_name
    FROM (
        SELECT movies.Id AS movie, unnest(movies.genres).id AS genre_id,
               generate_subscripts(movies.genres, 1) AS place
        FROM {sql.LATEST_DELIVERIES})
    WHERE genre_id IS NOT NULL GROUP BY movie, genre_id"""


def fill_blank_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries with blank genre names imputed, and return the affected entries.

    A blank name is replaced with the most frequent name for its genre id, or left blank if the id
    has no known name.
    """
    table = create_sandbox_zones(spark, data_dir).table("named_deliveries")
    return fill_genre_names(read_dataset(spark, data_dir, "movie_raw"), table)


FILL_BLANK_GENRE_NAMES_SQL = f"""
    WITH entries AS (
        SELECT delivery_id, (place - 1)::INTEGER AS position, genre.id AS genre_id, genre.name,
               coalesce(trim(genre.name, ' '), '') = '' AS blank
        FROM (
            SELECT delivery_id, unnest(movies.genres) AS genre,
                   generate_subscripts(movies.genres, 1) AS place
            FROM {sql.DELIVERIES})
        WHERE genre.id IS NOT NULL),
    usual AS (
        SELECT genre_id, first(name ORDER BY uses DESC, name) AS name
        FROM (SELECT genre_id, name, count(*) AS uses FROM entries WHERE NOT blank GROUP BY ALL)
        GROUP BY genre_id)
    SELECT delivery_id, position, genre_id, usual.name
    FROM entries LEFT JOIN usual USING (genre_id) WHERE blank"""


def silver_with_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with language codes replaced by surrogate keys, along with the language lookup.

    Joining the two tables reconstructs silver exactly.
    """
    zones = create_sandbox_zones(spark, data_dir)
    silver = read_dataset(spark, data_dir, "stored_silver")
    normalised = lookups.normalise_languages(silver, zones.languages)
    return zones.table("silver_normalised").overwrite(normalised)


SILVER_WITH_LANGUAGE_ID_SQL = """
    SELECT movie_id, budget AS Budget,
           CASE WHEN originallanguage IS NOT NULL
                THEN dense_rank() OVER (ORDER BY originallanguage NULLS LAST) - 1
           END AS language_id,
           revenue AS Revenue, price AS Price, runtime AS RunTime
    FROM stored_silver"""
