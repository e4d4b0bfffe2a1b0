"""Fill in blank names in the nested genre arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    map_from_entries,
    posexplode,
    struct,
    transform,
)

from refinery.functions.fields import has_text
from refinery.operators.lookup import lookup
from refinery.operators.records import deduplicate_deliveries
from refinery.plans.lookups import get_most_common_genre_names
from refinery.sources.scratch import stage
from refinery.sources.table import Table


def fill_genre_names(deliveries: DataFrame, table: Table) -> DataFrame:
    """Replace blank genre names with the id's most common name and overwrite `table`.

    Returns the blank entries with their replacement names (null if the id has no known name).
    Only the blank entries are joined to the names; the arrays are then patched by position.
    """
    genre_arrays = deduplicate_deliveries(
        deliveries, struct("movies.genres").alias("movies")
    )
    names = get_most_common_genre_names(genre_arrays).select(
        col("id").alias("genre_id"), "name"
    )

    entry = col("entry")
    blank_entries = (
        deliveries.select(
            "delivery_id", posexplode("movies.genres").alias("position", "entry")
        )
        .filter(entry["id"].isNotNull() & ~has_text(entry["name"]))
        .select("delivery_id", "position", entry["id"].alias("genre_id"))
        .distinct()
    )
    replacements = stage(lookup(blank_entries, names, "genre_id")).rows

    # Each collected map is bounded by the size of a single delivery's genre array.
    patch = map_from_entries(collect_list(struct("position", "name"))).alias("patch")
    patches = replacements.dropna(subset="name").groupBy("delivery_id").agg(patch)

    def apply_patch(genre: Column, position: Column) -> Column:
        return genre.withField("name", coalesce(col("patch")[position], genre["name"]))

    patched_record = col("movies").withField(
        "genres", transform("movies.genres", apply_patch)
    )
    joined = deliveries.dropDuplicates(["delivery_id"]).join(
        patches, "delivery_id", "left"
    )
    table.overwrite(joined.withColumn("movies", patched_record), exclude=["patch"])
    return replacements
