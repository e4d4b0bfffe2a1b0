"""Detect duplicate movies, both within a single Id and across Ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    struct,
    substring,
    trim,
    when,
)

from refinery.functions.fields import record_fields
from refinery.functions.identity import KEY, record_key
from refinery.operators.components import connected_components
from refinery.operators.lookup import lookup
from refinery.schema import SILVER_COLUMNS
from refinery.sources.scratch import stage


def summarise_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Count the distinct deliveries, records, flattened rows and uploaders of each duplicated Id.

    Spark shuffles distinct counts by both Id and value, which spreads a hot Id across partitions.
    """
    records_df = deliveries.filter(col("movies.Id").isNotNull()).select(
        *record_fields("Id"),
        "delivery_id",
        "uploader",
        record_key(deliveries),
        struct(*record_fields(*SILVER_COLUMNS[1:])).alias("flat"),
    )
    counts_df = records_df.groupBy("Id").agg(
        count("*").alias("row_count"),
        count_distinct("delivery_id").alias("deliveries"),
        count_distinct(KEY).alias("distinct_records"),
        count_distinct("flat").alias("distinct_flat"),
        count_distinct("uploader").alias("uploaders"),
    )
    return counts_df.filter(col("row_count") > 1)


def cluster_films(deliveries: DataFrame) -> DataFrame:
    """Cluster Ids of the same film and return each Id with its cluster's smallest Id and size.

    Ids are linked by a shared match key: backdrop URL, or title and release date. Each Id links
    only to the smallest Id with that key, so a placeholder image on n movies produces n edges
    rather than n^2.
    """
    backdrop_url = col("movies.BackdropUrl")
    title = lower(trim("movies.Title"))
    release_date = substring("movies.ReleaseDate", 1, 10)
    match_keys = array(
        when(backdrop_url != "", array(backdrop_url)),
        when((title != "") & (release_date != ""), array(title, release_date)),
    )
    movie_keys_df = stage(
        deliveries.filter(col("movies.Id").isNotNull())
        .select(*record_fields("Id"), explode(match_keys).alias("trait"))
        .distinct()
    ).rows
    shared_keys_df = (
        movie_keys_df.dropna(subset="trait")
        .groupBy("trait")
        .agg(F.min("Id").alias("a"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup(movie_keys_df, shared_keys_df, "trait").select(
        "a", col("Id").alias("b")
    )

    components = stage(connected_components(edges).withColumnRenamed("node", "Id"))
    clusters_df = components.rows.groupBy("component").agg(
        F.min("Id").alias("smallest"), count("*").alias("size")
    )
    movies_df = lookup(
        lookup(movie_keys_df.select("Id").distinct(), components, "Id"),
        clusters_df,
        "component",
    )
    return movies_df.select(
        "Id",
        coalesce("smallest", "Id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
