"""The zone tables of a refinery deployment, each in its own folder under a base path."""

from pyspark.sql import SparkSession

from refinery.sources.location import Location
from refinery.sources.table import Table

# Catalog table names of the zones exposed to SQL users.
TABLE_NAMES = {
    "bronze": "movie_bronze",
    "silver": "movie_silver",
    "genres": "genre_silver",
    "languages": "language_silver",
}


class Zones:
    """Access to the four registered tables, auxiliary tables and streaming checkpoint paths.

    Deployments that share a catalog each need their own `database`, because table names are fixed.
    `format` is the file format for newly created tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        database: str | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.base = Location(spark, base)
        self.database = database
        self.format = format
        self.bronze = self.table("bronze")
        self.silver = self.table("silver")
        self.genres = self.table("genres")
        self.languages = self.table("languages")

    def path(self, folder: str) -> str:
        return f"{self.base.path}/{folder}"

    def table(self, folder: str) -> Table:
        name = TABLE_NAMES.get(folder)
        if name and self.database:
            name = f"{self.database}.{name}"
        return Table(self.spark, self.path(folder), name, self.format)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")
