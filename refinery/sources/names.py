"""Catalog registration of zone tables for SQL access."""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry
from pyspark.sql.types import StructType

_TABLE_MARKER = "Refinery zone table"


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, format: str
) -> None:
    """Register the files at `path` as an external table.

    If the schema and format are unchanged, the location is updated atomically without a drop.
    """
    schema_hash = hashlib.sha256(schema.simpleString().encode()).hexdigest()[:16]
    description = f"{_TABLE_MARKER}, {format} with schema {schema_hash}"
    entry = _get_catalog_entry(spark, name)
    if entry and entry.description == description:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
        return
    unregister(spark, name)
    spark.catalog.createTable(
        name, path, format, schema, description, recursiveFileLookup="true"
    )


def get_backing_table_names(name: str) -> dict[str, str]:
    """Return the names of the two external tables that back a patched table's view."""
    return {suffix: f"{name}_{suffix}" for suffix in ("stored", "patches")}


def register_view(spark: SparkSession, name: str, query_template: str) -> None:
    """Create or replace a view. The template refers to backing tables as {stored} and {patches}."""
    entry = _get_catalog_entry(spark, name)
    query = query_template.format(**get_backing_table_names(name))
    if entry and entry.description != _TABLE_MARKER:
        unregister(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{_TABLE_MARKER}' AS {query}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog, if it exists, without deleting its data."""
    entry = _get_catalog_entry(spark, name)
    if entry and entry.description == _TABLE_MARKER:
        spark.sql("DROP VIEW IDENTIFIER(:name)", {"name": name})
        for backing_table in get_backing_table_names(name).values():
            unregister(spark, backing_table)
    elif entry and entry.tableType == "EXTERNAL":
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    elif entry:
        raise ValueError(
            f"{name} is not an external table; dropping it could lose data"
        )


def get_registered_format(spark: SparkSession, name: str) -> str:
    """Return the table's file format as recorded in the catalog."""
    details = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}).collect()
    return {row.col_name: row.data_type for row in details}["Provider"].lower()


def _get_catalog_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    return spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
