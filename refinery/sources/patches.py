"""Merge-on-read patches: row-level changes stored next to a large table and applied on read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

PATCH_KEY = "patch_key"


def build_patch_rows(
    changes_df: DataFrame, key_expr: str, inserts: bool, patch_number: int
) -> DataFrame:
    """Convert changes to the patch storage layout, with the merge settings as column metadata."""
    patch_values = struct(*[name for name in changes_df.columns if name != PATCH_KEY])
    return changes_df.select(
        col(PATCH_KEY).alias(PATCH_KEY, metadata={"key": key_expr, "inserts": inserts}),
        patch_values.alias("patch_values"),
        lit(patch_number).alias("patch_number"),
    )


def build_merge_on_read_sql(table_schema: StructType, patch_schema: StructType) -> str:
    """Build a query template over {stored} and {patches} that applies the latest patch per key."""
    merge_config = patch_schema[PATCH_KEY].metadata
    patched_columns = patch_schema["patch_values"].dataType.names
    select_exprs = [
        (
            f"if(patch_values IS NULL, `{name}`, patch_values.`{name}`) AS `{name}`"
            if name in patched_columns
            else f"`{name}`"
        )
        for name in table_schema.names
    ]
    latest_patches = f"""(
        SELECT {PATCH_KEY}, max_by(patch_values, patch_number) AS patch_values
        FROM {{patches}} GROUP BY {PATCH_KEY})"""
    join_key = merge_config["key"].replace("{", "{{").replace("}", "}}")
    join_clause = f"{latest_patches} ON {join_key} = {PATCH_KEY}"
    if not merge_config["inserts"]:
        return (
            f"SELECT {', '.join(select_exprs)} FROM {{stored}} LEFT JOIN {join_clause}"
        )
    patch_projection = ", ".join(
        f"patch_values.`{name}`" for name in table_schema.names
    )
    return f"SELECT * FROM {{stored}} ANTI JOIN {join_clause} UNION ALL SELECT {patch_projection} FROM {latest_patches}"
