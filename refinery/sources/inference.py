"""Read landing files with an inferred record schema."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    schema_of_variant_agg,
    sha2,
    try_parse_json,
    variant_get,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from refinery.schema import FILE_MARKER, RECORD_SCHEMA
from refinery.session import settings
from refinery.sources.archive import restore_files
from refinery.sources.landing import awkwardly_named, read_plainly_named
from refinery.sources.scratch import new_scratch_folder, stage

# Matches OBJECT, the struct keyword in variant schemas. Quoted field names are captured to skip them.
_OBJECT_TYPE_PATTERN = re.compile(r"(`[^`]*`)|OBJECT(?=<)")


def read_inferred_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per record into the `movies` column, inferring the schema from all records.

    The files are opened once, and the schema is merged from the records alone. Inferring from whole
    files would let one malformed envelope cause all other envelopes to be read as strings.

    Mixed-type fields become strings, preserving the original formatting of numbers. A declared
    field that is always missing or empty keeps its declared type. Duplicate keys use the last value.
    Keys that differ only in case are separate fields. A table cannot hold both names, so all but
    the declared spelling, or else the first in sort order, get a numeric suffix, as in `runtime_2`.
    """
    raw_df = read_plainly_named(spark, folder, StringType())
    if special_name_files := awkwardly_named(spark, folder):
        raw_df = raw_df.union(_read_raw_records(special_name_files))
    return _parse_with_inferred_schema(raw_df)


def infer_records(files: DataFrame) -> DataFrame:
    """Parse records like `read_inferred_records`, from rows of `file_path` and `file_text`."""
    return _parse_with_inferred_schema(_read_raw_records(files))


def _read_raw_records(files: DataFrame) -> DataFrame:
    """Copy the files to scratch space under safe names and read their records as JSON strings.

    The copies are needed because only Spark's file source preserves the formatting of numbers.
    """
    folder = new_scratch_folder(files.sparkSession, "copies").path
    safe_name = concat(lit(FILE_MARKER), sha2("file_path", 256))
    restore_files(files.withColumn("file_path", safe_name), folder)
    return read_plainly_named(files.sparkSession, folder, StringType())


def _parse_with_inferred_schema(raw_df: DataFrame) -> DataFrame:
    """Stage the records as JSON Lines, infer their schema, and read them back with it."""
    spark = raw_df.sparkSession
    record_col = col("movies")
    record_json = coalesce(
        replace(replace(record_col, lit("\n")), lit("\r")), lit("null")
    )
    json_line = concat(lit('{"movies":'), record_json, lit("}"))
    jsonl_path = new_scratch_folder(spark, "records").path
    raw_df.filter(record_col.isNull() | record_col.startswith("{")).select(
        json_line
    ).write.text(jsonl_path)

    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        variant_col = variant_get(try_parse_json("value"), "$.movies", "variant")
        variant_ddl = (
            spark.read.text(jsonl_path)
            .agg(schema_of_variant_agg(variant_col))
            .first()[0]
        )
    inferred_type = DataType.fromDDL(
        _OBJECT_TYPE_PATTERN.sub(lambda match: match[1] or "STRUCT", variant_ddl)
    )
    record_type = _to_json_reader_type(inferred_type, RECORD_SCHEMA)

    def read_records() -> DataFrame:
        schema = StructType().add("movies", record_type)
        return spark.read.json(jsonl_path, schema).select(
            record_col.cast(_disambiguate_field_names(record_type)).alias("movies")
        )

    if _disambiguate_field_names(record_type) == record_type:
        return read_records()
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        return stage(read_records()).rows


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Return the names, adding a numeric suffix to case-insensitive duplicates of earlier ones."""
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())


def _to_json_reader_type(inferred: DataType, declared: DataType | None) -> DataType:
    """Map an inferred variant type to a JSON reader type: fractional to double, mixed to string.

    A field whose inferred type is incompatible with its declared type also falls back to string.
    """
    if isinstance(inferred, NullType):
        return declared or StringType()
    expected_class = (
        NumericType if isinstance(declared, NumericType) else type(declared or inferred)
    )
    if not isinstance(inferred, expected_class):
        return StringType()
    if isinstance(inferred, ArrayType):
        return ArrayType(
            _to_json_reader_type(
                inferred.elementType, declared and declared.elementType
            )
        )
    if isinstance(inferred, StructType):
        declared_types = {field.name: field.dataType for field in declared or []}
        types = declared_types | {
            f.name: _to_json_reader_type(f.dataType, declared_types.get(f.name))
            for f in inferred
        }
        fields = [StructField(name, types[name]) for name in sorted(types)]
        return StructType(fields) if fields else StringType()
    if isinstance(inferred, FractionalType):
        return DoubleType()
    return inferred if isinstance(inferred, (LongType, BooleanType)) else StringType()


def _disambiguate_field_names(
    data_type: DataType, declared: DataType | None = RECORD_SCHEMA
) -> DataType:
    """Recursively rename struct fields to resolve case-insensitive name collisions."""
    if isinstance(data_type, ArrayType):
        declared_element = (
            declared.elementType if isinstance(declared, ArrayType) else None
        )
        return ArrayType(
            _disambiguate_field_names(data_type.elementType, declared_element)
        )
    if not isinstance(data_type, StructType):
        return data_type
    declared_types = (
        {f.name: f.dataType for f in declared}
        if isinstance(declared, StructType)
        else {}
    )
    declared_first = sorted(
        data_type.names, key=lambda name: name not in declared_types
    )
    rename_map = dict(zip(declared_first, disambiguate_names(declared_first)))
    return StructType(
        [
            StructField(
                rename_map[f.name],
                _disambiguate_field_names(f.dataType, declared_types.get(f.name)),
            )
            for f in data_type
        ]
    )
