"""Checks for content in landing files that the standard read silently ignores.

Each check takes the output of `landing.read_files`: file_path, modified_at and file_text.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    min_by,
    nullif,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from refinery.functions.json_text import (
    STRICT_JSON,
    is_blank,
    is_ill_typed,
    is_one_document,
    json_type,
    loose_number,
    opens_with_document,
    parse_envelope,
    records_in,
)
from refinery.functions.salvage import extract_lost_records
from refinery.operators.lookup import lookup
from refinery.schema import FILE_MARKER, MONEY_FIELDS, RECORD_SCHEMA, INTEGER_FIELDS
from refinery.sources.landing import unpack_files
from refinery.sources.scratch import stage

log = logging.getLogger(__name__)

SELECTED = "selected"
_NUMBER_FIELDS = (*INTEGER_FIELDS, *MONEY_FIELDS)

# Record schemas that preserve raw values as variants, for all fields or only the numeric ones.
_VARIANT_FIELDS_TYPE = MapType(StringType(), VariantType())
_VARIANT_NUMBERS_TYPE = StructType(
    [StructField(name, VariantType()) for name in _NUMBER_FIELDS]
)


def classify_files(files: DataFrame) -> DataFrame:
    """Return each file's selection decision, its size and the selected file it duplicates, if any.

    File contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digest = when(_selection_decision() == SELECTED, sha2("file_text", 256))
    listing = stage(
        files.select(
            "file_path",
            "modified_at",
            _selection_decision().alias("decision"),
            octet_length("file_text").cast("bigint").alias("size_bytes"),
            digest.alias("digest"),
        )
    ).rows
    selected = listing.filter(col("decision") == SELECTED)
    if selected.isEmpty():
        log.warning(
            "no file is selected: none outside subfolders has %r in its name",
            FILE_MARKER,
        )

    original = min_by("file_path", struct("modified_at", "file_path")).alias("original")
    dupes = (
        selected.groupBy("digest")
        .agg(original, count("*").alias("files"))
        .filter("files > 1")
    )
    copy_of = nullif("original", "file_path").alias("copy_of")
    return lookup(listing, dupes, "digest").select(
        "file_path", "decision", "size_bytes", copy_of
    )


def find_unusable_files(files: DataFrame) -> DataFrame:
    """Return selected files that lose data in the standard read, with first problem and text."""
    text = col("file_text")
    records = col("records")
    records_read = coalesce(array_size(records), lit(0)).cast("bigint")

    def has_type_mismatch(record: Column) -> Column:
        return reduce(or_, [is_ill_typed(record, field) for field in _NUMBER_FIELDS])

    parse_error = when(is_blank(text), "blank").when(
        opens_with_document(text), "extra_text"
    )
    problem = (
        when(~is_one_document(text), parse_error.otherwise("unparsable"))
        .when(records_read == 0, "no_records")
        .when(exists(records, has_type_mismatch), "ill_typed")
    )
    # Use explode to drop valid files; a filter would parse each file again for its predicate.
    return (
        _filter_selected_files(files)
        .withColumn("envelope", parse_envelope(text, _VARIANT_NUMBERS_TYPE))
        .withColumn("records", records_in(col("envelope"), _VARIANT_NUMBERS_TYPE))
        .withColumn("problem", explode(array_compact(array(problem))))
        .select("file_path", "problem", records_read.alias("records_read"), "file_text")
    )


def infer_field_types(files: DataFrame) -> DataFrame:
    """Infer a common type for each record field and count its non-null values."""
    values = _parse_variant_records(files, _VARIANT_FIELDS_TYPE).select(
        explode("movies").alias("field", "value")
    )
    type_counts = values.groupBy("field", json_type(col("value")).alias("type")).count()
    types = sort_array(collect_list("type"))
    common_type = (
        when(size(types) == 1, get(types, 0))
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    non_null_count = F.sum(when(col("type").isNotNull(), col("count")).otherwise(0))
    return type_counts.groupBy("field").agg(
        common_type.alias("inferred_type"), non_null_count.alias("filled_records")
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Count records with an unknown, missing or wrongly typed field, by file, field and issue."""
    record = col("movies")
    actual_fields = map_keys(record)
    expected_fields = lit(RECORD_SCHEMA.names)
    type_mismatches = [
        when(is_ill_typed(record, field), field) for field in _NUMBER_FIELDS
    ]
    issues = create_map(
        *(lit("unknown"), array_except(actual_fields, expected_fields)),
        *(lit("absent"), array_except(expected_fields, actual_fields)),
        *(lit("ill_typed"), array_compact(array(*type_mismatches))),
    )
    return (
        _parse_variant_records(files, _VARIANT_FIELDS_TYPE)
        .select("file_path", explode(issues).alias("issue", "fields"))
        .select("file_path", explode("fields").alias("field"), "issue")
        .groupBy("file_path", "field", "issue")
        .agg(count("*").alias("record_count"))
    )


def cast_numbers(files: DataFrame) -> DataFrame:
    """Cast numeric fields to their silver types and count the failed casts per record.

    Casting is lenient: it also handles strings and fractional values.
    """
    record = col("movies")
    column_names = {
        field: "movie_id" if field == "Id" else field for field in _NUMBER_FIELDS
    }
    casts = {
        name: loose_number(record[field], whole=field in INTEGER_FIELDS)
        for field, name in column_names.items()
    }
    rejected_count = sum(
        (json_type(record[field]).isNotNull() & col(name).isNull()).cast("int")
        for field, name in column_names.items()
    )
    typed_df = _parse_variant_records(files, _VARIANT_NUMBERS_TYPE).withColumns(casts)
    return typed_df.select(
        "file_path", "position", *casts, rejected_count.alias("rejected_values")
    )


def recover_records(files: DataFrame) -> DataFrame:
    """Recover complete records from trailing or malformed JSON documents.

    Returns file_path, position, cause and movies. Well-formed files are filtered out in the JVM,
    so only malformed files are scanned in Python.
    """
    text = col("file_text")
    malformed_files = _filter_selected_files(files).filter(~is_one_document(text))
    recovered = malformed_files.select("file_path", inline(extract_lost_records(text)))
    return recovered.withColumn(
        "movies", from_json("record", RECORD_SCHEMA, STRICT_JSON)
    ).drop("record")


def _selection_decision() -> Column:
    path = col("file_path")
    return (
        when(path.contains("/"), "subfolder")
        .when(path.contains(FILE_MARKER), SELECTED)
        .otherwise("other_name")
    )


def _filter_selected_files(files: DataFrame) -> DataFrame:
    return files.filter(_selection_decision() == SELECTED)


def _parse_variant_records(files: DataFrame, record_type: DataType) -> DataFrame:
    """Parse the non-null records of selected files. Null records still count toward `position`."""
    return unpack_files(_filter_selected_files(files), record_type).filter(
        col("movies").isNotNull()
    )
