"""Record keys and fingerprints. A record is identified by its full content, not its Id."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, struct, transform, when, xxhash64
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

KEY = "record_key"
FINGERPRINT = "fingerprint"

# Keys are persisted in streaming state and tables, so they must not depend on session config.
_CANONICAL_JSON = "map('ignoreNullFields', 'true', 'timeZone', 'UTC')"


def record_key(df: DataFrame, record: str = "movies") -> Column:
    """Return a 32-byte record key: the SHA-256 digest of the record's canonical JSON.

    Grouping and joining on it keeps plot text and genre arrays out of shuffles and state stores.
    Spark's hash and xxhash64 are unsuitable: they skip nulls, and 64-bit hashes collide across
    billions of records. All null records share the empty key. The key is non-nullable, so joins
    do not add a null filter that would evaluate it a second time.
    """
    return F.expr(record_key_sql(df.schema[record].dataType, record)).alias(KEY)


def with_record_key(df: DataFrame, record: str = "movies") -> DataFrame:
    """Add the record key column."""
    return df.withColumn(KEY, record_key(df, record))


def record_fingerprint(df: DataFrame, record: str = "movies") -> Column:
    """Return a 64-bit hash of a non-null record, for estimates that tolerate rare collisions.

    It is much cheaper than the record key. Spark's hash ignores nulls and array boundaries, so
    null positions and array sizes are also hashed at every nesting level.
    """
    content = col(record)
    signature = _structure_signature(content, df.schema[record].dataType)
    return when(content.isNotNull(), xxhash64(content, signature)).alias(FINGERPRINT)


@cache
def record_key_sql(kind: DataType, record: str = "movies") -> str:
    """Return the record key as a SQL expression string, for use in views."""
    normalized_sql = _normalize_negative_zeros(_quote_identifier(record), kind)
    return (
        f"coalesce(unhex(sha2(to_json({normalized_sql}, {_CANONICAL_JSON}), 256)), X'')"
    )


def _structure_signature(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        elements = transform(
            value, lambda element: _structure_signature(element, kind.elementType)
        )
        return struct(value.isNull(), array_size(value), elements)
    if isinstance(kind, StructType):
        return struct(
            value.isNull(),
            *[_structure_signature(value[f.name], f.dataType) for f in kind],
        )
    return value.isNull()


def _normalize_negative_zeros(expr: str, kind: DataType) -> str:
    """Build SQL to replace -0.0 with 0.0 recursively. They are equal but serialize differently."""
    if not _contains_floats(kind):
        return expr
    if isinstance(kind, ArrayType):
        return f"transform({expr}, element -> {_normalize_negative_zeros('element', kind.elementType)})"
    if isinstance(kind, StructType):
        fields = [(_quote_identifier(field.name), field.dataType) for field in kind]
        field_exprs = [
            f"{_normalize_negative_zeros(f'{expr}.{name}', dtype)} AS {name}"
            for name, dtype in fields
        ]
        return f"CASE WHEN {expr} IS NOT NULL THEN struct({', '.join(field_exprs)}) END"
    return f"({expr} + 0.0D)"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _contains_floats(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return _contains_floats(kind.elementType)
    if isinstance(kind, StructType):
        return any(_contains_floats(field.dataType) for field in kind)
    return isinstance(kind, (DoubleType, FloatType))
