"""A split-block Bloom filter stored as a table, so it never has to fit on a single node.

Each row is one block of eight 64-bit words, and a key sets one bit in each word of one block
(Putze, Sanders and Singler, 2007). At 16 bits per key, the false positive rate is about 0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from refinery.functions.fields import holds
from refinery.operators.lookup import fits_broadcast, lookup, matching, split_by_keys
from refinery.sources.scratch import MaterializedFrame, stage

KEYS_PER_BLOCK = 32
# Broadcast filters are capped at 64 MiB. At 4x capacity, the false positive rate is about 1/3.
MAX_SCREEN_KEYS = KEYS_PER_BLOCK * 2**20
_MOST_OVERFILL = 4
_PASSES = "_passes"
_WORDS = [f"word{i}" for i in range(8)]


def build_filter(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Build a Bloom filter sized for `max_keys` distinct keys and return its non-empty blocks."""
    num_blocks = max_keys // KEYS_PER_BLOCK + 1
    return (
        _with_bloom_hashes(rows, key, num_blocks)
        .groupBy("block")
        .agg(*[bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORDS)])
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_filter(
    rows: DataFrame, key: str, bloom: MaterializedFrame, name: str
) -> DataFrame:
    """Add a boolean membership column `name`, with rare false positives and no false negatives."""
    metadata = bloom.rows.select("blocks").first()
    joined_df = lookup(
        _with_bloom_hashes(rows, key, metadata["blocks"] if metadata else 1),
        bloom,
        "block",
    )
    return joined_df.select(*rows.columns, _passes().alias(name))


def bloom_lookup(
    rows: DataFrame, table: DataFrame | MaterializedFrame, key: str
) -> DataFrame:
    """Run `lookup` with a Bloom prefilter, for wide rows with a low match rate.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    rows that cannot match skip the shuffle.
    """
    staged = table if isinstance(table, MaterializedFrame) else stage(table)
    if probed_df := _try_probe_filter(rows, staged, key):
        return lookup(probed_df, staged, key, only=col(_PASSES)).drop(_PASSES)
    return lookup(rows, staged, key)


def bloom_semi_join(
    rows: DataFrame, keys: DataFrame | MaterializedFrame, key: str
) -> DataFrame:
    """Semi join against `keys`, which must be distinct, prefiltering as in `bloom_lookup`."""
    staged = keys if isinstance(keys, MaterializedFrame) else stage(keys)
    return split_by_keys(_prefilter(rows, staged, key), staged, key).matched


def bloom_inner_join(
    rows: DataFrame, table: DataFrame | MaterializedFrame, key: str
) -> DataFrame:
    """Inner join via `matching`, with a Bloom prefilter before any shuffle, for low match rates."""
    staged = table if isinstance(table, MaterializedFrame) else stage(table)
    return matching(_prefilter(rows, staged, key), staged, key)


def _prefilter(rows: DataFrame, table: MaterializedFrame, key: str) -> DataFrame:
    probed_df = _try_probe_filter(rows, table, key)
    return probed_df.filter(_PASSES).drop(_PASSES) if probed_df else rows


def _try_probe_filter(
    rows: DataFrame, table: MaterializedFrame, key: str
) -> DataFrame | None:
    """Flag possible matches, or return None if the table is too small or large for a prefilter."""
    if (
        fits_broadcast(table)
        or (count := table.rows.count()) > _MOST_OVERFILL * MAX_SCREEN_KEYS
    ):
        return None
    # Equal numbers of different widths hash differently. Cast by type name to keep fields nullable.
    keys_df = table.rows.select(col(key).cast(rows.schema[key].dataType.simpleString()))
    capacity = min(count, MAX_SCREEN_KEYS)
    bloom_df = broadcast(stage(build_filter(keys_df, key, capacity)).rows)
    probed_df = _with_bloom_hashes(rows, key, capacity // KEYS_PER_BLOCK + 1).join(
        bloom_df, "block", "left"
    )
    return probed_df.select(*rows.columns, _passes().alias(_PASSES))


def _passes() -> Column:
    bit_checks = [
        col(word).bitwiseAND(_bit_mask(i)) != 0 for i, word in enumerate(_WORDS)
    ]
    return holds(reduce(and_, bit_checks))


def _with_bloom_hashes(rows: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return rows.withColumns(
        {"block": pmod(xxhash64(key), lit(num_blocks)), "bits": xxhash64(lit(1), key)}
    )


def _bit_mask(word: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")
