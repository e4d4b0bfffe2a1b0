"""Split large ordered groups into chunks to bound the size of each window partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from refinery.session import task_rows
from refinery.sources.scratch import stage

# Boundaries are broadcast, so their count is capped. Past the cap, the chunk size grows instead.
MAX_BOUNDARIES = 2**15
_SAMPLES_PER_CHUNK = 20

# A row's zero-based chunk index within its key, and whether that key has multiple chunks.
CHUNK, SPLIT = "_chunk", "_split"
_CUTS, _GROUP, _ROW = "_cuts", "_group", "_row"


class Chunking:
    """Range-partitions each key's rows into chunks of about `spark.refinery.taskRows` rows.

    The boundary rows (cuts) that end each chunk are sampled, which affects load balancing but
    never results. Boundaries follow the distribution of the sort values; small groups stay whole.

    `order` columns must be non-null, and rows that tie on `keys` and `order` must be exact
    duplicates. Null keys form one group. The input is scanned more than once, so stage it first
    if it is expensive to compute.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.keys = keys
        self.order = order
        row_count = rows.count()
        chunk_size = max(
            task_rows(rows.sparkSession), math.ceil(row_count / MAX_BOUNDARIES)
        )
        self._cuts = self._pick_cuts(chunk_size) if row_count > chunk_size else None
        self._cut_count = 0 if self._cuts is None else self._cuts.count()

    @property
    def has_cuts(self) -> bool:
        return self._cut_count > 0

    def window(self, *leading_cols: str) -> WindowSpec:
        """Return a window partitioned by key and chunk, ordered by `leading_cols`, then `order`."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*leading_cols, *self.order)

    def separate(self) -> DataFrame:
        """Assign each row to exactly one chunk."""
        return self._numbered(self.rows)

    def overlapping(self) -> DataFrame:
        """Assign rows to chunks, repeating each boundary row at the start of the next chunk.

        Boundary rows are deduplicated. A row with too many duplicates for one task is all but
        certain to be sampled as a boundary, so its duplicates are dropped before the shuffle.
        """
        if not self.has_cuts:
            return self.separate()
        row_key = struct(*self.keys, *self.order).alias(_ROW)
        boundary_keys_df = broadcast(self._cuts.select(row_key))
        interior_df = (
            self.rows.select("*", row_key)
            .join(boundary_keys_df, _ROW, "left_anti")
            .drop(_ROW)
        )
        overlap_df = self._cuts.withColumns(
            {CHUNK: self._place_in_key(), SPLIT: lit(True)}
        )
        overlap_df = overlap_df.withColumn(CHUNK, explode(array(col(CHUNK) - 1, CHUNK)))
        return self._numbered(interior_df).unionByName(overlap_df)

    def _pick_cuts(self, chunk_size: int) -> DataFrame:
        """Select every nth sampled row per key as a boundary, giving roughly equal-sized chunks."""
        stride = min(chunk_size, _SAMPLES_PER_CHUNK)
        sample_df = self.rows.sample(stride / chunk_size, seed=0).withColumn(
            _ROW, self._place_in_key()
        )
        boundaries_df = sample_df.filter(col(_ROW) % stride == 0).drop(_ROW)
        return stage(boundaries_df.dropDuplicates([*self.keys, *self.order])).rows

    def _place_in_key(self) -> Column:
        """Number rows within each key. Use only on bounded inputs: the sample or the boundaries."""
        return row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order))

    def _numbered(self, rows: DataFrame) -> DataFrame:
        chunk_index = col(CHUNK)
        sort_key = struct(*self.order)
        rows = rows.withColumns({CHUNK: lit(0), SPLIT: lit(False)})
        if not self.has_cuts:
            return rows
        group_key = struct(*self.keys).alias(_GROUP)
        boundaries_df = self._cuts.groupBy(group_key).agg(
            sort_array(collect_list(sort_key)).alias(_CUTS)
        )
        rows = rows.select("*", group_key).join(
            broadcast(boundaries_df), _GROUP, "left"
        )

        # Binary search for the number of preceding boundaries, unrolled to stay within codegen.
        for step in (
            2**power for power in reversed(range(self._cut_count.bit_length()))
        ):
            is_past_boundary = get(_CUTS, chunk_index + (step - 1)) < sort_key
            rows = rows.withColumn(
                CHUNK, chunk_index + when(is_past_boundary, step).otherwise(0)
            )
        return rows.withColumn(SPLIT, col(_CUTS).isNotNull()).drop(_GROUP, _CUTS)
