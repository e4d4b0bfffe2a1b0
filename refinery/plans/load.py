"""Bronze-to-silver job: load the clean records, then repair and load the failing ones."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from refinery.functions.fields import silver_fields
from refinery.operators.records import flatten, repair, split_by_rule, filter_by_status
from refinery.plans.statuses import (
    advance_status,
    is_pending_transition,
    status_after_load,
)
from refinery.schema import BUDGET_FLOOR, LOADED, NEW, QUARANTINED
from refinery.sources.scratch import scratch_scope
from refinery.sources.zones import Zones

_FIRST_STEP_SUFFIX = "-clean"


def new_run_id() -> str:
    """Generate a chronologically sortable run id from the current UTC time."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")


@dataclass(frozen=True)
class SilverLoad:
    """A bronze-to-silver load in four steps, each a single write.

    Load steps return the rows they wrote; mark steps return the contents of bronze.

    Writes are idempotent: they are labelled with `run_id`, and a table skips labels it has already
    committed. An interrupted run is resumed by rerunning it with the same id, and no checkpoint is
    kept outside the tables. Silver is always written before the bronze status is updated. Nothing
    else may write to bronze between a run's first and last steps.

    `silver_mode` is the save mode for clean rows: 'overwrite' replaces silver and 'append' adds to
    it. Set `unique` only if bronze is already deduplicated, as it is after an ingest; no step then
    needs a shuffle.
    """

    zones: Zones
    run_id: str = field(default_factory=new_run_id)
    floor: float = BUDGET_FLOOR
    silver_mode: str = "overwrite"
    unique: bool = False

    @property
    def steps(self) -> list[Callable[[], DataFrame]]:
        return [
            self.load_clean,
            self.mark_checked,
            self.load_repaired,
            self.mark_repaired,
        ]

    def run(self) -> list[DataFrame]:
        return [step() for step in self.steps]

    def resumed(self) -> Self:
        """Return a copy with the id of the last run that wrote to silver, or self if none did."""
        label = self.zones.silver.last_label(f"*{_FIRST_STEP_SUFFIX}")
        return (
            replace(self, run_id=label.removesuffix(_FIRST_STEP_SUFFIX))
            if label
            else self
        )

    def load_clean(self) -> DataFrame:
        """Write the new records that pass the quality rule to silver."""
        new_records = self._flat(
            filter_by_status(self.zones.bronze.by_name(), NEW), typed=True
        )
        clean = split_by_rule(new_records, self.floor).clean
        label = self.run_id + _FIRST_STEP_SUFFIX
        is_overwrite = self.silver_mode == "overwrite"
        return self.zones.silver.write(
            clean,
            ["movies"],
            self.silver_mode,
            replace_schema=is_overwrite,
            label=label,
        )

    def mark_checked(self) -> DataFrame:
        """Mark new bronze records as 'loaded' if clean or 'quarantined' if failing."""
        return self._mark(NEW, status_after_load(self.floor), f"{self.run_id}-checked")

    def load_repaired(self) -> DataFrame:
        """Repair all quarantined records and append them to silver."""
        quarantined = self._flat(
            filter_by_status(self.zones.bronze.read(), QUARANTINED), typed=False
        )
        repaired = repair(quarantined, self.floor)
        return self.zones.silver.write(
            repaired, ["movies"], label=f"{self.run_id}-repaired"
        )

    def mark_repaired(self) -> DataFrame:
        """Mark the repaired records as 'loaded' in bronze."""
        return self._mark(QUARANTINED, lit(LOADED), f"{self.run_id}-repaired")

    @scratch_scope()
    def _mark(self, from_status: str, to_status: Column, label: str) -> DataFrame:
        bronze = self.zones.bronze
        df = bronze.read()
        # Check the label first, because even preparing the merge scans bronze.
        if bronze.written(label) is not None:
            return df
        if df.filter(is_pending_transition(from_status, to_status)).isEmpty():
            # An empty append records the step without rewriting the table.
            bronze.write(df.limit(0), label=label)
            return df
        return bronze.overwrite(
            advance_status(df, from_status, to_status, self.unique), label=label
        )

    def _flat(self, df: DataFrame, typed: bool) -> DataFrame:
        return (
            df.select("movies", *silver_fields(typed))
            if self.unique
            else flatten(df, typed)
        )
