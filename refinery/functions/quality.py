"""Data quality rule: a movie must have a positive runtime and a budget at or above the floor."""

from dataclasses import dataclass
from functools import cache, cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from refinery.functions.fields import to_double, holds, to_int32
from refinery.schema import BUDGET_FLOOR, QUARANTINED

CLEAN = "clean"
UNDECIDED = "undecided"


@dataclass(frozen=True, eq=False)
class QualityRule:
    """Runtime and budget validation using SQL three-valued logic.

    A row fails if either value is invalid, even when the other is null. If a value is null and
    neither is invalid, the row is undecided, so a row that is not clean is not necessarily failing.
    """

    runtime: Column
    budget: Column
    floor: float

    @classmethod
    @cache
    def on_records(cls, floor: float = BUDGET_FLOOR) -> Self:
        """Build the rule for nested records, with values cast to their silver types."""
        return cls(to_int32("movies.RunTime"), to_double("movies.Budget"), floor)

    @classmethod
    @cache
    def on_rows(cls, floor: float = BUDGET_FLOOR) -> Self:
        """Build the rule for top-level RunTime and Budget columns."""
        return cls(to_int32("RunTime"), col("Budget"), floor)

    @cached_property
    def clean(self) -> Column:
        return (self.runtime > 0) & (self.budget >= self.floor)

    @cached_property
    def failing(self) -> Column:
        return ~self.clean

    @cached_property
    def undecided(self) -> Column:
        return self.clean.isNull()

    @cached_property
    def verdict(self) -> Column:
        """Validation result: 'clean', 'quarantined' or 'undecided'. Never null."""
        is_clean = self.clean
        return when(is_clean, CLEAN).when(~is_clean, QUARANTINED).otherwise(UNDECIDED)

    @cached_property
    def broken_rule(self) -> Column:
        """The failed check: 'runtime', 'budget' or 'both'. Null if neither failed."""
        return label_matching_fields(self.runtime <= 0, self.budget < self.floor)

    def repairs(self, only_failing: bool = False) -> dict[str, Column]:
        """Return expressions that set Budget to the floor and RunTime to its absolute value.

        By default, valid budgets are overwritten too. Set `only_failing` to preserve them.
        """
        budget = lit(float(self.floor))
        if only_failing:
            budget = when(self.budget < self.floor, budget).otherwise(self.budget)
        return {
            "Budget": budget,
            "RunTime": F.abs(self.runtime.cast("bigint")).try_cast("int"),
        }


def label_matching_fields(runtime: Column, budget: Column) -> Column:
    """Label which of the two conditions are true: 'runtime', 'budget', 'both' or null."""
    return (
        when(runtime & budget, "both").when(runtime, "runtime").when(budget, "budget")
    )


def verdict_counts(verdict_col: str = "verdict") -> list[Column]:
    """Return aggregates for the total, clean, failing and undecided delivery counts."""
    return [
        count("*").alias("deliveries"),
        count_if(col(verdict_col) == CLEAN).alias("clean"),
        count_if(col(verdict_col) == QUARANTINED).alias("failing"),
        count_if(col(verdict_col) == UNDECIDED).alias("undecided"),
    ]


def record_unless_clean(floor: float = BUDGET_FLOOR) -> Column:
    """Return the raw record for later inspection if it is failing or undecided, else null."""
    return when(~holds(QualityRule.on_records(floor).clean), col("movies")).alias(
        "movies"
    )
