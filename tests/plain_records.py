"""Pure-Python reference rules for records, deliveries and statuses, used to verify the jobs."""

import json

from tests.odd_data import START
from tests.plain_files import int32

BUDGET_FLOOR = 1e6


def identity(record: dict | None) -> str | None:
    """Return a canonical JSON key that two records share if and only if they are equal."""
    if record is None:
        return None
    values = {
        name: v + 0.0 if isinstance(v, float) else v for name, v in record.items()
    }
    return json.dumps(values, sort_keys=True)


def distinct(rows: list[dict]) -> list[dict | None]:
    return list({identity(row["movies"]): row["movies"] for row in rows}.values())


def verdict(record: dict | None, budget_floor: float = BUDGET_FLOOR) -> str:
    runtime, budget = (
        (int32(record["RunTime"]), record["Budget"]) if record else (None, None)
    )
    if (runtime is not None and runtime <= 0) or (
        budget is not None and budget < budget_floor
    ):
        return "quarantined"
    return "undecided" if runtime is None or budget is None else "clean"


def latest(deliveries: list[dict]) -> dict[int, dict]:
    """Return the latest record for each Id."""

    def get_recency_key(row: dict) -> tuple:
        return (
            row["exported_at"] is not None,
            row["exported_at"] or START,
            row["delivery_id"],
        )

    records = [
        row["movies"]
        for row in sorted(deliveries, key=get_recency_key)
        if row["movies"]
    ]
    return {record["Id"]: record for record in records if record["Id"] is not None}


def genre_ids(record: dict) -> frozenset[int]:
    return frozenset(genre["id"] for genre in record["genres"] or [] if genre) - {None}


def merge_statuses(
    bronze: list[dict], status_by_key: dict[str | None, str]
) -> list[dict]:
    """Return bronze rows with statuses updated by record key. Null records never match."""
    return [
        (
            row | {"status": status_by_key.get(identity(row["movies"]), row["status"])}
            if row["movies"]
            else row
        )
        for row in bronze
    ]


def records_with_status(bronze: list[dict], status: str) -> list[dict | None]:
    return distinct([row for row in bronze if row["status"] == status])


def after_load(bronze: list[dict]) -> list[dict]:
    status_by_verdict = {"clean": "loaded", "quarantined": "quarantined"}
    classified = [
        record
        for record in records_with_status(bronze, "new")
        if verdict(record) in status_by_verdict
    ]
    return merge_statuses(
        bronze,
        {identity(record): status_by_verdict[verdict(record)] for record in classified},
    )


def after_repair(bronze: list[dict]) -> list[dict]:
    return merge_statuses(
        bronze,
        dict.fromkeys(
            map(identity, records_with_status(bronze, "quarantined")), "loaded"
        ),
    )


def after_marks(bronze: list[dict], status_updates: list[dict]) -> list[dict]:
    sorted_updates = sorted(
        status_updates, key=lambda update: (update["marked_at"], update["mark_id"])
    )
    return merge_statuses(
        bronze,
        {identity(update["movies"]): update["status"] for update in sorted_updates},
    )


def bronze_rows(bronze: list[dict]) -> list[tuple]:
    """Convert rows to tuples in the bronze table's column order."""
    columns = ("movies", "datasource", "ingesttime", "status", "ingestdate")
    return [tuple(row[name] for name in columns) for row in bronze]
