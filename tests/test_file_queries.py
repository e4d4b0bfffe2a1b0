"""Test the landing file queries against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from refinery.queries import files, refresh, streams
from refinery.schema import RECORD_SCHEMA
from tests import plain_files as plain
from tests.odd_data import START, write_folder
from tests.plain_records import identity
from tests.support import assert_same_rows, read_rows, collect_tuples

RESULT_FIELDS = ("Id", "Title", "RunTime", "Budget", "Price", "OriginalLanguage")


@pytest.fixture
def landed(data_dir):
    return read_rows(data_dir, "movie_files")


def test_silver_contains_clean_and_repaired_rows(spark, data_dir, landed):
    expected = plain.silver_rows(plain.distinct_records(landed))
    assert_same_rows(refresh.refine_files_to_silver(spark, data_dir), expected)


@pytest.mark.parametrize("query", [streams.stream_files_to_bronze])
def test_bronze_records_are_deduplicated(spark, data_dir, landed, query):
    expected = [
        (
            *map(record.get, RESULT_FIELDS),
            plain.genre_count(record),
            "local_json_files",
            "new",
        )
        for record in plain.distinct_records(landed)
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_full_refresh_overwrites_previous_run(spark, data_dir, landed):
    expected = []
    for run in (1, 2):
        run_files = [
            file for file in landed if (file["modified_at"] < START) == (run == 1)
        ]
        records = plain.distinct_records(run_files)
        genres = [
            genre for record in records for genre in record["genres"] or [] if genre
        ]
        zones = {
            "bronze": records,
            "silver": list(plain.silver_rows(records)),
            "genres": {
                (g["id"], g["name"])
                for g in genres
                if g["id"] is not None and g["name"]
            },
            "languages": {record["OriginalLanguage"] for record in records} - {None},
        }
        expected += [(run, zone, len(rows)) for zone, rows in zones.items()]
    assert_same_rows(refresh.rerun_full_refresh(spark, data_dir), expected)


def test_lineage_includes_file_path_and_position(spark, data_dir, landed):
    expected = []
    for path, position, element in plain.iter_elements(landed):
        record = plain.cast_record(element or {})
        values = [record[name] for name in RECORD_SCHEMA.names if name != "genres"]
        expected.append((path, position, *values, plain.genre_count(record)))
    assert_same_rows(files.read_records_with_lineage(spark, data_dir), expected)


def test_rejected_files_report_first_failed_check(spark, data_dir, landed):
    expected = []
    for path, text in plain.select_movie_files(landed):
        parsed = plain.split_document(text)
        elements = plain.get_document_elements(parsed[0]) if parsed else []
        checks = {
            "blank": not text.strip(plain.JSON_WHITESPACE),
            "unparsable": not parsed,
            "extra_text": parsed and parsed[1],
            "no_records": not elements,
            "ill_typed": any(
                plain.ill_typed(e, f)
                for e in elements
                if e
                for f in plain.NUMERIC_FIELDS
            ),
        }
        expected += [
            (path, reason, len(elements)) for reason, failed in checks.items() if failed
        ][:1]
    assert_same_rows(files.reject_unusable_files(spark, data_dir), expected)


def inferred_types(landed) -> dict[str, tuple[str, int]]:
    types_by_field = defaultdict(list)
    for _, _, element in plain.iter_elements(landed):
        for field, value in (element or {}).items():
            types_by_field[field] += [] if value is None else [plain.json_type(value)]

    def merge_types(types: set[str]) -> str:
        if len(types) == 1:
            return min(types)
        return "double" if types == {"bigint", "double"} else "string"

    return {
        field: (merge_types(set(types)), len(types))
        for field, types in types_by_field.items()
    }


def test_single_mismatched_value_widens_inferred_type(spark, data_dir, landed):
    expected = [
        (field, *type_info) for field, type_info in inferred_types(landed).items()
    ]
    assert_same_rows(files.infer_record_schema(spark, data_dir), expected)


def inferred_records(landed) -> list[dict]:
    string_fields = {
        field
        for field, (dtype, _) in inferred_types(landed).items()
        if dtype == "string"
    }
    return plain.inferred_records(landed, string_fields)


def test_inferred_refresh_casts_loosely_typed_numbers(spark, data_dir, landed):
    def cast_number(value: object, field: str):
        # In a string field, scientific notation parses the same whether or not it is quoted.
        return plain.loose_number(100 if value == "1e2" else value, field)

    records = [
        {"OriginalLanguage": record.get("OriginalLanguage")}
        | {
            field: cast_number(record.get(field), field)
            for field in plain.NUMERIC_FIELDS
        }
        for record in inferred_records(landed)
    ]
    silver_df = refresh.refine_files_with_inferred_schema(spark, data_dir)
    assert_same_rows(silver_df, plain.silver_rows(records))


def test_schema_drift_is_counted_per_file(spark, data_dir, landed):
    issues = Counter()
    for path, _, element in plain.iter_elements(landed):
        if element is not None:
            issues.update(
                (path, key, "unknown")
                for key in element
                if key not in RECORD_SCHEMA.names
            )
            issues.update(
                (path, key, "absent")
                for key in RECORD_SCHEMA.names
                if key not in element
            )
            mistyped = [
                field
                for field in plain.NUMERIC_FIELDS
                if plain.ill_typed(element, field)
            ]
            issues.update((path, field, "ill_typed") for field in mistyped)
    expected = [(*issue, count) for issue, count in issues.items()]
    assert_same_rows(files.audit_schema_drift(spark, data_dir), expected)


def test_casts_loosely_typed_numbers_and_counts_failures(spark, data_dir, landed):
    expected = []
    for path, position, element in plain.iter_elements(landed):
        if element is not None:
            raw = [element.get(field) for field in plain.NUMERIC_FIELDS]
            parsed = list(map(plain.loose_number, raw, plain.NUMERIC_FIELDS))
            expected.append(
                (path, position, *parsed, parsed.count(None) - raw.count(None))
            )
    assert_same_rows(files.cast_loose_numbers(spark, data_dir), expected)


def test_complete_records_are_recovered(spark, data_dir, landed):
    expected = [
        (path, position, cause, *map(record.get, ("Id", "Title", "RunTime", "Budget")))
        for path, text in plain.select_movie_files(landed)
        for position, cause, record in plain.salvage_records(text)
    ]
    assert_same_rows(files.recover_lost_records(spark, data_dir), expected)


# Synthetic files whose handling is unspecified, plus two from which Id 77 must still be read.
MALFORMED_DOCUMENTS = [
    '{"movie": [{"Id": 77, "RunTime": 77, "Budget": 2e6, "77": 1}]}',
    '{"movie": [{"Id": 77}, {',
    '{"movie": [{"Id": 1}, "text", 5, [], {"Id": 2}]}',
    '{"movie": ["{\\n", {"Title": 7, "genres": "Drama"}, {"genres": ["a", {"id": "b"}]}]}',
    '{"movie": [{"": 1, "status": "x", "Title": "\\ud800\\u0000", "Studio": {"a": 1, "a": 2}}]}',
    '{"movie": [{"Budget": 1e999, "Id": ' + "9" * 2000 + "}]}",
    '{"movie": [{"Studio": ' + "[" * 5000 + "]" * 5000 + "}]}",
    '{"_corrupt_record": "x", "movie": [{"_corrupt_record": "y"}], "movie": []}',
    '[null, 1, {"movie": [{"Id": 1}]}]',
    "\x00\x00\x00{\xff\xfe",
    '\ufeff{"movie": [{"Id": "1"}]}',
]


@pytest.mark.parametrize(
    "query, sign",
    [
        (refresh.refine_files_to_silver, 77),
        (files.read_records_with_lineage, 77),
        (files.cast_loose_numbers, 77),
        (files.recover_lost_records, 77),
        (files.infer_record_schema, "77"),
        (files.audit_schema_drift, "77"),
        (files.reject_unusable_files, "movie_1.json"),
    ],
)
def test_queries_tolerate_malformed_files(spark, tmp_path, query, sign):
    landed = [
        {"file_path": f"movie_{index}.json", "modified_at": START, "file_text": text}
        for index, text in enumerate(MALFORMED_DOCUMENTS)
    ]
    result_df = query(spark, write_folder(tmp_path, {"movie_files": landed}))
    assert any(sign in row for row in collect_tuples(result_df))
