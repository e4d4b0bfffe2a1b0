"""Generate small edge-case tables: nulls, ties, boundary values, duplicates and single-record skew.

All data, including the malformed files, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from refinery.schema import RECORD_SCHEMA

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_MOVIES = to_arrow_type(RECORD_SCHEMA)

SCHEMAS = {
    "movie_files": {"file_path": _TEXT, "modified_at": _TIME, "file_text": _TEXT},
    "movie_raw": {
        "delivery_id": _LONG,
        "uploader": _TEXT,
        "exported_at": _TIME,
        "arrived_at": _TIME,
        "movies": _MOVIES,
    },
    "stored_bronze": {
        "datasource": _TEXT,
        "ingesttime": _TIME,
        "movies": _MOVIES,
        "ingestdate": pa.date32(),
        "status": _TEXT,
    },
    "status_marks": {
        "mark_id": _LONG,
        "marked_at": _TIME,
        "status": _TEXT,
        "movies": _MOVIES,
    },
    "stored_silver": {
        "movie_id": pa.int32(),
        "budget": pa.float64(),
        "originallanguage": _TEXT,
        "revenue": pa.float64(),
        "price": pa.float64(),
        "runtime": pa.int32(),
    },
    "stored_languages": {"id": _LONG, "originallanguage": _TEXT},
    "stored_genres": {"id": _LONG, "name": _TEXT},
}

START = datetime(2024, 10, 1, tzinfo=UTC)
_STATUSES = [
    "new",
    "new",
    "new",
    "loaded",
    "loaded",
    "quarantined",
    "NEW",
    "new ",
    "on_hold",
]
_NAMES = [None, "", " ", "\t", "Drama", "Drama", "drama", "Émigré", "Ａ", "\U0001f3ac"]
_VALUES = {
    "Id": [None, 0, -5, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, *range(1, 50)],
    "Title": [None, "", " ", "Été", " ÉTÉ ", "été", *"abcdefghijklmnopqrstuvwxyz"],
    "Overview": [None, "", 'a "plot" }]\n\\ twist', "null"],
    "ReleaseDate": [
        None,
        "",
        "1999",
        "199",
        "1999-02-30",
        "1999-02-30T10:00",
        "١999-01-01",
    ],
    "RunTime": [None, 0, 1, -90, 2**31 - 1, 2**31, -(2**31), -(2**63), *range(90, 104)],
    "Budget": [
        None,
        0.0,
        -0.0,
        -1.0,
        499999.0,
        5e5,
        999999.99,
        1e6,
        1e6,
        2e6,
        5e6,
        7e6,
        3e7,
        8e7,
    ],
    "Revenue": [None, 0.0, -1.0, 2e6, 2e6, 6e6, 9e7],
    "Price": [None, 0.0, -0.0, 3.99],
    "OriginalLanguage": [
        None,
        "",
        " ",
        "en",
        "en",
        "en",
        "EN",
        "en ",
        "Ａ",
        "\U0001f3ac",
    ],
    "BackdropUrl": [None, ""] * 60 + [f"{number}.jpg" for number in range(15)],
    "CreatedBy": [None, "", "desk"],
}
# Raw JSON values to substitute into numeric fields.
_EDGE_CASE_NUMBERS = [
    *[
        "2.7",
        "-2.7",
        "95.0",
        "1e2",
        "2147483647.9",
        "-2147483648.9",
        "2147483648",
        "1.5e-7",
    ],
    *["9223372036854775807", "9223372036854775808", "true", "[1]", '{"a": 1}', "null"],
    *[
        '"95"',
        '" +095.50 "',
        '"-0.9"',
        '"95."',
        '".5"',
        '"1e2"',
        '"95\\n"',
        '"\\t95"',
        '""',
    ],
    *['"95 min"', '"1,500"', '"NaN"', '"Infinity"', '"٩"', '"2147483648"'],
]
MIXED_FILES = 120


def movie(**fields) -> dict:
    """Build a valid movie record, then apply the given field overrides."""
    return (
        dict.fromkeys(RECORD_SCHEMA.names)
        | {"Id": 1, "RunTime": 100, "Budget": 2e6}
        | fields
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def write_folder(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _generate_records(rng)

    def sample_record() -> dict | None:
        return records[0] if rng.random() < 1 / 3 else rng.choice(records)

    def sample_timestamp() -> datetime:
        hours = rng.choice(
            [-55 * 365 * 24, -192, -168, -24, -6, 0, 0, 24, 48, 168, 800]
        )
        return START + timedelta(hours=hours, microseconds=rng.choice([-1, 0, 0, 1]))

    raw = [
        {
            "delivery_id": delivery_id,
            "uploader": rng.choice([None, "a", "a", "A", "", f"rare{delivery_id % 9}"]),
            "exported_at": rng.choice(
                [
                    None,
                    sample_timestamp(),
                    sample_timestamp(),
                    sample_timestamp(),
                    sample_timestamp(),
                ]
            ),
            "arrived_at": sample_timestamp(),
            "movies": sample_record(),
        }
        for delivery_id in rng.sample(range(-20, 2000), 400)
    ]
    bronze = [
        {
            "datasource": "local_json_files",
            "ingesttime": (ingest_time := sample_timestamp()),
            "movies": sample_record(),
            "ingestdate": ingest_time.date(),
            "status": rng.choice(_STATUSES),
        }
        for _ in range(400)
    ]
    bronze += [bronze[0] | {"movies": None, "status": status} for status in _STATUSES]
    status_updates = [
        {
            "mark_id": n,
            "marked_at": sample_timestamp(),
            "status": rng.choice(_STATUSES),
            "movies": sample_record(),
        }
        for n in range(150)
    ]
    silver = [silver_row(row["movies"]) for row in rng.choices(bronze, k=250)]
    return {
        "movie_files": [
            {"file_path": path, "modified_at": sample_timestamp(), "file_text": text}
            for path, text in _generate_files(rng, records).items()
        ],
        "movie_raw": raw + rng.choices(raw, k=40),
        "stored_bronze": bronze + rng.choices(bronze, k=20),
        "status_marks": status_updates,
        "stored_silver": silver,
        "stored_languages": [
            {"id": language_id, "originallanguage": language}
            for language_id, language in [
                (0, "en"),
                (0, "en"),
                (0, ""),
                (2**33, "en"),
                (7, "la"),
            ]
        ],
        "stored_genres": [
            {"id": genre_id, "name": name}
            for genre_id, name in [
                (1, "Drama"),
                (2, "Drama"),
                (2, "Ballad"),
                (8, "b"),
                (8, "B"),
            ]
        ],
    }


def _generate_records(rng: random.Random) -> list[dict | None]:
    def sample_genres() -> list | None:
        entries = [
            {"id": rng.choice([None, 1, 1, 2, 3, 10, -4]), "name": rng.choice(_NAMES)}
            for _ in range(rng.randrange(6))
        ]
        return rng.choice(
            [None, entries, entries, [None, *entries, {"id": 9, "name": ""}]]
        )

    records = [
        {name: rng.choice(values) for name, values in _VALUES.items()}
        | {"genres": sample_genres()}
        for _ in range(110)
    ]
    # Near-duplicates differ in one field, in genre order, or only in the sign of a zero.
    near_duplicates = [
        record | {name: rng.choice(_VALUES[name])}
        for record in records[:40]
        for name in [rng.choice(list(_VALUES))]
    ]
    near_duplicates += [
        record | {"genres": (record["genres"] or [])[::-1]} for record in records[:10]
    ]
    near_duplicates += [movie(Id=7, Price=0.0), movie(Id=7, Price=-0.0)]
    near_duplicates += [movie(Id=7, Title="x"), movie(Id=7, Overview="x")]
    return [
        movie(Id=7, RunTime=-80),
        None,
        None,
        dict.fromkeys(RECORD_SCHEMA.names),
        *records,
        *near_duplicates,
    ]


def silver_row(record: dict | None) -> dict:
    values = {name.lower(): value for name, value in (record or {}).items()}
    for source, target in [("id", "movie_id"), ("runtime", "runtime")]:
        value = values.get(source)
        values[target] = (
            value if value is not None and -(2**31) <= value < 2**31 else None
        )
    return values


def _generate_files(rng: random.Random, records: list[dict | None]) -> dict[str, str]:
    def make_envelope(size: int = 4) -> str:
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps(
            {"movie": rng.choices(records, k=size)}, sort_keys=size == 3, **json_options
        )

    base_json = make_envelope()
    long_json = make_envelope(6)
    texts = [
        *[make_envelope(size) for size in (1, 3, 3, 60)],
        *[base_json, base_json, base_json + " \r\n\t"],
        *[
            f"[{base_json},\n{make_envelope()}]",
            f'[{{}}, {{"movie": null}}, {base_json}]',
        ],
        *["", " \r\n\t", "\x0c", "Id,Title\n1,a\n", "[]", "{}", "null", "7", '"movie"'],
        *['{"movie": null}', '{"movie": []}', '{"movie": [null]}', '{"movie": [{}]}'],
        *['{"movie": {"Id": 1}}', '{"movie": "x"}', '{"Movie": [{"Id": 1}]}'],
        *['{"films": {"movie": [{"Id": 1}]}, "m\\u006fvie": [{"Id": 2}]}' * 2],
        *["{'movie': [{'Id': 1}]}", '{"movie": [{"Id": 1}, {"Budget": NaN}]}'],
        *[
            '{"movie": [{"Id": 1}, {"Id": 2},]}',
            '{"movie": [{"Id": 1}, {"Id": 02}, {"Id": 3}]}',
        ],
        *[
            base_json + suffix
            for suffix in ("x", "]", "}", ",1", ',"a":1', '],"a":[1', make_envelope())
        ],
        *[
            f"{base_json}\n7\n[{make_envelope()}]\n{long_json[:-20]}",
            f"[{base_json},{long_json[:-20]}",
            f"{base_json} x {base_json}",
        ],
        *[long_json[:end] for end in (*rng.sample(range(len(long_json)), 8), -1)],
        '{"movie": [{"Id": 1, "Rating": 7, "Votes": 3, "Studio": {"a": 1}, "Seen": true}]}',
        '{"movie": [{"Id": 1, "Rating": 7.5, "Tags": [], "Editor": null, "a b.c": 1}]}',
        '{"movie": [{"Id": 1, "a b.c": [1]}, null, {"Id": 1, "Tags": ["x"]}]}',
        *[
            f'{{"movie": [{{"{field}": {value}, "Title": "t"}}, null, {{"Price": {value}}}]}}'
            for value in _EDGE_CASE_NUMBERS
            for field in [rng.choice(["Id", "RunTime"])]
        ],
        *_generate_malformed_texts(records),
    ]
    edge_case_paths = [
        *[
            "eu_movie_1.JSON",
            "movie_ (1).json.bak",
            "movie_a+b%20c.json",
            "movie_é:[1]*?.json",
        ],
        *[
            "_movie_1.json",
            ".movie_1",
            "movie_1.gz",
            "Movie_1.json",
            "movie-1.json",
            "movies.json",
        ],
        *[
            "old/movie_1.json",
            "movie_old/1.json",
            "movie_old/movie_1.json",
            "year=1/movie_1.json",
        ],
        "../movie_1.json",
    ]
    numbered_files = {f"movie_{index}.json": text for index, text in enumerate(texts)}
    return (
        numbered_files
        | {path: make_envelope() for path in edge_case_paths}
        | {"film.json": base_json}
    )


def _generate_malformed_texts(records: list[dict | None]) -> list[str]:
    """Generate texts mixing bad numbers, envelope arrays, concatenated documents and truncation."""
    rng = random.Random(len(json.dumps(records)))

    def make_record() -> str:
        fields = rng.choice(records)
        if fields is None:
            return "null"
        values = {
            name: json.dumps(value, ensure_ascii=False)
            for name, value in fields.items()
        }
        for name in rng.sample(
            ["Id", "RunTime", "Budget", "Price"], rng.choice([0, 0, 1, 2])
        ):
            values[name] = rng.choice(_EDGE_CASE_NUMBERS)
        selected_fields = rng.sample(sorted(values), rng.choice([9, 12, 12]))
        return (
            "{"
            + ",\n".join(f'"{name}": {values[name]}' for name in selected_fields)
            + "}"
        )

    def make_envelope() -> str:
        record_array = (
            "[" + ", ".join(make_record() for _ in range(rng.randrange(4))) + "]"
        )
        return (
            '{"movie": '
            + rng.choice([record_array] * 12 + ["null", '"x"', '{"Id": 1}'])
            + "}"
        )

    def make_document() -> str:
        envelope_array = (
            "[" + ", ".join(make_envelope() for _ in range(rng.randrange(4))) + "]"
        )
        return rng.choice([make_envelope(), envelope_array])

    def make_file_text() -> str:
        full_text = "\n".join(make_document() for _ in range(rng.choice([1, 1, 3])))
        return rng.choice(
            [full_text, full_text, full_text[: rng.randrange(len(full_text))]]
        )

    return [make_file_text() for _ in range(MIXED_FILES)]
