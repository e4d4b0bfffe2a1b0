"""Pure-Python reference parser for landing files, built on the standard JSON decoder."""

import json
import re
from collections.abc import Iterator
from decimal import Decimal

from refinery.schema import RECORD_SCHEMA

INTEGER_FIELDS = ("Id", "RunTime")
NUMERIC_FIELDS = (*INTEGER_FIELDS, "Budget", "Revenue", "Price")
JSON_WHITESPACE = " \t\r\n"


def _reject_json_constant(name: str):
    raise ValueError(name)


class JsonFloat(Decimal):
    """A JSON number with a fraction or exponent that retains its source text."""

    def __init__(self, text: str):
        self.text = text


_DECODER = json.JSONDecoder(parse_float=JsonFloat, parse_constant=_reject_json_constant)


def select_movie_files(files: list[dict]) -> list[tuple[str, str]]:
    entries = [(file["file_path"], file["file_text"]) for file in files]
    return [
        (path, text) for path, text in entries if "movie_" in path and "/" not in path
    ]


def split_document(text: str) -> tuple[object, str] | None:
    """Return the first JSON document and the remaining text, or None if parsing fails."""
    text = text.lstrip(JSON_WHITESPACE)
    try:
        document, end = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return document, text[end:].lstrip(JSON_WHITESPACE)


def get_document_elements(document: object) -> list:
    envelopes = document if isinstance(document, list) else [document]
    payloads = [
        envelope.get("movie") for envelope in envelopes if isinstance(envelope, dict)
    ]
    return [
        element
        for payload in payloads
        if isinstance(payload, list)
        for element in payload
    ]


def iter_elements(files: list[dict]) -> Iterator[tuple[str, int, dict | None]]:
    for path, text in select_movie_files(files):
        document, _ = split_document(text) or (None, "")
        for position, element in enumerate(get_document_elements(document)):
            yield path, position, element


def json_type(value: object) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        JsonFloat: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
        str: "string",
    }
    return type_names[type(value)]


def ill_typed(element: dict, field: str) -> bool:
    allowed_types = ["bigint"] if field in INTEGER_FIELDS else ["bigint", "double"]
    return (
        element.get(field) is not None
        and json_type(element[field]) not in allowed_types
    )


def cast_record(element: dict | None) -> dict | None:
    if element is None:
        return None
    record = {name: element.get(name) for name in RECORD_SCHEMA.names}
    for field in NUMERIC_FIELDS:
        if ill_typed(element, field):
            record[field] = None
        elif field not in INTEGER_FIELDS and record[field] is not None:
            record[field] = float(record[field]) + 0.0
    return record


def distinct_records(files: list[dict]) -> list[dict]:
    """Return the distinct typed records, representing a null record with all-null fields."""
    records = [cast_record(element) for _, _, element in iter_elements(files)]
    records_by_key = {json.dumps(record, sort_keys=True): record for record in records}
    return [
        record or dict.fromkeys(RECORD_SCHEMA.names)
        for record in records_by_key.values()
    ]


def genre_count(record: dict) -> int | None:
    return None if record["genres"] is None else len(record["genres"])


def int32(value: int | None) -> int | None:
    return value if value is not None and -(2**31) <= value < 2**31 else None


def silver_rows(records: list[dict]) -> Iterator[tuple]:
    for record in records:
        budget = record["Budget"]
        runtime = int32(record["RunTime"])
        if (runtime is not None and runtime <= 0) or (
            budget is not None and budget < 1e6
        ):
            budget = 1e6
            runtime = None if runtime is None else int32(abs(runtime))
        elif runtime is None or budget is None:
            continue
        language = record["OriginalLanguage"]
        revenue = record["Revenue"]
        price = record["Price"]
        yield int32(record["Id"]), budget, language, revenue, price, runtime


def loose_number(value: object, field: str) -> int | float | None:
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", value.strip(" ")
    ):
        value = JsonFloat(value)
    if type(value) not in (int, JsonFloat):
        return None
    return int32(int(value)) if field in INTEGER_FIELDS else float(value)


def inferred_records(files: list[dict], string_fields: set[str]) -> list[dict]:
    """Deduplicate records on all fields, comparing numbers in string fields by source text."""

    def normalize_value(field: str, value: object) -> object:
        if isinstance(value, (list, dict, bool)):
            return json.dumps(value, sort_keys=True, default=float)
        return getattr(value, "text", str(value)) if field in string_fields else value

    def get_dedup_key(element: dict) -> frozenset:
        return frozenset(
            (f, normalize_value(f, v)) for f, v in element.items() if v is not None
        )

    records_by_key = {
        None if record is None else get_dedup_key(record): record or {}
        for _, _, record in iter_elements(files)
    }
    return list(records_by_key.values())


def salvage_records(text: str) -> list[tuple[int, str, dict]]:
    """Recover records from trailing or malformed JSON documents.

    Try closing a malformed document after each brace and keep the parse with the most elements.
    """
    elements, cause = [], None
    while parsed := split_document(text):
        document, text = parsed
        elements += [(cause, element) for element in get_document_elements(document)]
        cause = "later_document"
    attempts = [
        split_document(text[: brace.end()] + closing)
        for brace in re.finditer("}", text)
        for closing in ("]}", "]}]")
    ]
    recovered = max(
        (get_document_elements(attempt[0]) for attempt in attempts if attempt),
        key=len,
        default=[],
    )
    elements += [("broken_document", element) for element in recovered]
    records = [
        (cause, cast_record(element))
        for cause, element in elements
        if element is not None
    ]
    return [
        (position, cause, record)
        for position, (cause, record) in enumerate(records)
        if cause
    ]
