"""Recover the records that Spark's JSON reader misses in malformed files."""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")


def extract_lost_records(text: Column) -> Column:
    """Return the position, cause and raw JSON of each record not in a complete first document."""
    return_type = "array<struct<position:int,cause:string,record:string>>"
    return udf(_scan_lost_records, return_type, useArrow=True)(text)


def _scan_lost_records(text: str) -> list[tuple[int, str, str]]:
    scanner = _JsonScanner(text.lstrip("\ufeff"))
    recovered, position, cause = [], 0, None
    while scanner.peek():
        records = []
        try:
            for record in scanner.document():
                records.append(record)
        except (ValueError, RecursionError):
            cause = "broken_document"
        if cause:
            recovered += [
                (index, cause, record) for index, record in enumerate(records, position)
            ]
        if cause == "broken_document":
            break
        position += len(records)
        cause = "later_document"
    return recovered


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _JsonScanner:
    """Incremental scanner for JSON envelopes that delegates values to the standard decoder."""

    def __init__(self, text: str):
        self.text = text
        self.at = 0
        self.decoder = json.JSONDecoder(
            parse_int=str, parse_constant=_reject_json_constant
        )

    def peek(self) -> str:
        self.at = _WHITESPACE.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]

    def take(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(f"expected {token} at {self.at}")
        self.at += 1

    def value(self) -> str:
        self.peek()
        start = self.at
        _, self.at = self.decoder.raw_decode(self.text, start)
        return self.text[start : self.at]

    def members(self, open_token: str, close_token: str) -> Iterator[str]:
        """Yield the first character of each array or object member without consuming it."""
        self.take(open_token)
        if self.peek() != close_token:
            yield self.peek()
            while self.peek() == ",":
                self.take(",")
                yield self.peek()
        self.take(close_token)

    def document(self) -> Iterator[str]:
        if self.peek() == "[":
            for _ in self.members("[", "]"):
                yield from self.envelope()
        else:
            yield from self.envelope()

    def envelope(self) -> Iterator[str]:
        if self.peek() != "{":
            self.value()
            return
        for first_char in self.members("{", "}"):
            if first_char != '"':
                raise ValueError(f"expected a key at {self.at}")
            key = json.loads(self.value())
            self.take(":")
            if key == "movie" and self.peek() == "[":
                elements = (self.value() for _ in self.members("[", "]"))
                yield from (element for element in elements if element.startswith("{"))
            else:
                self.value()
