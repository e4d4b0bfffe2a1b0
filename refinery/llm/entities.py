"""Detect PII in text and generate format-preserving surrogates of the same type."""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from string import ascii_lowercase, digits, hexdigits
from typing import NamedTuple

import regex

from refinery.llm import personal_names as names

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEX = "[0-9A-Fa-f]{1,4}"
# Access token prefixes of widely used services, plus the HTTP bearer authorization header.
_STRONG_SECRET_PREFIX = (
    "AKIA|ASIA(?=[A-Z]{16}(?![A-Za-z]))|AIza|gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_"
    "|sk-(?=proj-|[A-Za-z]{32})|(?i:authorization[\"']?:[ ]?[\"']?bearer[ ])"
)
# These prefixes also occur in ordinary text, so the token that follows must contain a digit.
_WEAK_SECRET_PREFIX = "ASIA|sk-|[Bb]earer[ ]"
# The first matching alternative takes precedence. Each named group captures the part to replace.
_STRUCTURED_PII_PATTERN = re.compile(
    rf"""(?<![^\W_])(?:
      (?i:token|secret|password|passwd|api[_-]?key)["']?[ ]?[:=][ ]?
        (?:["'](?=[^\s"']*+["'])|["']?(?=[A-Za-z_+/=-]{{0,256}}+[0-9]))
        (?P<secret>[A-Za-z0-9_+/=-]{{8,}})
    | (?<![.%+_-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]+)*\.[^\W\d_]{{2,}})
    | (?:{_STRONG_SECRET_PREFIX}|(?:{_WEAK_SECRET_PREFIX})(?=[A-Za-z_.-]{{0,256}}+[0-9]))
        (?P<issued_secret>(?a:[\w-]{{16,}}(?:\.[\w-]+)*))
    | (?P<iban>[A-Z]{{2}}\d\d(?:[ ]?[A-Z]{{4}})?(?:[ ]?\d{{4}}){{2,7}}(?:[ ]?\d{{1,3}})?)
    | (?<!\d\.)(?P<card>\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}|\d{{15,16}})
    | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
    | (?<!\d\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.\d)
    | (?P<ipv6>{_HEX}(?::{_HEX}){{7}}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})
    | (?:\+?1[ .-]?)?(?P<phone>(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})
    | \+(?:[17]|\d{{2,3}}(?=[ .(-])|\d\d)[ .-]?
        (?P<foreign_phone>(?:\(\d{{1,4}}\)[ ]?)?\d(?:[ .-]?\d){{6,11}})
    )(?![^\W_])""",
    re.VERBOSE,
)
# Every match contains one of these: a secret's key is followed by : or =, and most token prefixes
# end in _ or -.
_PREFILTER_PATTERN = re.compile(r"[\d@:=_A-](?:(?<!A)|KIA|SIA|Iza)")
_CAPITALISED_WORD_PATTERN = regex.compile(
    r"\p{Lu}(?<!\w.)[\p{L}\p{M}]+(?:['’-]\p{Lu}[\p{L}\p{M}]+)*"
)
# One or two names after a title or given name, each optionally preceded by an initial.
_NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}\p{L}+)*"
_NAME_SEQUENCE_PATTERN = regex.compile(rf"(?: (?:\p{{Lu}}\. )?({_NAME})){{1,2}}")
_NAME_LIST_PATTERN = r"(?<!\w)(?=\p{Lu})(?i:\L<names>)(?!\w)"
# Entity kinds that are normalized by stripping separators and converting digits to ASCII.
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")
_ATTEMPTS_PER_SHAPE = 4


class Mention(NamedTuple):
    """An occurrence of an entity. `value` is normalized to ignore spacing and capitalisation."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping mentions in order. On overlap, prefer the earlier, then the longer."""
    candidates = sorted(
        [*_find_structured_mentions(text), *_find_person_mentions(text)],
        key=lambda m: (m.start, -m.end),
    )
    mentions: list[Mention] = []
    for mention in candidates:
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic, keyed surrogate. Its length grows every few failed attempts.

    A known given name maps to its neighbour in a keyed ordering of names with the same script and
    gender. This is a permutation without fixed points, so those surrogates never collide.
    """
    if kind == "given_name":
        pool = names.GIVEN_NAMES[names.KIND_OF_GIVEN_NAME[value]]
        permutation = sorted(pool, key=lambda name: _keyed_digest(key, name, 8))
        return permutation[permutation.index(value) - 1]

    padding = attempt // _ATTEMPTS_PER_SHAPE
    digest = _keyed_digest(
        key, f"{kind}\0{value}\0{attempt}", 2 * (len(value) + 2 * padding + 8)
    )
    random_ints = (high << 8 | low for high, low in zip(digest[::2], digest[1::2]))
    if kind == "ipv4":
        # Widening the last octet can make the address invalid, so it is a last resort.
        limits = 223, 254, 254, 254 << padding // 16
        return ".".join(str(1 + next(random_ints) % limit) for limit in limits)
    if kind == "email":
        name, dot, tld = value.rpartition(".")
        return _scramble_chars("x" * padding + name, random_ints) + dot + tld
    if kind == "card":
        return _append_luhn_digit(
            value[0] + _scramble_chars(value[1:-1] + "0" * padding, random_ints)
        )
    if kind == "iban":
        account = _scramble_chars(value[4:] + "0" * padding, random_ints)
        number = int("".join(str(int(char, 36)) for char in account + value[:2] + "00"))
        return f"{value[:2]}{98 - number % 97:02d}{account}"
    if kind in ("phone", "ssn"):
        return str(2 + next(random_ints) % 7) + _scramble_chars(
            value[1:] + "0" * padding, random_ints
        )
    if kind in ("secret", "ipv6"):
        letters = "abcdef" if set(value) <= set(hexdigits + ":") else ascii_lowercase
        return _scramble_chars(value + "0" * padding, random_ints, letters)
    return _generate_name(kind, value, padding, random_ints)


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators, casing and digit script of the original mention."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in _KINDS_WITH_SEPARATORS:
        zero_codepoint = next(
            ord(char) - int(char) for char in original if char.isdecimal()
        )
        remaining = iter(
            surrogate.translate(
                {ord(digit): zero_codepoint + int(digit) for digit in digits}
            )
        )
        return "".join(
            [next(remaining) if char.isalnum() else char for char in original]
            + list(remaining)
        )
    if original.isupper():
        return surrogate.upper()
    upper_indices = {i for i, char in enumerate(original) if char.isupper()}
    return "".join(
        c.upper() if i in upper_indices else c for i, c in enumerate(surrogate)
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    """Yield structured PII mentions. Lines that fail the prefilter cannot match and are skipped."""
    end = 0
    while prefilter_hit := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, prefilter_hit.start()) + 1
        end = text.find("\n", prefilter_hit.end())
        end = len(text) if end < 0 else end
        for match in _STRUCTURED_PII_PATTERN.finditer(text, start, end):
            kind, value = match.lastgroup.rpartition("_")[2], match[match.lastgroup]
            if kind in _KINDS_WITH_SEPARATORS:
                value = "".join(
                    str(unicodedata.decimal(c, c)) for c in value if c.isalnum()
                )
            elif kind != "secret":
                value = value.lower()
            yield Mention(*match.span(match.lastgroup), kind, value)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names introduced by a title or known given name, then match them throughout the text."""
    kind_by_name: dict[str, str] = {}
    for word in _CAPITALISED_WORD_PATTERN.finditer(text):
        first_word = word[0].lower()
        gender = names.GENDER_OF_TITLE.get(first_word)
        if not gender and first_word not in names.KIND_OF_GIVEN_NAME:
            continue
        name_match = _NAME_SEQUENCE_PATTERN.match(
            text, word.end() + bool(gender and text.startswith(".", word.end()))
        )
        if not name_match:
            continue
        parts = [part.lower() for part in name_match.captures(1)]
        parts = [part for part in parts if part not in names.GENDER_OF_TITLE]
        if not gender and parts:
            parts = [first_word, *parts[: 1 + (parts[0] in names.KIND_OF_GIVEN_NAME)]]
        for position, part in enumerate(parts, 1):
            if part in names.KIND_OF_GIVEN_NAME:
                kind_by_name[part] = "given_name"
            elif position < len(parts) and gender in ("female", "male"):
                kind_by_name.setdefault(part, f"{gender}_name")
            else:
                kind_by_name.setdefault(part, "surname")
    if kind_by_name:
        for word in regex.finditer(_NAME_LIST_PATTERN, text, names=list(kind_by_name)):
            if kind := kind_by_name.get(word[0].lower()):
                yield Mention(*word.span(), kind, word[0].lower())


def _keyed_digest(key: bytes, message: str, size: int) -> bytes:
    return hashlib.shake_256(hashlib.sha256(key).digest() + message.encode()).digest(
        size
    )


def _scramble_chars(
    value: str, random_ints: Iterator[int], letters: str = ascii_lowercase
) -> str:
    """Replace digits with random digits, and letters with random letters of the same script and case."""

    def replace_char(char: str) -> str:
        if not char.isalnum():
            return char
        pool = (
            digits if char.isdigit() else letters if char.isascii() else _alphabet(char)
        )
        replacement = pool[next(random_ints) % len(pool)]
        return replacement.upper() if char.isupper() else replacement

    return "".join(map(replace_char, value))


def _alphabet(char: str) -> str:
    """Return the known consonants and vowels of a character's script, or else nearby code points."""
    script = names.script_of(char)
    if script in names.CONSONANTS_AND_VOWELS:
        return "".join(names.CONSONANTS_AND_VOWELS[script])
    category = unicodedata.category(char)
    start = ord(char) & ~0x7F
    nearby = [
        c
        for c in map(chr, range(start, start + 0x80))
        if unicodedata.category(c) == category
    ]
    return "".join(
        candidate for candidate in nearby if names.script_of(candidate) == script
    )


def _generate_name(
    kind: str, value: str, padding: int, random_ints: Iterator[int]
) -> str:
    """Generate a pronounceable name of about the original length, with a suffix of the same gender."""
    script = names.script_of(value[0])
    if script not in names.CONSONANTS_AND_VOWELS:
        return _scramble_chars(value + value[0] * padding, random_ints)
    if kind == "surname":
        suffix = next(filter(value.endswith, names.SURNAME_ENDINGS), "")
    else:
        suffix = names.GIVEN_ENDINGS[script, kind.removesuffix("_name")]
    length = (max(len(value) - len(suffix), 5) | 1) + 2 * padding
    pools = (names.CONSONANTS_AND_VOWELS[script][i % 2] for i in range(length))
    stem = (pool[next(random_ints) % len(pool)] for pool in pools)
    template = value.ljust(length)
    return (
        "".join(old if old in "'’-" else new for old, new in zip(template, stem))
        + suffix
    )


def _append_luhn_digit(number: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(number)))
    return number + str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)
