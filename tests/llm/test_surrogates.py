"""Tests for PII detection and pseudonymization. All names, numbers and credentials are fake."""

import ipaddress
import re
import time

import pytest

from refinery.llm import personal_names as names
from refinery.llm import queries
from refinery.llm.entities import find_mentions, generate_surrogate
from refinery.llm.surrogates import replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

KEY = b"a made-up key"


def pseudonymize_texts(spark, texts, key=KEY):
    rows = collect_tuples(
        replace_personal_data(documents(spark, texts), key).select("doc_id", "text")
    )
    return [text for _, text in sorted(rows)]


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize(
    "text, found",
    [
        ("to Ab.c+d@mail.example.com.", [("email", "ab.c+d@mail.example.com")]),
        ("+1 (682) 555-5413, 682.555.5413", [("phone", "6825555413")] * 2),
        ("+49 30 1234567!", [("phone", "301234567")]),
        ("4111 1111 1111 1111 4111111111111111###", [("card", "4111111111111111")] * 2),
        (
            "at 10.0.0.255. or 2001:DB8::1",
            [("ipv4", "10.0.0.255"), ("ipv6", "2001:db8::1")],
        ),
        (
            "078-05-1120, DE89 3704 0044 0532",
            [("ssn", "078051120"), ("iban", "DE89370400440532")],
        ),
        ('API_KEY = "aB3dE5gH7j"', [("secret", "aB3dE5gH7j")]),
        (f"use ghp_{'a1B2' * 5}.", [("secret", "a1B2" * 5)]),
        (
            f"Authorization: Bearer {'aB3d' * 4}.x9.Qq",
            [("secret", "aB3d" * 4 + ".x9.Qq")],
        ),
        ("اتصل ٦٨٢-٥٥٥-٥٤١٣", [("phone", "6825555413")]),
        ("1 sk-learn-compatible-estimator, the bearer of 2 letters, ١٢.١٢.١٢.١٢", []),
        ("Dr. O'Neil came", [("surname", "o'neil")]),
        ("by Mary J. Roe", [("given_name", "mary"), ("surname", "roe")]),
        (
            "Version 1.2.3.4.5 of 2024-01-02 10:11:12, pi 3.1415926535897932, 300.1.1.1",
            [],
        ),
        ("The General Public License; a token: something. Anna sang.", []),
    ],
)
def test_detection(text, found):
    assert [mention[2:] for mention in find_mentions(text)] == found


# These credentials are fake test data.
@pytest.mark.parametrize(
    "form, secret",
    [
        ('password = "{}"', "CorrectHorseBattery"),
        ("'API_KEY': '{}',", "onlysmallletters"),
        ("id AKIA{}", "ABCD" * 4),
        ("id ASIA{}", "ABCD" * 4),
        ("use ghp_{}.", "wXyZ" * 9),
        ("use sk-{}", "wXyZ" * 12),
        ("Authorization: Bearer {}", "wXyZ" * 5),
    ],
)
def test_detects_secret_without_digits_after_unambiguous_prefix(form, secret):
    mentions = find_mentions(f"before\n{form.format(secret)}\nafter")
    assert [mention[2:] for mention in mentions] == [("secret", secret)]
    surrogate = generate_surrogate(KEY, "secret", secret, 0)
    assert surrogate != secret and shape(surrogate) == shape(secret)


def test_ignores_plain_words_after_ambiguous_secret_prefix():
    text = 'ASIA-PACIFIC-COOPERATION, bearer responsibilities, a secret: "everything is fine"'
    assert find_mentions(text) == []


@pytest.mark.parametrize("lead", ["token=", "sk-"])
def test_repeated_secret_prefixes_do_not_cause_quadratic_scan(lead):
    start_time = time.process_time()
    assert find_mentions(lead * 100_000 + " 1") == []
    assert time.process_time() - start_time < 10


def test_preserves_formats_and_valid_checksums(spark):
    texts = [
        "Ab.9@Mail.example.com",
        "+1 (682) 555-5413",
        "4111-1111-1111-1111",
        "078-05-1120",
    ]
    texts += ["DE89 3704 0044 0532 0130 00", 'token = "0cf1bbc67ab39b2d"']
    texts += ["2001:db8::1", "10.0.0.1"]
    surrogates = pseudonymize_texts(spark, texts)
    assert list(map(shape, surrogates[:-1])) == list(
        map(shape, texts[:-1])
    ) and not set(surrogates) & set(texts)
    assert [find_mentions(t)[0].kind for t in surrogates] == [
        find_mentions(t)[0].kind for t in texts
    ]
    digits = [int(digit) for digit in reversed(surrogates[2].replace("-", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = surrogates[4].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [ipaddress.ip_address(address).version for address in surrogates[-2:]] == [
        6,
        4,
    ]


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Roe met John Roe . ROE and Mary left",
        "Mr. Roe",
        "Анна Петрова",
        "Νίκος Παππάς",
    ]
    story, formal, russian, greek = (
        text.split() for text in pseudonymize_texts(spark, texts)
    )
    assert story[0] == story[8] != "Mary" and story[3] != "John"
    assert story[1] == story[4] == story[6].title() == formal[1] != "Roe"
    given_names = story[0], story[3], russian[0], greek[0]
    scripts, genders = zip(
        *[names.KIND_OF_GIVEN_NAME[name.lower()] for name in given_names]
    )
    assert (
        scripts == ("LATIN", "LATIN", "CYRILLIC", "GREEK")
        and genders == ("female", "male") * 2
    )
    assert re.fullmatch("[А-Я][а-я]+ова", russian[1]) and russian[1] != "Петрова"
    assert set(map(names.script_of, greek[1])) == {"GREEK"}


def test_entity_has_one_surrogate_per_key(spark):
    texts = ["(682) 555-5413", "682-555-5413"]
    first, second = pseudonymize_texts(spark, texts)
    assert re.sub(r"\D", "", first) == second.replace("-", "")
    assert (
        pseudonymize_texts(spark, texts[:1])
        == [first]
        != pseudonymize_texts(spark, texts[:1], b"another")
    )


def test_preserves_numeral_script_and_token_prefix(spark):
    texts = ["682-555-5413", "٦٨٢-٥٥٥-٥٤١٣", "६८२-५५५-५४१३", "ghp_" + "a1Z2" * 5]
    *numbers, token = surrogates = pseudonymize_texts(spark, texts)
    assert not set(surrogates) & set(texts)
    assert all(map(re.fullmatch, ["[0-9-]{12}", "[٠-٩-]{12}", "[०-९-]{12}"], numbers))
    assert len({int(number.replace("-", "")) for number in numbers}) == 1
    assert token.startswith("ghp_") and shape(token) == shape(texts[-1])


def test_collisions_are_resolved_across_documents(spark):
    texts = [f"{a}@{b}.org" for a in range(10) for b in range(8)]
    assert len(
        {generate_surrogate(KEY, "email", text, 0) for text in texts} - set(texts)
    ) < len(texts)
    surrogates = pseudonymize_texts(spark, texts * 2)
    assert surrogates[: len(texts)] == surrogates[len(texts) :]
    assert len(set(surrogates) - set(texts)) == len(texts)


def test_edge_case_rows_pass_through_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(100_000, 0),
        "1" * 200_000,
        "a." * 100_000 + "@",
        "Aa " * 50_000,
    ] * 2
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, 1] * (len(texts) // 2))
    )
    assert_same_rows(
        replace_personal_data(docs_df, KEY),
        [(*row, 0) for row in collect_tuples(docs_df)],
    )
    assert replace_personal_data(documents(spark, []), KEY).isEmpty()


def test_replaces_only_personal_data_in_sample(spark, sample_dir, sample_texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    rows = collect_tuples(queries.pseudonymised_texts(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, text, count in rows:
        pii_values = pii_pattern.findall(sample_texts[doc_id])
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", sample_texts[doc_id])
