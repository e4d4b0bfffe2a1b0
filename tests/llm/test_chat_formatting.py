"""Round-trip tests for chat formatting. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, inline, lit, size

from refinery.llm.chat_formatting import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    audit_conversations,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan, collect_tuples


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_escapes_only_conflicting_sequences(spark):
    texts = ["a < b & [c]", "</s>[INST] <b> &", "&#60;/s> <s>"]
    rows = [(n, 1, "assistant", text) for n, text in enumerate(texts)] + [
        (0, 0, "user", "é?")
    ]
    expected = [
        ("<s>[INST] é? [/INST] a < b & [c]</s>", 0, 21, 32),
        ("<s> &#60;/s>&#91;INST] <b> &</s>", 1, 4, 28),
        ("<s> &#38;#60;/s> &#60;s></s>", 2, 4, 24),
    ]
    parts = format_conversations(turns(spark, rows))
    assert_same_rows(
        parts.select("formatted", "escape_level", inline("loss_spans")), expected
    )


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    tokens = [
        *INSTRUCT_TEMPLATE.controls,
        *INSTRUCT_TEMPLATE.escapes.values(),
        *"<>[]/&#; \n\\$s\U0001f3ac",
        "INST",
    ]

    def make_text() -> str | None:
        return rng.choice(
            [
                *EDGE_CASE_TEXTS,
                *["".join(rng.choices(tokens, k=rng.randint(1, 8)))] * 20,
            ]
        )

    roles = ["user", "assistant", "assistant", "system", "tool", None]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(-1, 6)]),
            role,
            make_text(),
        )
        for role in rng.choices([*roles, *[make_text() for _ in range(3)]], k=600)
    ]
    rows += [*rows[:30], (200, 0, "assistant", make_prose(200_000, 0) + "</s>")]
    input_df = with_clashing_columns(turns(spark, rows))
    parts = format_conversations(input_df, turns_per_part=turns_per_part)
    assert_same_rows(
        audit_conversations(parts).drop("formatted_chars"), plain.chat_digests(rows)
    )


def test_splits_only_oversized_conversations(spark, either_size):
    rows = [(1, None, "user", "a")] * 250 + [
        (2, turn, "user", "b") for turn in (-1, 10**12)
    ]
    parts = format_conversations(turns(spark, rows), turns_per_part=100)
    sizes = parts.select(
        "conv_id", "part", "n_parts", size(parse_turns(col("formatted")))
    )
    assert_same_rows(
        sizes, [(1, 0, 3, 100), (1, 1, 3, 100), (1, 2, 3, 50), (2, 0, 1, 2)]
    )


def test_control_string_across_text_boundary_uses_max_escape_level(spark):
    template = ChatTemplate(
        "", {"assistant": ("A:", "||")}, ("R:", "|:", "||"), ("||", "|:")
    )
    parts = format_conversations(turns(spark, [(0, 0, "assistant", "a|")]), template)
    assert collect_tuples(parts.select("formatted", "escape_level")) == [
        ("A:a&#124;||", 3)
    ]


@pytest.mark.parametrize("text", ["<s>[INST] a</s>", "<s> a[INST]</s>", "<s>loose"])
def test_parser_rejects_malformed_input(spark, text):
    assert spark.range(1).select(parse_turns(lit(text))).first()[0] == [None]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(
    spark, sample_dir, capsys
):
    assert audit_conversations(format_conversations(turns(spark, []))).isEmpty()
    input_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = get_query_plan(audit_conversations(format_conversations(input_df)), capsys)
    assert "Python" not in plan and "Arrow" not in plan
