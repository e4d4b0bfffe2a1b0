"""Apply a chat template to conversations for fine-tuning, with round-trip validation.

The grammar is `start turn*`, where `turn = prefix text suffix` and the text contains no special
tokens. A conversation is first rendered without escaping. If parsing does not recover the original
turns, it is re-rendered at increasing escape levels until it does. Everything is implemented with
native Spark expressions.
"""

import re
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from refinery.llm.documents import bind_once
from refinery.operators.lookup import split_by_keys
from refinery.operators.ordered import with_running_aggregate
from refinery.sources.scratch import stage

_ESCAPE_LEVELS = 4
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class ChatTemplate(NamedTuple):
    """Delimiters used to format conversation turns.

    marks: the (prefix, suffix) pair for each known role.
    other: for any other role, the prefix, the separator between role name and text, and the suffix.
    controls: special tokens that must not appear in turn text. Every suffix must end with one.
    """

    start: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    controls: tuple[str, ...]

    @property
    def escapes(self) -> dict[str, str]:
        """Numeric character references for '&', then for each special token's first character."""
        return {
            char: f"&#{ord(char)};"
            for char in ["&", *[token[0] for token in self.controls]]
        }


INSTRUCT_TEMPLATE = ChatTemplate(
    start="<s>",
    marks={
        "system": ("<<SYS>>\n", "\n<</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    controls=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [ROLE] [TEXT] [/TEXT]".split()
    ),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    target_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as one row per conversation, or per part if long.

    Output columns:
    conv_id, part, n_parts: each part has at most `turns_per_part` turns, which bounds group size.
    formatted, escape_level: the rendered text and the `escape` level needed for it to round-trip.
    loss_spans: half-open code point ranges covering the text of `target_role` turns.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows become
    duplicate turns. Null roles and texts are treated as empty strings, and rows with a null conv_id
    form a single conversation. Other columns are ignored. Empty input yields empty output.
    """
    message = struct(
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    entry = struct(
        col("turn").isNull().alias("unnumbered"), "turn", message.alias("said")
    )
    entries_df = turns_df.select(struct("conv_id").alias("key"), entry.alias("entry"))
    parts_df = (
        _split_into_parts(entries_df, turns_per_part)
        .groupBy("key", "part", "n_parts")
        .agg(sort_array(collect_list("entry"))["said"].alias("turns"))
    )
    rendered = bind_once(
        col("turns"),
        lambda turns: _render_with_verification(turns, template, target_role),
    )
    return parts_df.select("key.conv_id", "part", "n_parts", inline(array(rendered)))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse rendered text into (role, text) turns. A malformed segment yields a null element."""
    other_prefix, separator, other_suffix = template.other
    suffix_pattern = _regex_alternation(
        [suffix for _, suffix in template.marks.values()] + [other_suffix]
    )
    token_pattern = _regex_alternation(template.controls)

    def build_turn(role: Column, text: Column) -> Column:
        fields = unescape(role, template).alias("role"), unescape(text, template).alias(
            "text"
        )
        return when(
            ~role.rlike(token_pattern) & ~text.rlike(token_pattern), struct(*fields)
        )

    def parse_custom_role_turn(content: Column) -> Column:
        role_and_text = split(content, _regex_alternation([separator]), 2)
        return build_turn(get(role_and_text, 0), get(role_and_text, 1))

    def parse_segment(segment: Column) -> Column:
        def match_delimiters(prefix: str, suffix: str) -> tuple[Column, Column]:
            content_len = length(segment) - len(prefix) - len(suffix)
            is_match = (
                segment.startswith(prefix)
                & segment.endswith(suffix)
                & (content_len >= 0)
            )
            return is_match, substring(segment, len(prefix) + 1, content_len)

        is_match, content = match_delimiters(other_prefix, other_suffix)
        case_expr = when(is_match, bind_once(content, parse_custom_role_turn))
        for role, delimiters in template.marks.items():
            is_match, content = match_delimiters(*delimiters)
            case_expr = case_expr.when(
                is_match,
                bind_once(content, lambda text, role=role: build_turn(lit(role), text)),
            )
        return case_expr

    body = substr(formatted, lit(len(template.start) + 1))
    segments = regexp_extract_all(body, lit(f"(?s).*?(?:{suffix_pattern})|.+"), 0)
    return when(
        formatted.startswith(template.start), transform(segments, parse_segment)
    )


def escape(
    text: Column, level: int, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Replace characters with numeric character references. Higher levels escape more.

    0: nothing.
    1: the first character of each special token found in the text.
    2: also ampersands that would be mistaken for the start of a reference.
    3: every occurrence of these characters, to stop special tokens forming across a text boundary.
    """
    if level == 0:
        return text
    reserved = [*template.controls, *(template.escapes.values() if level > 1 else [])]
    lookahead = "" if level > 2 else f"(?={_regex_alternation(reserved)})"
    for char, char_ref in template.escapes.items():
        text = regexp_replace(text, lookahead + _regex_alternation([char]), char_ref)
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    for char, char_ref in reversed(template.escapes.items()):
        text = replace(text, lit(char_ref), lit(char))
    return text


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the unescaped, concatenated text covered by the loss spans."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span.start + 1, span.end - span.start), template
        )

    return array_join(transform(spans, extract_span), "")


def audit_conversations(
    parts_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from only its text and loss spans.

    A digest needs the whole conversation in one row, so the few multipart ones are reassembled.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    def build_transcript(turns: Column) -> Column:
        text = array_join(transform(turns, serialize_turn), "")
        return array(struct(size(turns).alias("n_turns"), text.alias("transcript")))

    def concat_parts(col_name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", col_name)))
        return array_join(sorted_parts[col_name], "").alias(col_name)

    formatted = col("formatted")
    parsed_df = parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        inline(bind_once(parse_turns(formatted, template), build_transcript)),
        extract_loss_text(formatted, col("loss_spans"), template).alias("loss"),
        length(formatted).alias("chars"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_turns", "chars")]
    multipart = parsed_df.filter(col("n_parts") > 1).groupBy("conv_id")
    multipart = multipart.agg(
        *sum_exprs, concat_parts("transcript"), concat_parts("loss")
    )
    return multipart.union(
        parsed_df.filter(col("n_parts") == 1).select(multipart.columns)
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )


def _split_into_parts(entries_df: DataFrame, max_turns: int) -> DataFrame:
    """Add `part` and `n_parts`. Row numbers are computed, in chunks, for long conversations only."""
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    oversized_keys = stage(
        entries_df.groupBy("key").count().filter(col("count") > max_turns)
    )
    if oversized_keys.rows.isEmpty():
        return entries_df.withColumns(single_part_cols)
    long_df, short_df = split_by_keys(entries_df, oversized_keys, "key")
    long_df = long_df.withColumns(
        {"copy": monotonically_increasing_id(), "one": lit(1)}
    )
    numbered_df = with_running_aggregate(
        long_df, ["key"], ["entry", "copy"], F.sum, "one", "place", "turns"
    )
    part_cols = floor((col("place") - 1) / max_turns), ceil(col("turns") / max_turns)
    return short_df.withColumns(single_part_cols).union(
        numbered_df.select("key", "entry", *part_cols)
    )


def _render_with_verification(
    turns: Column, template: ChatTemplate, target_role: str
) -> Column:
    """Render turns at the lowest escape level that passes round-trip validation."""

    def try_render(level: Column) -> Column:
        def escape_text(text: Column) -> Column:
            levels = range(1, _ESCAPE_LEVELS)
            return reduce(
                lambda acc, n: acc.when(level == n, escape(text, n, template)),
                levels,
                when(level == 0, text),
            )

        def concat_and_validate(segments: Column) -> Column:
            def validate_round_trip(formatted: Column) -> Column:
                spans = _loss_spans(segments, len(template.start)).alias("loss_spans")
                fields = (
                    formatted.alias("formatted"),
                    level.alias("escape_level"),
                    spans,
                )
                return when(parse_turns(formatted, template) == turns, struct(*fields))

            texts = transform(segments, lambda x: concat(x.opening, x.text, x.closing))
            return bind_once(
                concat(lit(template.start), array_join(texts, "")), validate_round_trip
            )

        def build_segment(turn: Column) -> Column:
            other_prefix, separator, other_suffix = map(lit, template.other)
            prefix = concat(other_prefix, escape_text(turn.role), separator)
            suffix = other_suffix
            for role, delimiters in template.marks.items():
                prefix = when(turn.role == role, delimiters[0]).otherwise(prefix)
                suffix = when(turn.role == role, delimiters[1]).otherwise(suffix)
            return struct(
                prefix.alias("opening"),
                escape_text(turn.text).alias("text"),
                suffix.alias("closing"),
                (turn.role == target_role).alias("trained"),
            )

        return bind_once(transform(turns, build_segment), concat_and_validate)

    result_type = (
        f"struct<formatted: string, escape_level: int, loss_spans: {_SPANS_TYPE}>"
    )
    return aggregate(
        lit(list(range(_ESCAPE_LEVELS))),
        lit(None).cast(result_type),
        lambda acc, level: coalesce(acc, try_render(level)),
        lambda acc: coalesce(
            acc, raise_error("the chat template cannot be parsed back")
        ),
    )


def _loss_spans(segments: Column, offset: int) -> Column:
    def accumulate(acc: Column, segment: Column) -> Column:
        start = acc.offset + length(segment.opening)
        end = start + length(segment.text)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment.trained, extended_spans).otherwise(acc.spans)
        return struct(
            (end + length(segment.closing)).alias("offset"), spans.alias("spans")
        )

    empty_spans = array().cast(_SPANS_TYPE).alias("spans")
    return aggregate(
        segments, struct(lit(offset).alias("offset"), empty_spans), accumulate
    )["spans"]


def _regex_alternation(strings: list[str] | tuple[str, ...]) -> str:
    return "|".join(map(re.escape, strings))
