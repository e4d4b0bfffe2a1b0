"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ngrams(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    counts = Counter(grams := ngrams(words, 8))
    repeated = {
        start + n
        for start, gram in enumerate(grams)
        if counts[gram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def connected_components(nodes: Sequence, has_edge: Callable) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for a, b in combinations(nodes, 2):
        if find_root(a) != find_root(b) and has_edge(a, b):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(ngrams(words, min(5, len(words)))) if words else set()


def near_duplicate_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc: shingles(text) for doc, text in texts.items()}

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    roots = connected_components(list(shingle_sets), is_near_duplicate)
    return [
        (doc, len(shingle_sets[doc]), roots[doc], doc == roots[doc])
        for doc in shingle_sets
    ]


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def contamination(texts: dict[int, str | None], items: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, items, contaminated) for each document."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := terms(text):
            for ngram in ngrams(words, min(13, len(words))):
                items_by_ngram[ngram].add(item_id)
    widths, rows = set(map(len, items_by_ngram)), []
    for doc, text in texts.items():
        words = terms(text)
        hits = set()
        matched_items = set()
        for width in widths:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in items_by_ngram:
                    hits.update(range(start, start + width))
                    matched_items |= items_by_ngram[ngram]
        item_ids = sorted(map(str, matched_items - {None}))
        rows.append(
            (
                doc,
                len(words),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows


def remove_duplicate_substrings(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each document."""
    encoded = {doc: (text or "").encode() for doc, text in texts.items()}
    starts = {doc: range(len(text) - width + 1) for doc, text in encoded.items()}
    counts = Counter(
        text[pos : pos + width] for doc, text in encoded.items() for pos in starts[doc]
    )
    rows = []
    for doc, text in encoded.items():
        dup_mask = bytearray(len(text))
        for pos in starts[doc]:
            if counts[text[pos : pos + width]] > 1:
                dup_mask[pos : pos + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", dup_mask)]
        rows.append(
            (
                doc,
                spans,
                bytes(byte for byte, is_dup in zip(text, dup_mask) if not is_dup),
            )
        )
    return rows


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def chat_digests(rows: list[tuple]) -> list[tuple]:
    """Aggregate (conv_id, turn, role, text) rows by conversation.

    Return (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) tuples.
    """
    records = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    records.sort(
        key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2].encode(), r[3].encode())
    )
    digests = []
    for conv_id, turns in groupby(records, key=lambda row: row[0]):
        messages = [turn[2:] for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return digests
