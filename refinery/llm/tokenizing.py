"""Tokenize text on executors using a vocabulary file from the `tokenizers` library."""

import struct
from collections.abc import Callable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
CACHE_BYTES = 20 << 20
_WORDS_PER_CALL = 200
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-z]+)(?P<marks>[.,:;!?#$%&*]*)$"
_PROBE_TEXTS = (
    "Two  WORDS,\tthen it's 42!\n",
    " é ñ\r\nx",
    "Quick.,:;!?#$%&* jumbo fez vainly. Dog?",
)


def broadcast_tokenizer(
    spark: SparkSession, path: str, wordwise: bool = False
) -> Callable[[pa.Array], list[bytes]]:
    """Return an executor-side function that encodes each text as little-endian 32-bit token ids.

    The tokenizer is loaded on the driver and broadcast. Set `wordwise` if it ignores whitespace and
    case and splits letters from punctuation: each Python worker then caches the first words it
    sees, up to `CACHE_BYTES`, which produces the same ids several times faster.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    probes = pa.array(
        [*_PROBE_TEXTS, *map(str, tokenizer.get_added_tokens_decoder().values())]
    )
    if wordwise and _CachedWordEncoder(tokenizer).encode(probes) != _encode_texts(
        tokenizer, probes
    ):
        raise ValueError(
            f"{path} encodes white space or case, so it cannot go word by word"
        )
    broadcast = spark.sparkContext.broadcast((tokenizer, {}))

    def tokenize(texts: pa.Array) -> list[bytes]:
        worker_tokenizer, cache = broadcast.value
        if wordwise:
            return cache.setdefault(
                "encoder", _CachedWordEncoder(worker_tokenizer)
            ).encode(texts.fill_null(""))
        return _encode_texts(worker_tokenizer, texts.fill_null(""))

    return tokenize


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return [_pack_ids(encoding.ids) for encoding in encodings]


class _CachedWordEncoder:
    """Encodes each distinct word once. The Arrow-backed cache uses a fifth of a dict's memory."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._cached(word_lists.flatten(), self._new_words)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _cached(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["word"], unique_words))
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits["word"])))
        new_entries = pa.table({"word": misses, "ids": encode_fn(misses)})
        if len(new_entries) and self._known.nbytes + new_entries.nbytes <= CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        lookup = pa.concat_tables([hits, new_entries])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, lookup["word"]))
        )
        return ids.take(dict_encoded.indices)

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode cache misses. Plain words and their punctuation go straight to the model."""
        parts = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        pieces = pc.ascii_lower(pa.concat_arrays(parts.flatten())).fill_null("")
        ids = self._cached(pieces, self._by_model)
        plain_ids = pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], b""
        )
        unmatched = parts.is_null()
        return pc.replace_with_mask(
            plain_ids, unmatched, self._by_tokenizer(words.filter(unmatched))
        )

    def _by_model(self, pieces: pa.Array) -> pa.Array:
        tokenized = map(
            self._tokenizer.model.tokenize, pieces.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [_pack_ids([token.id for token in tokens]) for tokens in tokenized],
            pa.binary(),
        )

    def _by_tokenizer(self, words: pa.Array) -> pa.Array:
        ids_per_word = []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = ID_BYTES * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            ids = _pack_ids(encoding.ids)
            ids_per_word += [ids[start:end] for start, end in pairwise(bounds.tolist())]
        return pa.array(ids_per_word, pa.binary())


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
