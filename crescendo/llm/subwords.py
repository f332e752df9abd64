"""Encode batches of text as subword ids using a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crescendo.llm.batches import (
    RaggedArray,
    is_space,
    is_run_start,
    strings_from_offsets,
    utf8_bytes,
)
from crescendo.sources.storage import read_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger batches have a smaller proportion of distinct words to encode.
BATCH_BYTES = 9 << 20

_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
_MAX_PLAIN_WORD_LENGTH = 200

# A byte-level tokenizer splits a whitespace run before its last character if a word follows. A regex lookahead would
# slow down all matching, so mark the split with a sentinel that no fast-path word contains and the pattern never matches.
_SPLIT_MARKER = chr(0xFFFF)
_SPACES = r"\x09-\x0D\x20\x85\xA0"
_RUN_BEFORE_WORD = rf"([{_SPACES}])([{_SPACES}][^{_SPACES}])"

# The remaining pre-tokenization rules, and the bytes that the byte-level alphabet maps to themselves.
_BYTE_LEVEL_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\pL+| ?\pN+| ?[^\s\pL\pN{_SPLIT_MARKER}]+|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in the local directory TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
    return read_text(spark, path)


class SplitTexts:
    """Texts split at guaranteed byte-level token boundaries, mostly into single words with their leading whitespace."""

    def __init__(self, text: RaggedArray):
        boundaries = _find_token_boundaries(text.values)
        boundaries[text.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        words = strings_from_offsets(text.values, boundaries).dictionary_encode()
        self.text = text
        self.distinct = utf8_bytes(words.dictionary)
        self._indices = words.indices
        self._bounds = np.searchsorted(boundaries, text.bounds)

    def by_text(self, rows: RaggedArray) -> RaggedArray:
        """Given one row per word in ``distinct``, concatenate the rows for each text in word order."""
        if (rows.sizes == 1).all():
            return RaggedArray(rows.values.take(self._indices.to_numpy()), self._bounds)
        word_rows = RaggedArray.from_binary(
            rows.to_binary(rows.values.dtype).take(self._indices), rows.values.dtype
        )
        return RaggedArray(word_rows.values, word_rows.bounds[self._bounds])


class SubwordEncoder:
    """Produces the same ids as tokenizing whole texts, without added special tokens, truncation or padding.

    For a byte-level BPE, words of typical length with code points below U+0800 take a fast path through ``tiktoken``,
    which uses the same merge ranks and is several times faster. Everything else falls back to the tokenizer.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        config = json.loads(vocabulary)
        self._merger = (
            _merger(config["model"]["vocab"]) if _is_plain_byte_level(config) else None
        )
        self._is_unusual = np.arange(256) >= 0xE0
        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        self._is_unusual[[token.encode()[0] for token in added_tokens]] = True
        token_to_id = (
            config["model"]["vocab"] | added_tokens
            if self._merger
            else self._tokenizer.get_vocab()
        )
        self.size = max(token_to_id.values()) + 1
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]

    def __getstate__(self) -> dict:
        """Serialize the precomputed tables but not the tokenizer, which tasks load lazily."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array | SplitTexts, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``. Nulls are treated as empty strings."""
        ids = (
            self._by_word(texts)
            if self._merger
            else self._whole(_to_string_array(texts))
        )
        # Arrow's allocator would otherwise retain the word table's memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _whole(self, strings: pa.Array) -> RaggedArray:
        values, sizes = [np.zeros(0, np.uint32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            chunk = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            sizes.extend(map(len, ids))
        return RaggedArray.of_sizes(np.concatenate(values), np.array(sizes, np.int64))

    def _by_word(self, texts: pa.Array | SplitTexts) -> RaggedArray:
        words = (
            texts if isinstance(texts, SplitTexts) else SplitTexts(utf8_bytes(texts))
        )
        return words.by_text(self._distinct(words.distinct))

    def _distinct(self, words: RaggedArray) -> RaggedArray:
        """Concatenate words at safe token boundaries, encode them in bulk, and split the ids by word byte offsets."""
        is_fast_path = (words.sizes <= _MAX_PLAIN_WORD_LENGTH) & (
            words.where(self._is_unusual[words.values]).sizes == 0
        )
        split_mask = ~_find_token_boundaries(words.values)[words.bounds]
        split_mask[:-1] |= is_run_start(is_fast_path)
        split_mask[::_WORDS_PER_STRING] = True
        strings, is_fast_path = (
            strings_from_offsets(words.values, words.bounds[split_mask]),
            is_fast_path[split_mask[:-1]],
        )
        fallback_ids = self._whole(strings.filter(~is_fast_path))
        fallback_rows = np.cumsum(~is_fast_path) - 1
        strings = pc.replace_substring_regex(
            strings, _RUN_BEFORE_WORD, rf"\1{_SPLIT_MARKER}\2"
        )
        id_chunks = (
            (
                self._merger.encode_to_numpy(string, disallowed_special=())
                if use_fast_path
                else fallback_ids[row]
            )
            for string, use_fast_path, row in zip(
                strings.to_pylist(), is_fast_path, fallback_rows
            )
        )
        ids = np.concatenate([fallback_ids.values[:0], *id_chunks])
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), words.bounds, side="right"
            ),
        )


def _to_string_array(texts: pa.Array | SplitTexts) -> pa.Array:
    if isinstance(texts, SplitTexts):
        return strings_from_offsets(texts.text.values, texts.text.bounds)
    return texts.fill_null("")


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that no byte-level token can span: whitespace after definite non-whitespace.

    All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_non_space = data > 32
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_non_space[:-1] & is_space(data[1:])
    return boundaries


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    unprintable = (code for code in range(256) if code not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(unprintable, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    # With no special tokens, tiktoken's scan for them stops at every byte. This placeholder is never allowed or emitted.
    special_tokens = {_SPLIT_MARKER: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "byte level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the config describes a byte-level BPE with no normalization and token ids in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if model.get("type") != "BPE":
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            model.get(option)
            for option in (
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and len(model["vocab"].keys() - {token["content"] for token in added_tokens})
        == 256 + len(merged_ids)
        and merged_ids == sorted(set(merged_ids))
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in added_tokens
        )
    )
