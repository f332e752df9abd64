"""Test batched word splitting, hashing and subword encoding against plain Python and the reference tokenizer."""

from __future__ import annotations

import pickle
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crescendo.llm import batches
from crescendo.llm.subwords import SubwordEncoder
from tests.llm.corpus import load_tokenizer, vocabulary_path, split_words

TEXT_FRAGMENTS = [
    *"ab1.' \t\n\r\0\x1c\x85\xa0é\u2003\u3000中\U0001f600",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_split_hash_and_join_match_python_reference(texts):
    utf8 = batches.utf8_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    hashes = batches.hash_words(utf8)
    words = [split_words(text) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert batches.join_words(
        utf8, *batches.find_word_offsets(utf8)
    ).to_pylist() == list(map(" ".join, words))
    assert batches.hash_windows(hashes, 3).sizes.tolist() == [
        max(len(row) - 2, 0) for row in words
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    encoder = SubwordEncoder(Path(vocabulary_path(name)).read_text())
    tokenizer = load_tokenizer(name)

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=400)
    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string()), 2).to_arrow().to_pylist()
            == expected
        )

    assert_ids_match()


def test_split_batches_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 7, None, "b" * 30, "", "c"]})
    slices = list(batches.split_batches([batch, batch.slice(0, 0)], max_bytes=8))
    assert len(slices) > 1 and pa.concat_batches(slices) == batch


def test_whitespace_normalization_and_encoding_match_reference_for_all_short_strings():
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product(" \n\x0b\x85\xa0\x1cs'", repeat=size)
    ]
    normalized = batches.normalize_whitespace(batches.utf8_bytes(pa.array(texts)))
    assert normalized.to_pylist() == [" ".join(split_words(text)) for text in texts]
    encoder = pickle.loads(
        pickle.dumps(SubwordEncoder(Path(vocabulary_path()).read_text()))
    )
    expected = [
        [*encoding.ids, 2]
        for encoding in load_tokenizer().encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts), end_id=2).to_arrow().to_pylist() == expected
