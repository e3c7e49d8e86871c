import itertools

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm import samples
from zonetag.llm import jobs, tokenizing

FRAGMENTS = [
    *"aBΣİ1'.,!\u0301\x01 \n\t\x0b\u00a0\x1c\x85",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def encoder(request):
    encoder = tokenizing.Encoder(
        tokenizing.TokenizerFile.read(jobs.tokenizer_path(request.param)).load()
    )
    assert encoder.by_word == (request.param == jobs.WORD_TOKENIZER)
    return encoder


def assert_encoding_matches_reference(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


@hypothesis_settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_ids_match_reference_tokenizer(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_full_word_cache_stops_growing_and_preserves_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_TABLE_BYTES", 0)
    initial_cache_size = len(encoder.words)
    assert_encoding_matches_reference(
        encoder, [samples.prose(seed, 500) for seed in range(3)]
    )
    assert len(encoder.words) == initial_cache_size
