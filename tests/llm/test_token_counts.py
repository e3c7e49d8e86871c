from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.token_counts import split_at_safe_boundaries, with_token_counts
from zonetag.llm.tokenizing import TokenizerFile

FRAGMENTS = [
    *"ab1'.,。の語 \n\t\r\u00a0\x1c\x85\u180e|",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(jobs.tokenizer_path(jobs.BYTE_TOKENIZER)).load()


@hypothesis_settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
def test_splitting_preserves_token_ids(tokenizer, text):
    segments = list(split_at_safe_boundaries(text, 1))
    assert "".join(segments) == text
    assert [
        token for segment in segments for token in tokenizer.encode(segment).ids
    ] == tokenizer.encode(text).ids


def test_splits_long_texts_with_or_without_spaces():
    for text in (samples.prose(0, 5000), "没有空格的句子。" * 2000):
        assert max(map(len, split_at_safe_boundaries(text, 100))) < 120


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def test_handles_edge_case_rows(odd_documents, name):
    counts_df = with_token_counts(
        odd_documents, jobs.tokenizer_path(name), segment_chars=5, batch_bytes=300
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids), "theirs")
        for (doc_id, text), (_, ids) in zip(
            samples.EDGE_CASE_ROWS, plain.token_ids(name, samples.EDGE_CASE_ROWS)
        )
    ]
    assert Counter(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "_work_0").collect()
    ) == Counter(expected)


def test_handles_empty_input(no_documents):
    assert (
        with_token_counts(
            no_documents, jobs.tokenizer_path(jobs.BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_count_tokens_job(spark, corpus):
    rows = samples.read_table_rows(corpus, "documents", "doc_id", "text")
    counts = [len(ids) for _, ids in plain.token_ids(jobs.BYTE_TOKENIZER, rows)]
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert sorted(jobs.count_tokens(spark, corpus).collect()) == sorted(expected)
