import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.packing import Packer, assemble_sequences, pack


def sum_contiguous_spans(spans):
    """Return the total length per key of (key, start, length) spans, asserting they are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(map(tuple, spans)):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


def pack_documents(documents, **options):
    return pack(
        documents, jobs.tokenizer_path(jobs.WORD_TOKENIZER), end_id=2, **options
    )


def test_prefers_lowest_cost_sequence_over_least_filled():
    # With model_width=1, one 10-token chunk costs 26.7, while chunks of 6 and 5 cost only 21.2 in total.
    placements = Packer(capacity=16, model_width=1).place([2, 5, 10, 6])
    assert placements.tolist() == [
        [0, 0, 2, 0, 10],
        [1, 0, 3, 0, 6],
        [1, 6, 1, 0, 5],
        [1, 11, 0, 0, 2],
    ]


@given(st.lists(st.integers(1, 150)), st.integers(1, 70))
def test_every_token_is_placed_exactly_once(lengths, min_gap):
    placements = Packer(capacity=64, least_gap=min_gap).place(lengths)
    sequence_lengths = sum_contiguous_spans(placements[:, [0, 1, 4]])
    assert sum_contiguous_spans(placements[:, [2, 3, 4]]) == dict(enumerate(lengths))
    assert max(sequence_lengths.values(), default=0) <= 64
    assert min_gap > 1 or len(sequence_lengths) == -(-sum(lengths) // 64)


def test_costs_are_more_balanced_than_first_fit():
    lengths = (
        np.clip(np.random.default_rng(0).lognormal(5.5, 1, 3000), 1, 2000)
        .astype(int)
        .tolist()
    )
    packer, first_fit = Packer(), []
    for length in sorted(lengths, reverse=True):
        if (
            sequence := next(
                (seq for seq in first_fit if sum(seq) + length <= 4096), None
            )
        ) is None:
            first_fit.append(sequence := [])
        sequence.append(length)
    placements = packer.place(lengths)
    costs = np.bincount(placements[:, 0], packer.cost(placements[:, 4]))
    assert costs.std() < 0.8 * np.std(
        [packer.cost(np.array(seq)).sum() for seq in first_fit[:-1]]
    )
    assert len(placements) < 1.05 * len(lengths)


def test_rejects_invalid_capacity():
    with pytest.raises(ValueError):
        Packer(capacity=0)


def test_handles_edge_case_rows(odd_documents):
    options = {"packer": Packer(capacity=100), "group_bytes": 40_000}
    chunks = pack_documents(odd_documents, **options).collect()
    expected = plain.token_ids(jobs.WORD_TOKENIZER, samples.EDGE_CASE_ROWS, [2])
    assert Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in chunks
        for position, token in enumerate(plain.from_bytes(row.ids), row.start)
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in expected
        for position, token in enumerate(ids)
    )
    assert (
        max(
            sum_contiguous_spans(
                (row.sequence_id, row.offset, row.length) for row in chunks
            ).values()
        )
        == 100
    )
    assert pack_documents(odd_documents.repartition(5), **options).collect() == chunks
    assert Counter(
        pack_documents(odd_documents, most_tasks=2, **options).collect()
    ) == Counter(chunks)


def test_packs_duplicate_rows_exceeding_one_batch(spark):
    chunks = pack_documents(
        samples.create_documents_df(spark, [(1, samples.prose(1, 50))] * 500),
        group_bytes=20_000,
    ).collect()
    sequence_lengths = sum_contiguous_spans(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert sum(sequence_lengths.values()) == 500 * chunks[0].doc_tokens


def test_heavily_duplicated_row_is_distributed_across_groups(spark):
    rows = [(1, samples.prose(1, 10))] * 4000 + [
        (i, samples.prose(i, 10)) for i in range(2, 1000)
    ]
    chunks = (
        pack_documents(
            samples.create_documents_df(spark, rows, partitions=40), group_bytes=50_000
        )
        .where("start = 0")
        .collect()
    )
    assert len(chunks) == len(rows)
    assert (
        max(Counter(row.sequence_id >> 32 for row in chunks).values()) < len(rows) / 4
    )


def test_handles_empty_input(no_documents):
    assert assemble_sequences(pack_documents(no_documents), pad_id=0).collect() == []


@pytest.mark.parametrize(("texts", "padding"), [(["a b", "c"], 11), (["a b", ""], 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, texts, padding):
    rows = list(enumerate(texts))
    chunks_df = pack_documents(
        samples.create_documents_df(spark, rows), packer=Packer(capacity=16)
    )
    (sequence,) = assemble_sequences(chunks_df, pad_id=300, capacity=16).collect()
    encoded_docs = [ids for _, ids in plain.token_ids(jobs.WORD_TOKENIZER, rows, [2])]
    assert (sequence.doc_ids, sequence.lengths) == (
        [0, 1],
        [len(ids) for ids in encoded_docs],
    )
    assert plain.from_bytes(sequence.ids) == (
        *itertools.chain(*encoded_docs),
        *[300] * padding,
    )


def test_job_packs_all_tokens_with_high_utilization(spark, corpus):
    tokens_by_doc = dict(
        plain.token_ids(
            jobs.WORD_TOKENIZER,
            samples.read_table_rows(corpus, "documents", "doc_id", "text"),
            [2],
        )
    )
    chunks = jobs.pack_documents(spark, corpus).collect()
    for row in chunks:
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            plain.to_bytes(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length]
            )
        )
    doc_lengths = sum_contiguous_spans(
        (row.doc_id, row.start, row.length) for row in chunks
    )
    sequence_lengths = sum_contiguous_spans(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
