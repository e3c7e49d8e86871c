import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.quality_rules import COUNT_COLUMNS, NgramQuality, base_counts


@pytest.fixture(scope="module")
def untaught(spark, no_documents):
    return NgramQuality.fit(no_documents, samples.create_labels_df(spark, []))


@given(
    st.lists(
        st.sampled_from([*"aé# \n\r\x0b\x1c\u00a0", "a a ", "a b c d e ", "x\n"])
    ).map("".join)
)
def test_base_counts_match_reference(text):
    assert base_counts(text, text.encode().split()) == plain.base_counts(text)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, untaught):
    scored_rows = (
        untaught.judge(odd_documents)
        .select("doc_id", *COUNT_COLUMNS, "probability", "label")
        .collect()
    )
    expected = [
        (doc_id, *plain.base_counts(text), 0.5, "theirs")
        for doc_id, text in samples.EDGE_CASE_ROWS
    ]
    assert Counter(scored_rows) == Counter(expected)
    assert untaught.judge(no_documents).collect() == []


def test_fit_handles_edge_case_rows(spark, odd_documents):
    labels = samples.create_labels_df(
        spark, [(doc_id, i % 2) for i, (doc_id, _) in enumerate(samples.EDGE_CASE_ROWS)]
    )
    scored_df = NgramQuality.fit(odd_documents, labels).judge(odd_documents)
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())


def test_base_rules_at_threshold_boundaries(spark, untaught):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"a b c d e {make_distinct_words(39)} a b c d e",
        f"a b c d e {make_distinct_words(40)} a b c d e",
    ]
    scored_df = untaught.judge(
        samples.create_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert (
        scored_df.select("base_failed", "kept").collect()
        == [(True, False), (False, True)] * 2
    )


def test_probabilities_are_calibrated_under_noisy_labels(spark):
    rng = random.Random(0)
    rows = [
        (i, samples.prose(i, 40).replace(" ", " | " if i % 2 else " "))
        for i in range(5000)
    ]
    labels = [(i, int(rng.random() < (0.3 if i % 2 else 0.9))) for i in range(4000)]
    documents = samples.create_documents_df(spark, rows)
    model = NgramQuality.fit(documents, samples.create_labels_df(spark, labels))
    scored_rows = model.judge(documents.where("doc_id >= 4000")).collect()
    for has_pipes, positive_rate in ((0, 0.9), (1, 0.3)):
        probabilities = [
            row.probability for row in scored_rows if row.doc_id % 2 == has_pipes
        ]
        assert np.mean(probabilities) == pytest.approx(positive_rate, abs=0.1)


def test_job_recall_on_held_out_labels(spark, large_corpus):
    texts = dict(samples.read_table_rows(large_corpus, "documents", "doc_id", "text"))
    rows = jobs.apply_quality_rules(spark, large_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain.base_counts(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    held_out_rows = [
        row
        for row in rows
        if zlib.crc32(str(row.doc_id).encode()) % 3 == 1 and not row.base_failed
    ]
    low_quality_recall, high_quality_recall = plain.held_out_recall_by_label(
        large_corpus, "quality", {row.doc_id: row.kept for row in held_out_rows}
    )
    assert low_quality_recall > 0.97 and high_quality_recall > 0.995
