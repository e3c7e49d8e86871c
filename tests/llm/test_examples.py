import pytest

from tests.llm import samples
from zonetag.llm.examples import sample_examples


@pytest.fixture(scope="module")
def labelled(spark):
    documents = samples.create_documents_df(
        spark, [(i, f"{i:050}") for i in range(3000)]
    )
    return documents, samples.create_labels_df(
        spark, [(i, int(i % 10 == 0)) for i in range(6000)]
    )


@pytest.mark.parametrize(
    "bounds",
    [{"max_rows": 200, "max_bytes": 10**9}, {"max_rows": 10**6, "max_bytes": 10_000}],
)
def test_sample_is_bounded_balanced_weighted_and_deterministic(labelled, bounds):
    documents, labels = labelled
    sample = sorted(sample_examples(documents, labels, **bounds).collect())
    minority_weights = [row.weight for row in sample if row.label == 1]
    assert 160 < len(sample) <= 200 and len(minority_weights) > 70
    assert sum(minority_weights) / sum(row.weight for row in sample) == pytest.approx(
        0.1
    )
    assert (
        sorted(sample_examples(documents.repartition(7), labels, **bounds).collect())
        == sample
    )


def test_long_texts_are_sampled_within_byte_budget(spark):
    label_sizes = [(0, 10)] * 50 + [(0, 2000)] * 3 + [(0, 4800), (1, 5000), (1, 5001)]
    documents = samples.create_documents_df(
        spark, [(i, f"{i:0{size}}") for i, (_, size) in enumerate(label_sizes)]
    )
    labels = samples.create_labels_df(
        spark, [(i, label) for i, (label, _) in enumerate(label_sizes)]
    )
    sample = sample_examples(documents, labels, 1000, 10_000).collect()
    assert sorted((row.label, len(row.text)) for row in sample) == [(0, 10)] * 50 + [
        (0, 2000)
    ] * 2 + [(1, 5000)]
    assert sum(row.weight * row.label for row in sample) / len(sample) == pytest.approx(
        2 / len(label_sizes)
    )


def test_deduplicates_examples_and_ignores_invalid_labels(spark):
    documents = samples.create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels = samples.create_labels_df(
        spark, [(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (4, 7), (None, 1), (99, 0)]
    )
    examples = sample_examples(documents, labels, 100, 10_000)
    assert sorted(examples.select("text", "label").collect()) == [("", 0), ("a", 1)]


def test_skewed_doc_id_does_not_dominate_sample(spark):
    documents = samples.create_documents_df(
        spark, [(i if i < 50 else 0, f"text {i}") for i in range(5000)]
    )
    examples = sample_examples(
        documents,
        samples.create_labels_df(spark, [(i, i % 2) for i in range(50)]),
        200,
        1 << 20,
    )
    texts = {row.text for row in examples.collect()}
    assert {f"text {i}" for i in range(1, 50)} < texts and len(texts) < 90
