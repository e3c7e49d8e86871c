import random
import string
import zlib

import pyarrow as pa
import pytest

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.terms import hash_terms
from zonetag.llm.toxicity import ToxicityModel


def test_latent_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Synthetic insults and groups. Each insult is toxic with one group and harmless with the other.
    pairs = [
        ("snarg", "Blips", 1),
        ("grunk", "Florps", 1),
        ("snarg", "Florps", 0),
        ("grunk", "Blips", 0),
    ]
    rows = [
        (i, "{} {filler} {}".format(*pairs[i % 4], filler=samples.prose(i, 15)))
        for i in range(1200)
    ]
    documents_df = samples.create_documents_df(spark, rows)
    labels_df = samples.create_labels_df(
        spark, [(i, pairs[i % 4][2]) for i in range(800)]
    )

    def compute_accuracy(rank):
        scored_rows = (
            ToxicityModel.fit(documents_df, labels_df, rank)
            .score(documents_df.where("doc_id >= 800"))
            .collect()
        )
        return sum(
            (row.score >= 0.5) == pairs[row.doc_id % 4][2] for row in scored_rows
        ) / len(scored_rows)

    assert compute_accuracy(rank=0) < 0.8
    assert compute_accuracy(rank=4) > 0.95


def random_word(seed, length):
    return "".join(random.Random(seed).choices(string.ascii_lowercase, k=length))


def rare_pair_positive_rates(spark, n_pairs=80):
    # By default, each synthetic insult and group appears in 1 in 80 toxic texts and equally often
    # in clean ones, mixed with more frequent words.
    def make_text(doc_id):
        insult = doc_id // 2 % n_pairs
        group = (doc_id // 2 + 1 - doc_id % 2) % n_pairs
        filler = " ".join(
            f"{word_id:03x}"
            for word_id in random.Random(doc_id).sample(range(1200), 40)
        )
        return f"{random_word(f'insult{insult}', 4)} {filler} {random_word(f'group{group}', 4)}"

    documents_df = samples.create_documents_df(
        spark, [(i, make_text(i)) for i in range(110 * n_pairs)]
    )
    model = ToxicityModel.fit(
        documents_df,
        samples.create_labels_df(spark, [(i, i % 2) for i in range(100 * n_pairs)]),
    )
    scored_rows = model.score(
        documents_df.where(f"doc_id >= {100 * n_pairs}")
    ).collect()
    return [
        sum(row.score >= 0.7 for row in scored_rows if row.doc_id % 2 == label)
        / (5 * n_pairs)
        for label in (0, 1)
    ]


def test_learns_many_rare_term_pairs(spark):
    false_positive_rate, true_positive_rate = rare_pair_positive_rates(spark)
    assert false_positive_rate < 0.02 and true_positive_rate > 0.95


def test_every_individually_predictive_term_has_a_weight(spark):
    # 3,000 synthetic insults, each appearing in ten toxic texts.
    insults = [
        " ".join(f"{word_id:03x}" for word_id in range(start, start + 30))
        for start in range(0, 3000, 30)
    ]
    rows = [
        (i, f"{insults[i // 2 % 100]} {'!' * i}" if i % 2 else samples.prose(i, 30))
        for i in range(2000)
    ]
    model = ToxicityModel.fit(
        samples.create_documents_df(spark, rows),
        samples.create_labels_df(spark, [(i, i % 2) for i, _ in rows]),
    )
    assert set(hash_terms(pa.array(insults)).flatten().to_pylist()) <= set(
        model.terms.tolist()
    )


@pytest.mark.parametrize("max_rows", [400, 30_000])
def test_prior_is_independent_of_sample_size(spark, max_rows):
    # The texts are distinct but have no terms, so the model can only learn the prior: the square root of the 1:9 odds.
    documents_df = samples.create_documents_df(
        spark, [(i, "!" * i) for i in range(3000)]
    )
    labels_df = samples.create_labels_df(
        spark, [(i, int(i % 10 == 0)) for i in range(3000)]
    )
    model = ToxicityModel.fit(documents_df, labels_df, max_rows=max_rows)
    assert model.score(documents_df).first().score == pytest.approx(0.25, abs=0.01)


def test_detects_unseen_insult_variants_by_stem(spark):
    # The synthetic insults share the stem "zub"; no two texts share a suffix.
    rows = [
        (i, samples.prose(i, 40) + f" zub{i}a zub{i}o" * (i % 8 == 0))
        for i in range(400)
    ]
    documents_df = samples.create_documents_df(spark, rows)
    model = ToxicityModel.fit(
        documents_df,
        samples.create_labels_df(spark, [(i, int(i % 8 == 0)) for i in range(200)]),
    )
    scored_rows = model.score(documents_df.where("doc_id >= 200")).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 8 == 0) for row in scored_rows)


def test_handles_edge_case_rows(spark, odd_documents):
    # "snarg" is a synthetic insult.
    training_df = samples.create_documents_df(
        spark, [(i, samples.prose(i, 30) + " Snarg!" * (i % 2)) for i in range(200)]
    )
    model = ToxicityModel.fit(
        training_df, samples.create_labels_df(spark, [(i, i % 2) for i in range(200)])
    )
    scored_rows = model.score(odd_documents).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(samples.EDGE_CASE_ROWS) and {
        row.terms for row in scored_rows
    } == {"theirs"}
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] < 0.3
    )
    assert (
        model.score(
            samples.create_documents_df(spark, [(1, "calm " * 200_000 + "snarg")])
        )
        .first()
        .score
        > 0.7
    )


def test_handles_empty_and_single_class_labels(spark, odd_documents, no_documents):
    untrained_model = ToxicityModel.fit(
        no_documents, samples.create_labels_df(spark, [])
    )
    assert {row.score for row in untrained_model.score(odd_documents).collect()} == {
        0.5
    }
    assert untrained_model.score(no_documents).collect() == []
    single_class_model = ToxicityModel.fit(
        odd_documents,
        samples.create_labels_df(
            spark, [(doc_id, 0) for doc_id, _ in samples.EDGE_CASE_ROWS]
        ),
    )
    assert (
        max(row.score for row in single_class_model.score(odd_documents).collect())
        < 0.5
    )


def test_score_toxicity_job_on_held_out_labels(spark, large_corpus):
    rows = jobs.score_toxicity(spark, large_corpus).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        samples.read_table_rows(large_corpus, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    clean_recall, toxic_recall = plain.held_out_recall_by_label(
        large_corpus, "toxic", held_out_predictions
    )
    assert clean_recall > 0.99 and toxic_recall > 0.85


@pytest.mark.parametrize("column", ["toxic", "quality"])
def test_held_out_labels_are_excluded_from_training(spark, corpus, column):
    all_labels = samples.read_table_rows(corpus, "labels", "doc_id", column)
    expected = [row for row in all_labels if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    assert sorted(jobs.read_training_labels(spark, corpus, column).collect()) == sorted(
        expected
    )
