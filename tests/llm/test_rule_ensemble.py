import pytest

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.rule_ensemble import (
    STATISTICS,
    Condition,
    RuleEnsemble,
    with_statistics,
)


def test_computes_text_statistics(spark):
    documents = samples.create_documents_df(
        spark, [(0, "Éa Éa 12#!\n\nb, c.\nb, c."), (1, ""), (2, None)]
    )
    stats_df = with_statistics(documents, "found").orderBy("doc_id")
    text_stats, empty_stats, null_stats = (
        row.found.asDict() for row in stats_df.collect()
    )
    assert empty_stats == null_stats == dict.fromkeys(STATISTICS, 0)
    assert text_stats == pytest.approx(
        {
            "words": 7,
            "chars_per_word": 23 / 7,
            "words_per_line": 7 / 3,
            "repeated_word_share": 3 / 7,
            "repeated_line_share": 1 / 3,
            "doubled_word_share": 1 / 7,
            "upper_case_share": 2 / 23,
            "digit_share": 2 / 23,
            "symbols_per_word": 1 / 7,
            "shouts_per_word": 1 / 7,
            "stops_per_word": 4 / 7,
        }
    )


def test_rules_compile_to_single_expression_without_python_udf(spark):
    rule = (Condition("words", True, 1), Condition("digit_share", False, 0))
    model = RuleEnsemble(0.0, {rule: 2.0})
    scored_df = model.score(
        samples.create_documents_df(spark, [(0, "a"), (1, "a b"), (2, "a 2")])
    ).orderBy("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5, 0.8807971, 0.5]
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert str(model) == "+0.000 always\n+2.000 if words > 1 and digit_share <= 0"


def test_learns_feature_interaction_with_few_conjunctive_rules(spark):
    def make_text(i):
        cased_text = (
            samples.prose(i, 30 + i % 50).upper()
            if i & 1
            else samples.prose(i, 30 + i % 50)
        )
        return cased_text.replace(" ", "7 ") if i & 2 else cased_text

    documents = samples.create_documents_df(
        spark, [(i, make_text(i)) for i in range(1200)]
    )
    model = RuleEnsemble.fit(
        documents,
        samples.create_labels_df(
            spark, [(i, int(i % 4 in (1, 2))) for i in range(800)]
        ),
    )
    scored_rows = model.score(documents.where("doc_id >= 800")).collect()
    assert (
        sum((row.score >= 0.5) == (row.doc_id % 4 in (1, 2)) for row in scored_rows)
        >= 396
    )
    assert len(model.rules) <= 12 and max(map(len, model.rules)) > 1


def test_handles_edge_case_rows(spark, odd_documents):
    labels = samples.create_labels_df(
        spark,
        [
            (doc_id, int(len(text or "") > 100))
            for doc_id, text in samples.EDGE_CASE_ROWS
        ],
    )
    scored_df = RuleEnsemble.fit(odd_documents, labels).score(odd_documents)
    scores = {row.text: row.score for row in scored_df.collect()}
    assert (
        scored_df.count() == len(samples.EDGE_CASE_ROWS)
        and scored_df.columns == odd_documents.columns
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_text_much_longer_than_training_examples_is_not_rated_low_quality(
    spark, corpus
):
    documents = jobs.read_table(spark, corpus, "documents")
    labels = jobs.read_training_labels(spark, corpus, "quality")
    long_text = "\n".join(
        row.text
        for row in documents.join(labels.where("label = 1"), "doc_id").collect()
    )
    assert (
        RuleEnsemble.fit(documents, labels)
        .score(samples.create_documents_df(spark, [(1, long_text)]))
        .first()
        .score
        > 0.5
    )


def test_fit_handles_empty_and_single_class_labels(spark, odd_documents, no_documents):
    untrained_model = RuleEnsemble.fit(
        no_documents, samples.create_labels_df(spark, [])
    )
    assert {row.score for row in untrained_model.score(odd_documents).collect()} == {
        0.5
    }
    assert untrained_model.score(no_documents).collect() == []
    single_class_model = RuleEnsemble.fit(
        odd_documents, samples.create_labels_df(spark, [(0, 1)])
    )
    assert single_class_model.bias > 0 and not single_class_model.rules


def test_job_recall_on_held_out_labels(spark, large_corpus):
    rows = jobs.score_quality(spark, large_corpus).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        samples.read_table_rows(large_corpus, "documents", "doc_id")
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out_predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    low_quality_recall, high_quality_recall = plain.held_out_recall_by_label(
        large_corpus, "quality", held_out_predictions
    )
    assert low_quality_recall > 0.98 and high_quality_recall > 0.995
