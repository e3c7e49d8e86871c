from collections import Counter

import corpus_pipeline
from tests.llm import plain, samples
from zonetag.llm import jobs


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, corpus):
    texts = dict(samples.read_table_rows(corpus, "documents", "doc_id", "text"))
    high_quality_texts = [
        texts[doc_id]
        for doc_id, label in samples.read_table_rows(
            corpus, "labels", "doc_id", "quality"
        )
        if label
    ]
    first, second = [
        text
        for text in high_quality_texts
        if len(text) > 3000 and not plain.base_counts(text)[-1]
    ][:2]
    # The last two rows are deliberately corrupted.
    rows = [
        (1, first),
        (2, first),
        (3, second),
        (4, second.replace(" ", "### ")),
        (5, first.replace(" ", " | ")),
    ]
    documents = samples.with_conflicting_columns(
        samples.create_documents_df(spark, rows)
    )
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[1, 2, 3], [1, 2, 3], [1, 3, 4, 5]]
    ):
        filtered_df = stage(spark, documents, corpus)
        assert sorted(filtered_df.collect()) == sorted(
            documents.where(documents.doc_id.isin(expected_ids)).collect()
        )


def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, odd_documents, no_documents
):
    for _, stage in corpus_pipeline.STAGES:
        assert {
            row.doc_id for row in stage(spark, odd_documents, corpus).collect()
        } <= set(dict(samples.EDGE_CASE_ROWS))
        assert stage(spark, no_documents, corpus).collect() == []


def test_pipeline_end_to_end(spark, corpus):
    texts = dict(samples.read_table_rows(corpus, "documents", "doc_id", "text"))
    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, corpus).collect():
        token_counts[chunk.doc_id] += chunk.length
    encoded = plain.token_ids(
        jobs.WORD_TOKENIZER, [(doc_id, texts[doc_id]) for doc_id in token_counts], [2]
    )
    assert token_counts == {doc_id: len(ids) for doc_id, ids in encoded}

    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    components = plain.hamming_components(fingerprints.values(), 3)
    docs_per_component = Counter(
        components[fingerprints[doc_id]] for doc_id in token_counts
    )
    assert set(docs_per_component.values()) == {1}
    for doc_id, is_high_quality in samples.read_table_rows(
        corpus, "labels", "doc_id", "quality"
    ):
        num_words, *_, num_repeated = plain.base_counts(texts[doc_id])
        assert (components[fingerprints[doc_id]] in docs_per_component) == (
            is_high_quality and num_words >= 10 and 5 * num_repeated <= num_words
        )
