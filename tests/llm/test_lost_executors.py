"""Check that operators that shuffle return the same rows when some of their tasks are recomputed."""

import pytest

from tests.losses import assert_recovers_from_shuffle_loss
from zonetag.llm import jobs, packing, sentence_pieces, simhash, templates
from zonetag.llm.multi_index import MultiIndex


def pack(documents):
    return packing.pack(
        documents,
        jobs.tokenizer_path(jobs.WORD_TOKENIZER),
        end_id=2,
        group_bytes=400_000,
    )


def encode(documents):
    return sentence_pieces.encode(
        documents, jobs.tokenizer_path(jobs.PIECE_TOKENIZER), block_bytes=100_000
    )


def search(embeddings):
    return MultiIndex.build(embeddings).search(embeddings, k=3, probes=10)


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (pack, "documents"),
        (encode, "documents"),
        (simhash.drop_near_duplicates, "documents"),
        (search, "embeddings"),
        (templates.extract_articles, "pages"),
    ],
)
def test_recovers_from_lost_shuffle_files(spark, corpus, no_broadcast, operator, table):
    df = jobs.read_table(spark, corpus, table)
    assert_recovers_from_shuffle_loss(
        spark, lambda: operator(df.repartition(6, df.columns[0]))
    )
