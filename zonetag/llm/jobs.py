"""Jobs that run each operator on a folder of Parquet tables with production settings.

Each job returns a compact report with one row per document, page, chunk or neighbour; token ids and
decoded texts are reported as digests. Tokenizer files are read from the ``tokenizers`` directory, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonetag.llm import packing, sentence_pieces, simhash, templates, token_files
from zonetag.llm.multi_index import MultiIndex
from zonetag.llm.quality_rules import COUNT_COLUMNS, NgramQuality
from zonetag.llm.rule_ensemble import RuleEnsemble
from zonetag.llm.token_counts import with_token_counts
from zonetag.llm.toxicity import ToxicityModel
from zonetag.session import new_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Holdout split: one third of the documents, whose labels are excluded from training.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``column`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .where(f"NOT {IS_HELD_OUT}")
        .selectExpr("doc_id", f"{column} AS label")
    )


def tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(
    spark: SparkSession,
    folder: str,
    query_every: int = 50,
    k: int = 5,
    recall: float = 0.98,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, folder, "embeddings")
    index = MultiIndex.build(embeddings)
    return index.search(
        embeddings.where(f"vec_id % {query_every} = 0"), k, index.probes_for(recall, k)
    )


def store_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset and checksum."""
    output = output or new_work_path(spark, "token-files")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(
        documents, output, tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=1
    )
    stored = token_files.read_token_files(spark, output)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def count_tokens(
    spark: SparkSession, folder: str, limit: int = 512, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than ``limit`` tokens."""
    counts = with_token_counts(
        read_table(spark, folder, "documents"),
        tokenizer_path(BYTE_TOKENIZER, tokenizers),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def score_toxicity(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Train a toxicity model on the labels and score every document."""
    documents = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(documents, read_training_labels(spark, folder, "toxic"))
    return _select_predictions(model.score(documents), threshold)


def pack_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens, and report each chunk's position and checksum."""
    return pack_with_checksums(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def round_trip_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and report digests of both results."""
    model_path = tokenizer_path(PIECE_TOKENIZER, tokenizers)
    encoded = sentence_pieces.encode(read_table(spark, folder, "documents"), model_path)
    return sentence_pieces.decode(encoded, model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def score_quality(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Train a rule ensemble on the quality labels and score every document."""
    documents = read_table(spark, folder, "documents")
    model = RuleEnsemble.fit(documents, read_training_labels(spark, folder, "quality"))
    return _select_predictions(model.score(documents), threshold)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and the n-gram model."""
    documents = read_table(spark, folder, "documents")
    model = NgramQuality.fit(documents, read_training_labels(spark, folder, "quality"))
    return model.judge(documents).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page, removing its host's template."""
    articles = templates.extract_articles(read_table(spark, folder, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def pack_with_checksums(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Run ``packing.pack`` with the production tokenizer and add a checksum of each chunk's token ids."""
    chunks = packing.pack(
        documents, tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=2
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )


JOBS = {
    job.__name__: job
    for job in (
        nearest_embeddings,
        store_token_ids,
        count_tokens,
        score_toxicity,
        pack_documents,
        group_near_duplicates,
        round_trip_pieces,
        score_quality,
        apply_quality_rules,
        extract_main_text,
    )
}
