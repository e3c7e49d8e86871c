"""Turn raw documents into packed training sequences: two quality filters, near-deduplication, packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Both
filters train on the labelled rows of the full corpus in that directory, so the second filter also
sees examples of the documents that the first one removed.

Every stage accepts arbitrary rows, and empty input produces empty output. The first three stages return
the retained rows unchanged, including any extra columns. Null text is treated as an empty string: it
fails the quality rules, is scored normally by the classifier, is a duplicate of every other text with
no words, and is packed as a single EOS token. Long texts are evaluated without truncation. Duplicate
rows get the same result from the filters, and the third stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetag.llm import jobs, simhash
from zonetag.llm.frames import filter_documents
from zonetag.llm.quality_rules import NgramQuality
from zonetag.llm.rule_ensemble import RuleEnsemble
from zonetag.session import new_work_path

MIN_QUALITY_SCORE = 0.5


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or rated low quality by the n-gram model."""
    model = NgramQuality.fit(*_read_labelled_corpus(spark, sf_dir))
    return filter_documents(docs, model.judge, "kept")


def pass_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the rule ensemble scores below ``MIN_QUALITY_SCORE``."""
    model = RuleEnsemble.fit(*_read_labelled_corpus(spark, sf_dir))
    return filter_documents(docs, model.score, f"score >= {MIN_QUALITY_SCORE}")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared storage and reading it back."""
    work_dir = new_work_path(spark, "corpus-pipeline")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


def _read_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return jobs.read_table(spark, sf_dir, "documents"), jobs.read_training_labels(
        spark, sf_dir, "quality"
    )
