import pyarrow as pa
from pyspark.sql.functions import length

from zonetag.llm.batches import rebatch_by_bytes
from zonetag.llm.frames import filter_documents, streaming_cogroup, texts_by_id


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (i * 37 % 200) or None for i in range(300)]})
    output_sizes = [
        [len(batch) for batch in rebatch_by_bytes(table.to_batches(size), "text", 1000)]
        for size in (1, 7, 300)
    ]
    assert output_sizes[0] == output_sizes[1] == output_sizes[2]
    assert sum(output_sizes[0]) == 300 and 25 < len(output_sizes[0]) < 40


def test_cogroup_matches_every_streamed_row_with_buffered_rows_by_key(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_buffered_rows(buffered_rows, batches):
        for batch in batches:
            yield pa.record_batch(
                {"id": batch["id"], "held": [len(buffered_rows)] * len(batch)}
            )

    buffered_df = spark.range(100).selectExpr("id % 4 AS key", "id AS value")
    streamed_df = spark.range(60).selectExpr("id % 5 + 1 AS key", "id")
    result_df = streaming_cogroup(
        buffered_df, streamed_df, "key", count_buffered_rows, "id bigint, held bigint"
    )
    assert sorted(result_df.collect()) == [
        (i, 25 if i % 5 < 3 else 0) for i in range(60)
    ]


def test_filter_preserves_conflicting_columns(odd_documents):
    filtered_df = filter_documents(
        odd_documents, lambda df: df.withColumn("score", length("text")), "score = 3"
    )
    assert filtered_df.dtypes == odd_documents.dtypes
    assert filtered_df.collect() == odd_documents.where("text = 'one'").collect()


def test_invalid_utf8_bytes_are_replaced(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert texts_by_id(malformed_df).toArrow()["text"].to_pylist() == ["a\ufffdb"]
