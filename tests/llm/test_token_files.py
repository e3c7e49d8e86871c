import itertools
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.token_files import read_blocks, read_token_files, write_token_files


def write(documents_df, folder, tokenizer_name=jobs.WORD_TOKENIZER, end_id=1):
    write_token_files(
        documents_df,
        str(folder),
        jobs.tokenizer_path(tokenizer_name),
        end_id,
        run_bytes=50_000,
    )
    return read_token_files(documents_df.sparkSession, str(folder))


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.WORD_TOKENIZER, 1), (jobs.BYTE_TOKENIZER, 70_000)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    odd_documents, tmp_path, name, end_id
):
    stored_rows = sorted(
        write(odd_documents, tmp_path / "with space", name, end_id).collect(),
        key=lambda row: row.start,
    )
    expected = plain.token_ids(name, samples.EDGE_CASE_ROWS, [end_id])
    assert Counter(
        (row.doc_id, plain.from_bytes(row.ids)) for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_shards_store_frequency_ranks_readable_without_spark(spark, tmp_path):
    rows = [(i, samples.prose(i, 300)) for i in range(200)]
    write(samples.create_documents_df(spark, rows), tmp_path)
    ids = [
        token
        for _, doc_tokens in plain.token_ids(jobs.WORD_TOKENIZER, rows, [1])
        for token in doc_tokens
    ]
    tokens_by_frequency = sorted(
        Counter(ids).items(), key=lambda item: (-item[1], item[0])
    )
    shards, ranks = sorted((tmp_path / "shards").iterdir()), []
    for shard in shards:
        with shard.open("rb") as shard_file:
            ranks += [rank for block in read_blocks(shard_file) for rank in block.ranks]
    assert len(shards) > 1
    assert [tokens_by_frequency[rank][0] for rank in ranks] == ids
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * len(ids)


def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    rows = [(500, samples.prose(1, 10))] * 4000 + [
        (i, samples.prose(i, 10)) for i in range(1000)
    ]
    stored_rows = (
        write(samples.create_documents_df(spark, rows, partitions=40), tmp_path)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in stored_rows] == sorted(doc_id for doc_id, _ in rows)
    assert (
        max(
            row.n_documents
            for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
        )
        < len(rows) / 4
    )


def test_handles_empty_input(no_documents, tmp_path):
    assert write(no_documents, tmp_path).collect() == []


def test_rejects_existing_incomplete_and_corrupt_output(spark, tmp_path):
    documents_df = samples.create_documents_df(spark, [(1, samples.prose(1, 100))])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    stored_df = write(documents_df, tmp_path)
    with pytest.raises(FileExistsError):
        write(documents_df, tmp_path)

    (shard,) = (tmp_path / "shards").iterdir()
    (tmp_path / "shards" / "left-by-a-lost-task.tok").write_bytes(shard.read_bytes())
    assert stored_df.count() == 1
    shard.write_bytes(shard.read_bytes()[:-9] + b"made up!!")
    with pytest.raises(PythonException, match="damaged"):
        stored_df.collect()


def test_store_token_ids_job(spark, corpus):
    rows = sorted(samples.read_table_rows(corpus, "documents", "doc_id", "text"))
    expected, offset = [], 0
    for doc_id, ids in plain.token_ids(jobs.WORD_TOKENIZER, rows, [1]):
        expected.append((doc_id, offset, len(ids), zlib.crc32(plain.to_bytes(ids))))
        offset += len(ids)
    assert sorted(jobs.store_token_ids(spark, corpus).collect()) == expected
