"""Synthetic texts for the tests, some of them deliberately malformed."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zé"]
CONFLICTING_COLUMNS = (
    "ids start length offset score n_tokens n_words kept label weight draw fingerprint component_id cell"
    " group run block terms vector host slots passes _salt _work_0 dotted.name"
).split()


def prose(seed, num_words):
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "  leading,   inner  and trailing   ",
    "it's they'll   we're\n\n\n  12345 3.14 x=y;\r\nend\n",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301mark ﬁ no\u00a0break\u2003em\u3000wide\x85next\x1cfile\u180e end",
    "日本語の文章。中文，没有空格、👩‍👩‍👧 🙂",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> ▁marked ▁▁ twice▁",
    "nul\x00byte \x01 start\x01 \x01\x01 \ufffd",
    "same line\nsame line\n \n \nother # * $ % & | < >\nsame line",
    "a b c d e a b c d e f g h a b c d e",
    "x" * 30_000,
    prose(1, 40_000),
]
EDGE_CASE_ROWS = [
    *((2**40 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-5, prose(2, 60)),
    (-5, prose(2, 60)),
    (0, prose(3, 60)),
    (0, prose(4, 60)),
    (None, prose(5, 60)),
    (None, None),
]


def create_documents_df(spark, rows, partitions=3):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def with_conflicting_columns(df):
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
