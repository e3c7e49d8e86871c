import functools
import itertools
import operator
import random
from collections import Counter

import pytest

from tests.llm import plain, samples
from zonetag.llm import jobs
from zonetag.llm.simhash import (
    find_anchors_within,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )


def brute_force_near_duplicates(rows):
    fingerprints = [plain.fingerprint(text) for _, text in rows]
    components = plain.hamming_components(fingerprints, 3)
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[components[value]] = min(
                doc_id, min_doc_ids.get(components[value], doc_id)
            )
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_fingerprint_half_has_one_index_anchor_and_probes_all_codewords_within_radius(
    spark,
):
    def is_codeword(word):
        return (
            functools.reduce(
                operator.xor, (bit for bit in range(32) if word >> bit & 1), 0
            )
            == 0
        )

    fingerprints = [
        0,
        1,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(100)),
    ]
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in itertools.combinations(range(32), count)
    ]
    halves = [
        (value, side, value >> 32 * side & 2**32 - 1)
        for value in fingerprints
        for side in (0, 1)
    ]
    expected = {
        (value, 2 * (half ^ mask) + side): mask.bit_count()
        for value, side, half in halves
        for mask in flip_masks
        if is_codeword(half ^ mask)
    }
    index_anchors, probe_anchors = (
        [
            (row.fingerprint % 2**64, row.anchor)
            for row in find_anchors_within(
                create_fingerprints_df(spark, fingerprints), radius
            ).collect()
        ]
        for radius in (1, 2)
    )
    assert sorted(probe_anchors) == sorted(expected)
    assert len(index_anchors) == len(halves) and all(
        expected[entry] <= 1 for entry in index_anchors
    )


@pytest.mark.parametrize(
    ("distance", "cell_homes"), [(1, 1024), (3, 1024), (3, 10), (5, 50)]
)
def test_spanning_edges_preserve_components_for_chains_and_skewed_buckets(
    spark, distance, cell_homes
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        # About a third of the chains start with the same lower 32 bits.
        value = rng.getrandbits(64) | (2**32 - 1) * (rng.random() < 1 / 3)
        for _ in range(8):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([distance] * 3 + [distance + 1])
                )
            )
            fingerprints.add(value)
    edges = find_spanning_edges(
        create_fingerprints_df(spark, fingerprints),
        len(fingerprints),
        distance,
        cell_homes,
    ).collect()
    actual = plain.connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == plain.hamming_components(fingerprints, distance)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(32, 64), 2)
    ]
    num_pairs = sum(
        (a ^ b).bit_count() <= 3 for a, b in itertools.combinations(fingerprints, 2)
    )
    assert (
        find_spanning_edges(
            create_fingerprints_df(spark, fingerprints), len(fingerprints), 3
        ).count()
        < num_pairs / 3
    )


def test_handles_edge_case_rows(odd_documents, no_broadcast):
    rows = find_near_duplicates(odd_documents).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(
        brute_force_near_duplicates(samples.EDGE_CASE_ROWS)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long_text = samples.prose(0, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " tail"),
        (9, long_text.upper().replace("É", "é")),
        (None, long_text),
        (4, "twice over"),
        (4, "twice over"),
        (4, "another text"),
        (7, None),
        (6, " "),
        (None, "without an id"),
        (None, "without an id"),
        (None, "nor has this one"),
    ]
    documents = samples.with_conflicting_columns(
        samples.create_documents_df(spark, rows)
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        rows[i] for i in (1, 4, 6, 8, 9, 11)
    )


def test_deduplication_shuffles_text_column_once(spark, corpus, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = (
        drop_near_duplicates(jobs.read_table(spark, corpus, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    nodes = [plan]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert (
        sum(
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
            for node in nodes
        )
        == 1
    )


def test_handles_empty_input(no_documents):
    assert find_near_duplicates(no_documents).collect() == []


def test_rejects_invalid_options(no_documents):
    for options in ({"shingle_words": 0}, {"max_distance": 20}):
        with pytest.raises(ValueError):
            find_near_duplicates(no_documents, **options)


def test_job_matches_brute_force_reference(spark, large_corpus):
    expected = brute_force_near_duplicates(
        samples.read_table_rows(large_corpus, "documents", "doc_id", "text")
    )
    assert len({component for *_, component in expected}) < len(
        {value for _, value, _ in expected}
    )
    actual = jobs.group_near_duplicates(spark, large_corpus).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )
