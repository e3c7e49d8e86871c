import re
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import samples
from zonetag.llm.terms import MAX_TERM_FREQUENCY, STEM_LENGTHS, hash_terms


def plain_terms(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    term_counts = Counter(
        words
        + [
            word[:length] + "-"
            for word in words
            for length in STEM_LENGTHS
            if len(word) > length
        ]
    )
    return Counter(
        {term: min(count, MAX_TERM_FREQUENCY) for term, count in term_counts.items()}
    )


def term_frequency_vectors(counters):
    """Return the multiset of per-term frequency vectors (one count per text), ignoring term identity."""
    return Counter(
        tuple(counter[term] for counter in counters) for term in set().union(*counters)
    )


def assert_hashes_match_terms(texts):
    hashes_per_text = hash_terms(pa.array(texts, pa.string())).to_pylist()
    assert all(hashes == sorted(hashes) for hashes in hashes_per_text)
    assert term_frequency_vectors(
        list(map(Counter, hashes_per_text))
    ) == term_frequency_vectors(list(map(plain_terms, texts)))


@given(st.lists(st.none() | st.text("abÉé1_ .", max_size=40), max_size=6))
def test_hashes_short_texts(texts):
    assert_hashes_match_terms(texts)


def test_hashes_edge_case_texts_across_batches():
    assert_hashes_match_terms(
        [*samples.EDGE_CASE_TEXTS, samples.prose(2, 120_000), *samples.EDGE_CASE_TEXTS]
    )
