"""Simple, unoptimized reference implementations used to verify the operators."""

import itertools
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from tests.llm import samples
from zonetag.llm.jobs import tokenizer_path

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def token_ids(tokenizer_name, rows, suffix_ids=()):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        (
            doc_id,
            (*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids),
        )
        for doc_id, text in rows
    ]


def to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def from_bytes(data):
    return struct.unpack(f"<{len(data) // 4}I", data)


def fingerprint(text, shingle_words=3):
    words = _WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    frozen = {
        id(component): frozenset(component) for component in component_by_node.values()
    }
    return {
        node: frozen[id(component)] for node, component in component_by_node.items()
    }


def hamming_components(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def base_counts(text):
    text = text or ""
    words = _WORD.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(_WORD.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def held_out_recall_by_label(folder, label_column, predictions):
    """Return the recall on held-out documents for labels 0 and 1."""
    correct_by_label = defaultdict(list)
    for doc_id, label in samples.read_table_rows(
        folder, "labels", "doc_id", label_column
    ):
        if doc_id in predictions:
            correct_by_label[label].append(predictions[doc_id] == label)
    assert min(len(correct_by_label[0]), len(correct_by_label[1])) > 50
    return [
        sum(correct_by_label[label]) / len(correct_by_label[label]) for label in (0, 1)
    ]
