import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starloom.llm import queries
from starloom.llm.bit_slices import find_pairs_within_radius
from starloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    brute_force_connected_components,
    create_df,
    in_order,
    collect_sorted_rows,
    get_sample_data_dir,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(seed, count):
    """Generate clustered fingerprints by repeatedly flipping up to six bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


def brute_force_hamming_pairs(fingerprints, radius):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ÉTÉ\x0bTwo",
        "a\u00a0b\x1cc d e",
        "a b c a b c a",
        generate_text(1, 33_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 300)
    stops = np.repeat([1, 64, 130, 300], [1, 63, 66, 170])
    batches = find_pairs_within_radius(np.array(fingerprints, np.uint64), stops, radius)
    actual_pairs = [pair for batch in batches for pair in zip(*batch)]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in brute_force_hamming_pairs(fingerprints, radius)
        if j < stops[i]
    ]


@pytest.mark.parametrize("bucket_rows", [4096, 24])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_rows):
    fingerprints = list(set(generate_clustered_fingerprints(5, 400)))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(spark, "fingerprint BIGINT", zip(signed_fingerprints))
    expected_edges = [
        (signed_fingerprints[i], signed_fingerprints[j])
        for i, j in brute_force_hamming_pairs(fingerprints, 3)
    ]
    assert brute_force_connected_components(
        collect_sorted_rows(link_similar_fingerprints(fingerprints_df, 3, bucket_rows))
    ) == brute_force_connected_components(expected_edges)


def test_assigns_groups_to_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    singleton_rows = [
        (doc_id, doc_id, True) for doc_id in (4, 5, 6, 7, 8, 8, 8, None, -(2**63))
    ]
    blank_rows = [(1, 1, True), (2, 1, False), (3, 1, False), (None, 1, False)]
    actual = collect_sorted_rows(groups_df.select("doc_id", "component_id", "leads"))
    assert actual == in_order(singleton_rows + blank_rows)


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 3000)
    rows = [(n, f"{text} {n}") for n in range(10, 40)] + [(None, text.upper())]
    rows += [
        (5, "twice over"),
        (5, "twice over"),
        (5, "one id, another text"),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == in_order(
        [rows[0], *rows[-3:]]
    )
    assert_only_replaced(deduplicated_df)


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_report_matches_brute_force_on_sample_data(spark):
    documents = read_sample_rows("documents")
    doc_ids = [row["doc_id"] for row in documents]
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    component_by_id = brute_force_connected_components(
        (doc_ids[i], doc_ids[j]) for i, j in brute_force_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{value:016x}", component_by_id.get(doc_id, doc_id))
        for doc_id, value in zip(doc_ids, fingerprints)
    ]
    assert collect_sorted_rows(
        queries.simhash_groups(spark, get_sample_data_dir("sf0.01"))
    ) == sorted(expected)
