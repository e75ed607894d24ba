import random
from itertools import combinations

import numpy as np
import pytest

from skyhazard.llm import jobs, near_dedup, staging
from skyhazard.llm.minhash import MinHash
from skyhazard.llm.near_dedup import find_near_duplicates
from skyhazard.llm.star_components import connected_components
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    id_sort_key,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
)
from tests.support import recorded_shuffles, sample_dir

COLUMNS = "doc_id n_shingles component_id kept"


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_dedup(rows, shingle_size):
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in word_lists
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = find_connected_components(range(len(rows)), edges)
    return [
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    ]


def make_borderline_rows():
    """Build a near-duplicate chain, a cluster around the Jaccard threshold, and pairs at and just below it."""
    chain = [generate_text(1, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 8))
    cluster = [
        replace_random_words(generate_text(2, 200), 100 + seed, seed % 16)
        for seed in range(150)
    ]
    boundary_texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j k",
        "m n o p q r s t",
        "m n o p q r s t u v",
    ]
    texts = [*chain, *cluster, *boundary_texts, "one", "ONE", "é", "É"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, size):
    result_df = find_near_duplicates(
        documents(spark, make_borderline_rows()), MinHash(size)
    )
    assert_rows(
        result_df, COLUMNS, brute_force_near_dedup(make_borderline_rows(), size)
    )


def test_matches_brute_force_with_small_blocks_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIGNATURES", 5)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    assert_rows(
        find_near_duplicates(documents(spark, make_borderline_rows()), MinHash(2)),
        COLUMNS,
        brute_force_near_dedup(make_borderline_rows(), 2),
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    texts = [
        replace_random_words(generate_text(3, 200), seed, seed % 14)
        for seed in range(40)
    ]
    rows = [
        ([None, 7, seed][seed % 3], text)
        for seed, text in enumerate([*texts, None, "", " "])
    ] * 2
    assert_rows(
        find_near_duplicates(documents(spark, rows), MinHash(2)),
        COLUMNS,
        brute_force_near_dedup(rows, 2),
    )


def test_shingle_sets_are_shuffled_once_per_pass(spark):
    with recorded_shuffles(spark) as shuffles:
        find_near_duplicates(
            documents(
                spark,
                [
                    (seed, replace_random_words(generate_text(4, 100), seed, 1))
                    for seed in range(6)
                ],
            )
        )
    assert sum("shingles" in columns for columns in shuffles) == 2


def test_finds_duplicates_when_first_document_in_bucket_has_no_match(spark):
    class SingleBucketMinHash(MinHash):
        def sketch(self, text):
            return (*MinHash.sketch(self, text)[:3], [0])

    rows = [(0, generate_text(0, 100))] + [
        (seed, replace_random_words(generate_text(seed % 3 + 1, 100), seed, 1))
        for seed in range(1, 13)
    ]
    assert_rows(
        find_near_duplicates(documents(spark, rows), SingleBucketMinHash(2)),
        COLUMNS,
        brute_force_near_dedup(rows, 2),
    )


def test_minhash_signatures_approximate_jaccard_similarity():
    minhash = MinHash(1, n_hashes=1024)
    text = " ".join(f"w{i}" for i in range(900))
    left, right = (
        minhash.minima(minhash.shingles(doc.encode()))
        for doc in (text, replace_random_words(text, 0, 100))
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.04)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(200, 500)),
        (5, 5),
        (800, 801),
        (801, 800),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with staging.staging(spark) as stage:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), stage
        )
        assert_rows(
            components_df,
            "node root",
            [pair for pair in roots.items() if pair[0] != pair[1]],
        )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    result_df = jobs.near_duplicate_groups(spark, sample_dir("sf0.001"))
    assert_rows(
        result_df, COLUMNS, brute_force_near_dedup(read_sample_texts("sf0.001"), 2)
    )
