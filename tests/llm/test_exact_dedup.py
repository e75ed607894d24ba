import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from skyhazard.llm import jobs, jobs_sql
from skyhazard.llm.exact_dedup import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    assert_rows,
    documents,
    id_sort_key,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sample_dir


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        ids_by_text[normalise_whitespace(text)].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_words": 2, "fingerprint_bits": 1}],
    ids=["plain", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, options):
    short_texts = [
        "a b",
        "a  b",
        "a\t\nb",
        "a \tb",
        " a b",
        "a b ",
        "A b",
        "b a",
        "a\u00a0b",
        "ab",
        "a\x1cb",
        "a b a b",
    ]
    rows = make_edge_case_rows() + list(
        enumerate(short_texts + [generate_text(seed % 40, 3) for seed in range(60)])
    )
    result = find_exact_duplicates(documents(spark, rows), **options)
    assert_rows(
        result,
        "doc_id keep_id group_size kept text_sha256",
        brute_force_exact_dedup(rows),
    )


def test_chunk_boundaries_are_content_defined(spark):
    text = generate_text(1, 5000)
    original, shifted = (
        chunk_documents(documents(spark, [(1, text), (2, f"one more\t{text}")]))
        .orderBy("doc")
        .collect()
    )
    assert " ".join(shifted.chunks) == f"one more {text}"
    assert len(original.chunks) > 20
    assert original.fingerprints[2:] == shifted.fingerprints[2 - len(original.chunks) :]


def test_million_word_documents(spark):
    text = " ".join(map(str, range(10**6)))
    result = find_exact_duplicates(
        documents(spark, [(1, text), (2, text.replace(" ", "\t", 9)), (3, f"{text}0")])
    )
    assert_rows(result, "doc_id keep_id", [(1, 1), (2, 1), (3, 3)])


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        "doc_id",
        [(row[0],) for row in brute_force_exact_dedup(make_edge_case_rows()) if row[3]],
    )
    assert deduplicated_df.exceptAll(docs_df).isEmpty()


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(jobs_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    result = jobs.exact_duplicate_groups(spark, sample_dir("sf0.01"))
    assert_rows(result, "doc_id keep_id group_size kept text_sha256", expected)
