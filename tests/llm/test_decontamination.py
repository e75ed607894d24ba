import re
from itertools import combinations

import pytest

from skyhazard.llm import decontamination, jobs, staging
from skyhazard.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    read_sample_texts,
)
from tests.support import sample_dir

BENCHMARK_ITEMS = list(
    enumerate(
        [
            generate_text(1, 30),
            generate_text(2, 13),
            generate_text(3, 9),
            generate_text(4, 7),
            generate_text(1, 30),
            None,
            "",
        ],
        start=1,
    )
)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def ngrams(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def brute_force_contamination(rows, items):
    best_matches = {}
    for item_id, item_text in items:
        length = min(len(words(item_text)), 13)
        for doc_id, text in rows if length >= 8 else ():
            for start, doc_ngram in enumerate(ngrams(words(text), length)):
                substitutions = min(
                    sum(map(str.__ne__, doc_ngram, item_ngram))
                    for item_ngram in ngrams(words(item_text), length)
                )
                if substitutions <= 2 * length // 13:
                    key = doc_id, start, start + length
                    best_matches[key] = min(
                        best_matches.get(key, (99, 0)), (substitutions, item_id)
                    )
    return [(*key, *value) for key, value in best_matches.items()]


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(10, 0), SpacedSeeds(16, 3)]
)
def test_seed_masks_tolerate_all_allowed_substitutions(seeds):
    for length in range(seeds.min_words, seeds.window_words + 1):
        masks = seeds.masks(length)
        for positions in combinations(
            range(length), length * seeds.substitutions // seeds.window_words
        ):
            assert not masks[:, list(positions)].any(axis=1).all()


@pytest.mark.parametrize(
    "large", [False, True], ids=["small benchmark", "full filter and shuffled join"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(decontamination, "MAX_FILTER_LOG_BITS", 6)
        monkeypatch.setattr(decontamination, "STRIDE", 5)
        monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    edited_items = [
        replace_random_words(BENCHMARK_ITEMS[seed % 4][1], seed, seed % 7)
        for seed in range(56)
    ]
    rows = [
        (
            n,
            f"{generate_text(100 + n, n % 5)} {item_text} {generate_text(200 + n, n % 3)}",
        )
        for n, item_text in enumerate(edited_items)
    ]
    rows += [
        (60, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
        (61, generate_text(2, 6)),
        (62, BENCHMARK_ITEMS[1][1][len(generate_text(2, 6)) :]),
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), documents(spark, BENCHMARK_ITEMS, "item_id")
    )
    assert_rows(
        overlaps_df,
        "doc.doc_id start end substitutions item_id",
        brute_force_contamination(rows, BENCHMARK_ITEMS),
    )


def test_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    benchmark_df = documents(
        spark,
        [(1, generate_text(901, 14)), (None, generate_text(902, 13)), (3, None)],
        "item_id",
    )
    report_df = contamination_report(docs_df, benchmark_df)
    assert report_df.count() == len(make_edge_case_rows())
    expected = [(908, 2, [1], 0), (908, 2, [1], 0), (909, 1, [], 0), (None, 1, [], 0)]
    assert_rows(
        report_df.filter("contaminated"),
        "doc_id n_windows item_ids min_substitutions",
        expected,
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df,
        "doc_id text",
        [
            row
            for row in make_edge_case_rows()
            if row[1] not in (generate_text(901, 80), generate_text(902, 80))
        ],
    )


def test_empty_tables(spark):
    report_df = contamination_report(
        documents(spark, [(1, generate_text(1, 30))]), documents(spark, [], "item_id")
    )
    assert_rows(
        report_df, "doc_id contaminated n_windows item_ids", [(1, False, 0, [])]
    )
    assert contamination_report(
        documents(spark, []), documents(spark, BENCHMARK_ITEMS, "item_id")
    ).isEmpty()


def test_job_flags_documents_with_benchmark_ngram_overlap(spark):
    benchmark_ngrams = {
        ngram
        for item in read_sample_rows("benchmark")
        for ngram in ngrams(words(item["text"]), 13)
    }
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(ngrams(words(text), 13)))
        for doc_id, text in read_sample_texts()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        jobs.benchmark_contamination(spark, sample_dir("sf0.01")),
        "doc_id contaminated",
        expected,
    )
