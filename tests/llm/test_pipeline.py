from pathlib import Path

import pytest

import corpus_pipeline
from skyhazard.llm.staging import staging
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, benchmark_items, "item_id").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, output_dir):
    clean = [(seed, generate_text(seed, 200)) for seed in range(60)]
    # Deliberately corrupted text.
    low_quality = [
        (100 + seed, generate_text(100 + seed, 200).upper().replace(" ", "$$$ "))
        for seed in range(20)
    ]
    duplicate = (200, clean[1][1].replace(" ", "\n"))
    near_duplicate = (201, replace_random_words(clean[2][1], 0, 2))
    contaminated = (
        202,
        f"{generate_text(202, 90)} {replace_random_words(generate_text(300, 20), 0, 2)}",
    )
    labels = [(seed, 1, int(seed < 3)) for seed in range(40)] + [
        (100 + seed, 0, 0) for seed in range(12)
    ]
    labels += [(doc_id, 1, None) for doc_id, _ in make_edge_case_rows()] + [
        (50, None, None)
    ]
    rows = [
        *clean,
        *low_quality,
        duplicate,
        near_duplicate,
        contaminated,
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path / "corpus",
        rows,
        labels,
        [(1, generate_text(300, 20)), (None, None)],
    )

    tokens_df = corpus_pipeline.run(spark, corpus_dir, output_dir)

    edge_case_duplicates = [make_edge_case_rows()[i] for i in (1, 3, 6, 8, 11, 13)]
    for (stage_name, _), removed in zip(
        corpus_pipeline.STAGES,
        [
            low_quality,
            [duplicate, *edge_case_duplicates],
            [near_duplicate],
            [contaminated],
        ],
    ):
        for row in removed:
            rows.remove(row)
        stage_df = spark.read.parquet(f"{output_dir}/{stage_name}")
        assert stage_df.columns == documents(spark, []).columns
        assert_rows(stage_df, "doc_id text", rows)
    assert_rows(tokens_df, "doc_id", [row[:1] for row in rows])
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split())
        for row in tokens_df.collect()
    )


def test_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded"]
        and tokens_df.isEmpty()
    )


def test_staging_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staging(spark) as stage:
        files = [
            Path(file.removeprefix("file://"))
            for file in stage(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)
