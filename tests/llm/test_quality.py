import numpy as np
import pytest
from pyspark.sql import functions as F

from skyhazard.llm import jobs
from skyhazard.llm.corpus import read_corpus
from skyhazard.llm.learning import SparseRows, minimise
from skyhazard.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    ordinal_loss,
    score_quality,
)
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_text(seed, grade):
    """Generate synthetic text for a quality grade from 1 to 4. Lower grades have more corrupted words."""
    words = generate_text(seed, 120).split()
    return " ".join(
        f"{word}$$$" if i % 3 < 4 - grade else word for i, word in enumerate(words)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = SparseRows(
        np.arange(5), np.tile([4, 5, 0], 10), rng.integers(0, 5, 90), rng.random(90)
    )
    labels = np.arange(30) % 4
    params = rng.normal(size=8)

    def loss(x):
        return ordinal_loss(x, features, labels, 0.1)[0]

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    assert ordinal_loss(params, features, labels, 0.1)[1] == pytest.approx(
        expected, abs=1e-6
    )


def test_minimiser_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 30.0, 1000.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), steps=40
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def test_model_learns_four_ordinal_grades(spark):
    docs_df = documents(
        spark,
        [(seed, make_graded_text(seed, 1 + seed % 4)) for seed in range(300)]
        + make_edge_case_rows(),
    )
    ratings = [(seed, 1 + seed % 4) for seed in range(200)] + [
        (0, 1),
        (None, 2),
        (5, None),
        (10**6, 9),
        (901, 1),
    ]
    model = fit_quality_model(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )

    scored = score_quality(docs_df, model, min_grade=3).collect()
    held_out = [row for row in scored if 200 <= (row.doc_id or 0) < 300]
    assert (
        np.mean([abs(row.expected_grade - 1 - row.doc_id % 4) for row in held_out])
        < 0.3
    )
    assert all(row.kept == (row.doc_id % 4 >= 2) for row in held_out)
    assert len(scored) == docs_df.count()
    assert all(
        0 <= row.tail_probability <= 1 and 0.999 <= row.expected_grade <= 4.001
        for row in scored
    )

    filtered_df = drop_low_quality(docs_df, model, min_grade=3)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df,
        "doc_id kept",
        [(row.doc_id, "extra") for row in scored if row.kept],
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(1, 2)], (2.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text")])
    model = fit_quality_model(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert_rows(
        score_quality(docs_df, model, min_grade=3),
        "expected_grade tail_probability kept",
        [expected],
    )
    assert score_quality(documents(spark, []), model, min_grade=3).isEmpty()


def test_held_out_accuracy(spark):
    docs_df = read_corpus(spark, sample_dir("sf0.01"))
    ratings_df = jobs.read_ratings(spark, sample_dir("sf0.01"))
    model = fit_quality_model(docs_df, ratings_df.filter(F.col("doc_id") % 3 != 0))
    predictions = dict(
        score_quality(docs_df, model, jobs.FLUENT).select("doc_id", "kept").collect()
    )
    held_out = [row for row in read_sample_rows("labels") if row["doc_id"] % 3 == 0]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in held_out])
        >= 0.93
    )
