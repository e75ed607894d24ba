import zlib

import numpy as np
import pytest

from skyhazard.llm import jobs
from skyhazard.llm.toxicity import fit_toxicity_model, risk_gradients, score_toxicity
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir

# Made-up insults.
INSULTS = ["zorgling", "zorglings", "Quaxwit!", "vexjaw"]


def test_detects_toxic_documents_in_unlabelled_data(spark):
    rows = [
        (
            seed,
            generate_text(seed, 60)
            + (f" {INSULTS[seed % 4]}" if seed % 5 == 0 else ""),
        )
        for seed in range(800)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    positives_df = spark.createDataFrame(
        [(seed,) for seed in [*range(0, 400, 5), 0, None, 10**6]], "doc_id long"
    )

    scored = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, positives_df, prior=0.2)
    ).collect()

    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 800, 5))
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)


def test_gradients_reverse_when_negative_class_risk_is_below_zero():
    is_positive = np.array([True, False, False])
    assert np.sign(risk_gradients(np.zeros(3), is_positive, 0.3)).tolist() == [-1, 1, 1]
    overfit_logits = np.array([5.0, -5.0, -5.0])
    assert np.sign(risk_gradients(overfit_logits, is_positive, 0.3)).tolist() == [
        1,
        -1,
        -1,
    ]


def test_scores_equal_prior_without_positive_labels(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    empty_df = documents(spark, [])
    scored = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, empty_df, 0.1)
    ).collect()
    assert [row.score for row in scored] == pytest.approx([0.1] * 2)
    assert score_toxicity(
        empty_df, fit_toxicity_model(empty_df, empty_df, 0.0)
    ).isEmpty()


def test_held_out_recall_and_precision(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    result = jobs.document_toxicity(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    eval_rows = [row for row in result if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in eval_rows]
    ).T
    assert (
        y_true @ y_pred >= 0.85 * y_true.sum() and y_true @ y_pred >= 0.9 * y_pred.sum()
    )
