import pytest
from pyspark.sql import functions as F

from skyhazard.llm import key_filter, staging
from skyhazard.llm.corpus import doc_key
from skyhazard.sources.workspace import materialize
from tests.llm.corpora import assert_rows, documents, make_edge_case_rows, generate_text

ROWS = [
    *((seed, generate_text(seed, 5)) for seed in range(300)),
    *make_edge_case_rows(),
]
SELECTED_ROWS = [*ROWS[::3], (None, None), (5000, "not in the corpus")]


def join_selected_keys(spark, selected_rows, how):
    docs_df = documents(spark, ROWS).withColumns({"word": F.lit(1), "bits": F.lit(0)})
    selected_df = documents(spark, selected_rows)
    keys_df = materialize(selected_df.select(doc_key(selected_df).alias("doc")))
    return key_filter.join_keys(docs_df, doc_key(docs_df), keys_df, "doc", how)


@pytest.mark.parametrize(
    "n_words", [2**20, 4, 1], ids=["sparse filter", "crowded filter", "too many keys"]
)
def test_join_is_exact_when_keys_exceed_broadcast_threshold(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(key_filter, "MAX_FILTER_WORDS", n_words)
    assert_rows(
        join_selected_keys(spark, SELECTED_ROWS, "left_semi"),
        "doc_id text",
        [row for row in ROWS if row in SELECTED_ROWS],
    )
    assert_rows(
        join_selected_keys(spark, SELECTED_ROWS, "left_anti"),
        "doc_id text",
        [row for row in ROWS if row not in SELECTED_ROWS],
    )
    assert_rows(
        join_selected_keys(spark, SELECTED_ROWS, "inner"),
        "doc_id text",
        [row for row in ROWS for key in SELECTED_ROWS if row == key],
    )


def test_anti_join_with_empty_keys_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    assert_rows(join_selected_keys(spark, [], "left_anti"), "doc_id text", ROWS)


def test_rows_are_filtered_before_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    docs_df = spark.range(10**9).selectExpr(
        "id AS doc_id", "repeat(string(id), 100) AS text"
    )
    selected_df = spark.range(10**7).selectExpr("id AS doc_id", "string(id) AS text")
    key_filter.join_keys(
        docs_df,
        doc_key(docs_df),
        selected_df.select(doc_key(selected_df).alias("doc")),
        "doc",
        "left_anti",
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
        < plan.index("Range (0, 1000000000")
    )
    assert "Python" not in plan
