import zlib

import numpy as np
from pyspark.sql import functions as F

from skyhazard.llm import jobs
from skyhazard.llm.language_id import (
    bundle,
    fit_language_model,
    identify_languages,
    letter_vectors,
    trigram_profile,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {
    "latin": "abcdefghiklmnoprstu",
    "greek": "αβγδεζηθικ",
    "han": "天地人山川日月",
}


def make_training_set(spark):
    rows = [
        (generate_text(seed, 100, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for seed in range(6)
    ]
    return spark.createDataFrame(
        [*rows, ("abc", None), (None, "latin"), ("123", "digits")],
        "text string, lang string",
    )


def test_text_vector_is_sum_of_trigram_vectors():
    def encode_trigram(trigram):
        first, second, third = letter_vectors(
            np.array([ord(letter) for letter in trigram]), 64
        )
        return np.roll(first, 2) * np.roll(second, 1) * third

    expected = (
        encode_trigram(" ab")
        + encode_trigram("ab ")
        + encode_trigram("b é")
        + encode_trigram(" é ")
    )
    assert (
        bundle([trigram_profile("Ab, 12 É".encode())], 64)[0].tolist()
        == expected.tolist()
    )


def test_text_vectors_do_not_depend_on_batching():
    profiles = [
        trigram_profile(generate_text(seed, 2000).encode()) for seed in range(3)
    ] + [trigram_profile(b"")]
    assert (
        bundle(profiles, 128)
        == np.vstack([bundle([profile], 128) for profile in profiles])
    ).all()


def test_prototypes_do_not_depend_on_partitioning(spark):
    single_partition_model, multi_partition_model = (
        fit_language_model(make_training_set(spark).repartition(n)) for n in (1, 5)
    )
    assert (
        single_partition_model.languages
        == multi_partition_model.languages
        == ("greek", "han", "latin")
    )
    assert (single_partition_model.prototypes == multi_partition_model.prototypes).all()


def test_classifies_unseen_texts_and_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (1, generate_text(50, 5, ALPHABETS["greek"]).upper()),
        (2, generate_text(50, 5, ALPHABETS["han"])),
    ]
    result = identify_languages(
        documents(spark, rows), fit_language_model(make_training_set(spark))
    ).collect()
    predictions = {row.doc_id: row.lang_pred for row in result}
    assert [predictions[doc_id] for doc_id in (1, 2, 906)] == ["greek", "han", "latin"]
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in result
    )


def test_empty_training_set(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    result = jobs.document_languages(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.93
    )
