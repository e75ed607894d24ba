import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyhazard.llm import bpe, jobs
from skyhazard.llm.merge_trees import MergeTable
from tests.llm.corpora import (
    assert_rows,
    documents,
    make_edge_case_rows,
    read_sample_texts,
)
from tests.support import sample_dir

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
SPECIAL = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_FRAGMENTS = [
    *"ab ' s\n\t\x1c\x85\xa0\u2003\u0301Σİßé漢🙂1",
    "'ll",
    "  ",
    *SPECIAL,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def ours_and_theirs(request):
    return bpe.Vocabulary(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_same_tokens(vocabulary, tokenizer, texts, encoder=None):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = (encoder or bpe.Encoder(vocabulary)).encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("n_words", [5, 400], ids=["single trees", "forests"])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    merges = [
        (2, 0, 5),
        (0, 0, 2),
        (1, 2, 3),
        (0, 1, 4),
        (2, 2, 6),
        (4, 4, 7),
        (1, 1, 8),
    ]
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}

    def brute_force_merge(word):
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, i = min(candidates)
            word = [*word[:i], merges[rank][2], *word[i + 2 :]]
        return word

    rng = random.Random(n_words)
    words = [rng.choices([0, 0, 1], k=rng.randint(1, 40)) for _ in range(n_words)]
    tokens, counts = MergeTable.of(merges).merge_words(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert [part.tolist() for part in np.split(tokens, counts.cumsum()[:-1])] == [
        brute_force_merge(word) for word in words
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(ours_and_theirs, texts):
    assert_same_tokens(*ours_and_theirs, texts)


def test_very_long_words(ours_and_theirs):
    assert_same_tokens(
        *ours_and_theirs, ["a" * 20_001, "interesting" * 1000, "=" * 4096, " " * 3000]
    )


def test_full_memo_cache_does_not_change_tokens(ours_and_theirs, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_MEMO_BYTES", 50_000)
    encoder = bpe.Encoder(ours_and_theirs[0])
    for _, text in read_sample_texts("sf0.001")[:20]:
        assert_same_tokens(*ours_and_theirs, [text], encoder)


def test_byte_level_round_trip_of_edge_case_rows(spark):
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_BPE))
    result = bpe.decode_documents(
        bpe.encode_documents(documents(spark, make_edge_case_rows()), vocabulary),
        vocabulary,
    )
    assert_rows(
        result,
        "doc_id decoded",
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )
    assert bpe.encode_documents(documents(spark, []), vocabulary, decode=True).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [0, None, -4, 10**6, 2])],
        "doc_id long, token_ids array<int>",
    )
    result = bpe.decode_documents(encoded_df, bpe.Vocabulary(tokenizer_path(WORD_BPE)))
    assert_rows(result, "doc_id decoded", [(1, ""), (2, ""), (3, "! #")])


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(str(tmp_path / "tokenizer.json"))


def test_job_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = []
    for doc_id, text in read_sample_texts():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert_rows(
        jobs.token_digests(spark, sample_dir("sf0.01")),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )
