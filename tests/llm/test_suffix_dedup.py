import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyhazard.llm import jobs, staging, suffix_dedup
from skyhazard.llm.suffix_arrays import (
    split_by_minimiser,
    longest_previous_factors,
    previous_smaller,
)
from skyhazard.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    id_sort_key,
    make_edge_case_rows,
    generate_text,
    read_sample_texts,
)
from tests.support import sample_dir

short_byte_strings = st.lists(
    st.sampled_from([0, 1, 200]), min_size=12, max_size=120
).map(bytes)


def brute_force_suffix_dedup(rows, window_size, keep_first):
    """Yield each row's ID, byte count, removed spans, remaining bytes and remaining text without partial characters."""
    rows = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0]))
    ]
    counts = Counter(
        text[i : i + window_size]
        for _, text in rows
        for i in range(len(text) - window_size + 1)
    )
    seen = set()
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            window = text[i : i + window_size]
            if window in seen or (counts[window] > 1 and not keep_first):
                removal_mask[i : i + window_size] = b"x" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        retained_chunks = [
            text[slice(*match.span())] for match in re.finditer(b"[^x]+", removal_mask)
        ]
        yield doc_id, len(text), spans, b"".join(retained_chunks), "".join(
            chunk.decode(errors="ignore") for chunk in retained_chunks
        )


def assert_equals_brute_force(spark, rows, window_size, keep_first):
    result = remove_repeated_spans(
        documents(spark, rows), window_size, keep_first
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.spans)),
            bytes(row.kept_bytes),
            row.text,
        )
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_suffix_dedup(rows, window_size, keep_first), key=repr
    )


def make_repetitive_rows():
    passage = generate_text(1, 150)
    line = generate_text(2, 25)
    texts = [
        f"{generate_text(10 + n, 40)} {passage} {generate_text(50 + n, 40)} {line} {generate_text(90 + n, 30)}"
        for n in range(25)
    ]
    texts += [
        replace_random_words(generate_text(3, 400), seed, 3) for seed in range(6)
    ] + [generate_text(4, 100)] * 3
    texts += [
        template.format(generate_text(size, 90)[:size])
        for size in (199, 200)
        for template in ("<{}>", "[{}]")
    ]
    texts += [
        "b" * 200,
        "c" * 201,
        "de " * 900,
        f"{generate_text(7, 60)}|{generate_text(7, 60)}",
    ]
    texts += [f"é{'語' * 70}é", f"ĩ{'語' * 70}è"]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@given(st.integers(1, 70).flatmap(lambda n: st.permutations(range(n))))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(short_byte_strings)
def test_longest_previous_factors(text):
    windows = [text[i : i + 6] for i in range(len(text) - 5)]
    factors, sources = longest_previous_factors(
        np.array([list(window) for window in windows], np.uint8)
    )
    for i, window in enumerate(windows):
        assert factors[i] == max(
            (len(os.path.commonprefix([window, other])) for other in windows[:i]),
            default=0,
        )
        assert (
            sources[i] < i and windows[sources[i]][: factors[i]] == window[: factors[i]]
        )


@given(short_byte_strings, st.integers(1, 6))
def test_split_covers_each_window_once_and_identical_windows_share_anchor(
    text, anchor_bytes
):
    starts, anchor_by_window = [], {}
    for anchor, start, end, is_periodic, _ in split_by_minimiser(text, 6, anchor_bytes):
        windows = [text[i : i + 6] for i in range(start, end - 5)]
        starts += range(start, end - 5)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == len(windows)
    assert starts == list(range(len(text) - 5))


def test_removes_all_occurrences_of_repeated_spans(spark):
    assert_equals_brute_force(
        spark, make_repetitive_rows() + make_edge_case_rows(), 200, keep_first=False
    )


def test_keep_first_retains_first_occurrence(spark):
    assert_equals_brute_force(
        spark,
        [*make_repetitive_rows(), (None, generate_text(1, 150))],
        200,
        keep_first=True,
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, keep_first):
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_SUFFIXES", 12)
    monkeypatch.setattr(suffix_dedup, "SHARD_SUFFIXES", 50)
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    assert_equals_brute_force(spark, make_repetitive_rows(), 40, keep_first)


def test_long_text_with_thousands_of_spans(spark):
    passages = [generate_text(seed, 90)[:250] for seed in range(8000)]
    text = "".join(f"<{passage}>" for passage in passages) + "".join(
        f"[{passage}]" for passage in passages
    )
    assert (
        remove_repeated_spans(documents(spark, [(1, text)])).first().text
        == text[: 252 * 8000] + "[]" * 8000
    )


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes, _ in brute_force_suffix_dedup(
            read_sample_texts("sf0.001"), 200, keep_first=False
        )
    ]
    result_df = jobs.repeated_passages(spark, sample_dir("sf0.001"))
    assert_rows(result_df, "doc_id n_bytes n_removed n_spans kept_sha256", expected)
