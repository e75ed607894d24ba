"""Substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A global suffix array would be many times larger than the corpus, but only suffixes that share their first
``min_bytes`` need to be co-located. Suffixes are therefore sharded by an *anchor* (a minimiser) within those bytes,
and adjacent suffixes with the same anchor are shuffled as one *piece* (see ``suffix_arrays.split_by_minimiser``):

1. Shuffle only anchors, digests and positions at first. A piece whose anchor occurs only once has no repeats.
2. Deduplicate pieces by 128-bit digest, keeping the first occurrence regardless of the number of copies.
3. Attach bytes to each anchor's distinct pieces, then sort their suffixes within tasks to find earlier matches.
4. Split skewed anchors that have too many suffixes for one task, such as a common line, using longer anchors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import bind_once
from skyhazard.llm.corpus import DOC_KEY_TYPE, doc_key
from skyhazard.llm.staging import Stage, staging, summary
from skyhazard.llm.suffix_arrays import split_by_minimiser, find_repeated_runs
from skyhazard.llm.texts import iter_blocks, encode_utf8
from skyhazard.session import spread
from skyhazard.sources.workspace import materialize

# Anchors above MAX_ANCHOR_SUFFIXES are split. Small anchors are sorted together in shards of about SHARD_SUFFIXES.
MAX_ANCHOR_SUFFIXES = 2**18
SHARD_SUFFIXES = 2**12


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Return the ``doc`` key and sorted ``spans`` (UTF-8 byte offsets) of each document that contains repeats.

    A byte is in a span if it is covered by a substring of ``min_bytes`` that also starts earlier in the corpus,
    either in the same document or in one with a smaller id. If ``keep_first`` is false, any other occurrence counts.
    Substrings may overlap but never cross documents, and all are matched against the original input. The returned
    spans are neither overlapping nor adjacent.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.select(
        doc_key(docs).alias("doc"),
        F.lit(0).alias("start"),
        encode_utf8(docs["text"]).alias("bytes"),
    )
    anchor_lengths = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 10, min_bytes}
    )
    with staging(docs.sparkSession) as stage:
        return materialize(
            _merge_spans(
                _find_repeats(texts, min_bytes, anchor_lengths, keep_first, stage)
            )
        )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_bytes``, ``spans``, ``kept_bytes`` and ``text`` for every input row. ``kept_bytes`` holds
    the exact remaining bytes, while ``text`` also drops any character split by a span boundary.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort last in the
    corpus. Rows with the same id and text are duplicates with no defined order, so with ``keep_first`` they are
    all treated as the first occurrence. Empty input produces an empty result.
    """
    spans = find_repeated_spans(docs, min_bytes, keep_first)
    texts = docs.select(
        doc_key(docs).alias("doc"), encode_utf8(docs["text"]).alias("bytes")
    )
    with_spans = texts.join(spans, "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )

    gap_starts = F.array_prepend(F.col("spans.end"), 0)
    gap_ends = F.array_append(F.col("spans.start"), F.length("bytes"))

    def concat_gaps(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
        # Each reference to a binary column copies it, so bind the text once and reuse it for every gap.
        slices = bind_once(
            F.col("bytes"),
            lambda text: F.zip_with(
                gap_starts, gap_ends, lambda a, b: slice_fn(text, a, b)
            ),
        )
        return F.concat_ws("", slices.cast("array<string>"))

    return with_spans.select(
        "doc.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        concat_gaps(_slice_bytes).cast("binary").alias("kept_bytes"),
        concat_gaps(_slice_utf8).alias("text"),
    )


def _find_repeats(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    keep_first: bool,
    stage: Stage,
) -> DataFrame:
    """Return possibly overlapping ``(doc, start, end)`` repeats, given the ``bytes`` of each ``doc`` from ``start``."""
    anchor_bytes, *longer_lengths = anchor_lengths
    pieces = stage(_split_into_pieces(texts, window, anchor_bytes))
    anchor_counts = summary(
        pieces, ["anchor"], F.sum(F.col("periodic").cast("int") + 1).alias("n")
    )
    candidates = stage(
        pieces.join(anchor_counts.filter(F.col("n") > 1).drop("n"), "anchor")
    )

    location = F.struct("doc", "start", "end", "origin")
    dedup_aggs = (
        F.min(location).alias("first"),
        F.count("*").alias("copies"),
        F.max("periodic").alias("periodic"),
    )
    distinct_pieces = stage(candidates.groupBy("anchor", "digest").agg(*dedup_aggs))
    duplicates = candidates.join(
        distinct_pieces.filter(F.col("copies") > 1).select("digest", "first"), "digest"
    )
    repeats = (
        duplicates.filter(location != F.col("first")) if keep_first else duplicates
    ).select("doc", "start", "end")

    n_suffixes = F.sum(F.col("first.end") - F.col("first.start") - window + 1)
    # At the maximum anchor length, all windows that share an anchor are identical, so few distinct pieces remain.
    is_skewed = (
        (n_suffixes > MAX_ANCHOR_SUFFIXES) & F.lit(bool(longer_lengths))
    ).alias("crowded")
    anchors = summary(
        distinct_pieces,
        ["anchor"],
        ((F.count("*") > 1) | F.max("periodic")).alias("varied"),
        is_skewed,
    )
    to_compare = distinct_pieces.join(anchors.filter("varied"), "anchor").select(
        "first.*", "anchor", "crowded"
    )
    with_bytes = stage(_attach_piece_bytes(to_compare, texts))
    repeats = repeats.union(
        _find_repeats_by_anchor(
            with_bytes.filter(~F.col("crowded")), window, keep_first
        )
    )

    skewed = with_bytes.filter("crowded").select("doc", "start", "bytes")
    return (
        repeats
        if skewed.isEmpty()
        else repeats.union(
            _find_repeats(skewed, window, longer_lengths, keep_first, stage)
        )
    )


def _split_into_pieces(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split texts into pieces, returning metadata only. ``origin`` is the start offset of a piece's source text."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["bytes"]):
                by_text = [
                    split_by_minimiser(text, window, anchor_bytes) for text in block
                ]
                if any(by_text):
                    row_indices = np.repeat(
                        np.arange(len(block)), [len(pieces) for pieces in by_text]
                    )
                    anchors, starts, ends, periodic, digests = zip(
                        *(piece for pieces in by_text for piece in pieces)
                    )
                    origins = batch["start"].to_numpy()[row_indices]
                    yield pa.record_batch(
                        {
                            "doc": batch["doc"].take(row_indices),
                            "origin": origins,
                            "start": origins + np.array(starts, np.int32),
                            "end": origins + np.array(ends, np.int32),
                            "anchor": pa.array(anchors, pa.int64()),
                            "periodic": pa.array(periodic, pa.bool_()),
                            "digest": pa.array(digests, pa.binary()),
                        }
                    )
                batch = batch[len(block) :]

    schema = f"doc {DOC_KEY_TYPE}, origin int, start int, end int, anchor long, periodic boolean, digest binary"
    return texts.mapInArrow(split_batches, schema)


def _attach_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each piece from its source text. Pieces are grouped before the join so each text is copied only once."""
    piece = F.struct("start", "end", "anchor", "crowded")
    by_text = summary(pieces, ["doc", "origin"], F.collect_list(piece).alias("pieces"))

    def attach_bytes(text: Column) -> Column:
        origin = F.col("origin")
        return F.transform(
            "pieces",
            lambda p: p.withField(
                "bytes", _slice_bytes(text, p.start - origin, p.end - origin)
            ),
        )

    joined = (
        texts.withColumnRenamed("start", "origin")
        .join(by_text, ["doc", "origin"])
        .dropDuplicates(["doc", "origin"])
    )
    return joined.select("doc", F.inline(bind_once(F.col("bytes"), attach_bytes)))


def _find_repeats_by_anchor(
    pieces: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_by_anchor(batches, window):
            row_indices, starts, ends = find_repeated_runs(
                shard["bytes"].to_pylist(), window, keep_first
            )
            offsets = shard["start"].to_numpy()[row_indices]
            bounds = {
                "start": (offsets + starts).astype(np.int32),
                "end": (offsets + ends).astype(np.int32),
            }
            yield pa.record_batch({"doc": shard["doc"].take(row_indices), **bounds})

    sort_keys = ["anchor", "doc", "start"]
    sorted_pieces = spread(
        pieces.select(*sort_keys, "bytes"), "anchor"
    ).sortWithinPartitions(*sort_keys)
    return sorted_pieces.mapInArrow(
        find_in_partition, f"doc {DOC_KEY_TYPE}, start int, end int"
    )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces so that no anchor is split across batches. The input must be sorted by anchor."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        cum_suffixes = np.cumsum(
            pc.binary_length(batch["bytes"]).to_numpy() - window + 1
        )
        anchor_ends = np.flatnonzero(np.diff(batch["anchor"].to_numpy()))
        start = 0
        for last in anchor_ends[
            np.diff(cum_suffixes[anchor_ends] // SHARD_SUFFIXES, prepend=0) > 0
        ].tolist():
            yield batch[start : last + 1]
            start = last + 1
        remainder = batch[start:]
    if remainder:
        yield remainder


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("run", F.count_if(F.col("start") > prev_max_end).over(doc_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, F.greatest(end - start, F.lit(0)))


def _slice_utf8(text: Column, start: Column, end: Column) -> Column:
    """Slice like ``_slice_bytes``, but drop partial UTF-8 characters at either end."""

    def boundary_or_null(position: Column) -> Column:
        return F.when(
            ~_slice_bytes(text, position, position + 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
            position,
        )

    def snap_to_boundary(position: Column, direction: int) -> Column:
        return F.coalesce(
            *(
                boundary_or_null(position + direction * distance)
                for distance in range(4)
            ),
            position,
        )

    return _slice_bytes(text, snap_to_boundary(start, 1), snap_to_boundary(end, -1))
