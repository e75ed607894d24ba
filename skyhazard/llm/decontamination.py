"""Benchmark decontamination with spaced seeds.

A document overlaps a benchmark item if a window of its words matches a window of the item, up to a few word
substitutions. A seed is the hash of a window under a fixed mask that ignores some positions. The masks are chosen so
that at least one ignores every substituted position, so joining on seeds has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.corpus import DOC_KEY_TYPE, doc_key, exclude_documents
from skyhazard.llm.staging import broadcast_if_small, staging
from skyhazard.llm.texts import (
    HashedWords,
    hash_bytes,
    map_texts,
    releasing,
    encode_utf8,
)
from skyhazard.sources.workspace import materialize

# Cap the Bloom filter of benchmark seeds at 2**28 bits (32 MB). A more saturated filter only sends more false
# positives to the join.
MAX_FILTER_LOG_BITS = 28

# Number of windows of a text hashed per batch, which bounds the memory used for their seeds.
STRIDE = 2**14


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: a window of ``window_words`` words with at most ``substitutions`` mismatches.

    A shorter item is a single window and allows proportionally fewer substitutions. Items under ``min_words`` words
    never match, because such short phrases are too common to indicate contamination.
    """

    window_words: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_words <= self.window_words
            or not 0 <= 2 * self.substitutions < self.window_words
        ):
            raise ValueError(
                "min_words must fit in a window, and under half of a window may be substituted"
            )

    def masks(self, length: int) -> np.ndarray:
        """Return the boolean masks that select the window positions for each seed.

        Positions are assigned round-robin to ``k + 2`` classes, where ``k`` is the number of allowed substitutions.
        At least two classes therefore contain no substitution, and there is one mask per pair of classes.
        """
        n_classes = length * self.substitutions // self.window_words + 2
        return np.array(
            [
                np.isin(np.arange(length) % n_classes, pair)
                for pair in combinations(range(n_classes), 2)
            ]
        )

    def multipliers(self, length: int) -> np.ndarray:
        """Return the matrix that maps windows of word hashes to seeds, with one column per mask."""
        masks = self.masks(length)
        factors = (
            hash_bytes([b"seed %d %d" % (length, index) for index in range(masks.size)])
            | 1
        )
        return (factors.reshape(masks.shape) * masks).T

    def item_windows(self, text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the word hashes and seeds for each window of a benchmark item."""
        word_hashes = HashedWords(text).hashes()
        if len(word_hashes) < self.min_words:
            return []
        windows = sliding_window_view(
            word_hashes, min(len(word_hashes), self.window_words)
        )
        return list(
            zip(
                windows.view(np.int64),
                (windows @ self.multipliers(windows.shape[1])).view(np.int64),
            )
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find the document windows that overlap an item of ``benchmark``, a table of ``(item_id, text)``.

    Returns the ``doc`` key, the window's ``start`` and ``end`` word offsets, and the ``item_id`` with the fewest
    ``substitutions``, with ties broken by the smallest id. Case, punctuation and whitespace are ignored.
    """
    with staging(docs.sparkSession) as stage:
        items = stage(_item_seeds(benchmark, seeds))
        n_seeds, lengths = items.agg(
            F.count("*"), F.collect_set(F.size("item_words"))
        ).first()
        doc_seeds = _document_seeds(
            docs, seeds, lengths, _SeedFilter.of(items, n_seeds)
        )
        candidates = doc_seeds.join(
            broadcast_if_small(items, 8 * seeds.window_words + 128), "seed"
        )

        length = F.size("words")
        mismatches = F.zip_with(
            "words", "item_words", lambda doc_word, item_word: doc_word != item_word
        )
        within_tolerance = (
            F.col("substitutions") * seeds.window_words <= length * seeds.substitutions
        )
        return materialize(
            candidates.withColumn(
                "substitutions", F.size(F.array_remove(mismatches, False))
            )
            .filter((length == F.size("item_words")) & within_tolerance)
            .groupBy("doc", "start", (F.col("start") + length).alias("end"))
            .agg(F.min(F.struct("substitutions", "item_id")).alias("best"))
            .select("doc", "start", "end", "best.item_id", "best.substitutions")
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and match details for every input row.

    ``n_windows`` counts the overlapping windows, ``item_ids`` lists their best-matching items, and
    ``min_substitutions`` is the substitution count of the closest match, or null. Null, empty and too-short texts
    never match, on either side, and an empty benchmark matches nothing. An item with a null id counts as
    contamination but is not listed. Duplicate rows each get the same result.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("substitutions").alias("min_substitutions"),
        )
    )
    return (
        docs.select(doc_key(docs).alias("doc"))
        .join(overlap_stats, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_windows").isNotNull().alias("contaminated"),
            F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "min_substitutions",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags, leaving all columns unchanged."""
    return exclude_documents(
        docs,
        materialize(find_overlaps(docs, benchmark, seeds).select("doc").distinct()),
    )


@dataclass(frozen=True)
class _SeedFilter:
    """A two-probe Bloom filter that prunes non-matching seeds within each task, before the join."""

    log_bits: int
    words: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, n_seeds: int) -> "_SeedFilter":
        log_bits = min(n_seeds.bit_length() + 8, MAX_FILTER_LOG_BITS)

        def get_bit_index(shift: int) -> Column:
            return F.shiftrightunsigned(F.shiftleft("seed", shift), 64 - log_bits)

        bits = items.select(
            F.explode(F.array(get_bit_index(0), get_bit_index(log_bits))).alias("bit")
        )
        bitmasks = (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        words = np.zeros(2 ** (log_bits - 6), np.int64)
        words[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(log_bits, words)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(seeds))
        return candidates[self._is_set(seeds[candidates] << self.log_bits)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bits = (hashes >> 64 - self.log_bits).view(np.int64)
        return (self.words[bits >> 6] >> (bits & 63) & 1).astype(bool)


def _item_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compute the seeds of each distinct benchmark window, so boilerplate shared across items is joined only once."""
    window_type = "array<struct<item_words: array<long>, seeds: array<long>>>"
    windows = benchmark.select(
        "item_id",
        F.inline(map_texts(benchmark["text"], seeds.item_windows, window_type)),
    )
    distinct_windows = windows.groupBy("item_words", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_windows.select(
        F.explode("seeds").alias("seed"), "item_id", "item_words"
    )


def _document_seeds(
    docs: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int], bloom: _SeedFilter
) -> DataFrame:
    """Compute seeds for all windows of the given lengths and keep those that pass the Bloom filter.

    Each row includes the window's ``words`` so that candidate matches can be verified.
    """
    multipliers = [seeds.multipliers(length) for length in lengths]

    def iter_candidates(
        word_hashes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for matrix in multipliers:
            length, n_masks = matrix.shape
            for offset in range(0, len(word_hashes) - length + 1, STRIDE):
                windows = sliding_window_view(
                    word_hashes[offset : offset + STRIDE + length - 1], length
                )
                hashes = (windows @ matrix).ravel()
                if len(hits := bloom.passing(hashes)):
                    yield offset + hits // n_masks, hashes[hits].view(
                        np.int64
                    ), windows[hits // n_masks].view(np.int64)

    @releasing
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["doc"], batch["text"]):
                for starts, hashes, windows in iter_candidates(
                    HashedWords(text.as_py()).hashes()
                ):
                    words = pa.ListArray.from_arrays(
                        np.arange(0, windows.size + 1, windows.shape[1]),
                        windows.ravel(),
                    )
                    keys = pa.repeat(key, len(starts))
                    yield pa.record_batch(
                        {"doc": keys, "start": starts, "seed": hashes, "words": words}
                    )

    keyed = docs.select(
        doc_key(docs).alias("doc"), encode_utf8(docs["text"]).alias("text")
    )
    return keyed.mapInArrow(
        scan_batches, f"doc {DOC_KEY_TYPE}, start long, seed long, words array<long>"
    )
