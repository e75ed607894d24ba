"""Shingling, MinHash sketches, and similarity predicates for signatures and shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyhazard.llm.texts import hash_bytes, hash_ngrams

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: array<bigint>, buckets: array<bigint>>"

# Number of shingles hashed per batch, sized so that the intermediate products fit in the CPU cache.
_TILE_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) with a configurable similarity threshold and accuracy.

    Two texts are similar if the Jaccard similarity of their shingle sets (n-grams of ``shingle_words`` words) is at
    least ``threshold``. Banding and the signature filter are each tuned to a false negative rate of at most
    ``miss_chance`` for pairs exactly at the threshold. The rate drops sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    miss_chance: float = 5e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if (
            self.n_hashes % 64
            or (1 - self.threshold) ** self.n_hashes > self.miss_chance
        ):
            raise ValueError(
                "n_hashes must be a multiple of 64 that is large enough for miss_chance"
            )

    @cached_property
    def band_rows(self) -> int:
        """Rows per LSH band: the maximum that ``miss_chance`` allows, since longer bands give fewer false positives."""
        band_sizes = range(1, self.n_hashes + 1)
        return max(
            n
            for n in band_sizes
            if (1 - self.threshold**n) ** (self.n_hashes // n) <= self.miss_chance
        )

    @cached_property
    def max_differences(self) -> int:
        """Maximum Hamming distance, in hash positions, allowed between the signatures of similar texts."""
        n, p = self.n_hashes, 0.75 * (1 - self.threshold)
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            (
                k
                for k, probability in enumerate(cdf)
                if 1 - probability <= self.miss_chance
            ),
            n,
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return hash_bytes(
            [b"minhash %d" % index for index in range(3 * self.n_hashes)]
        ).reshape(3, -1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Lowercasing and whitespace splitting are ASCII-only. A text with fewer words than a shingle yields one shingle.
        """
        word_hashes = hash_bytes(text.lower().split())
        ngram_hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes))).view(
                np.int64
            )
        )
        return np.concatenate(
            [ngram_hashes[:1], ngram_hashes[1:][ngram_hashes[1:] != ngram_hashes[:-1]]]
        )

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value of each hash function, using multiply-add-shift universal hashing."""
        multipliers, offsets, _ = self._coefficients
        keys = shingles.view(np.uint64) >> 32
        min_hashes = np.full(self.n_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _TILE_SIZE):
            hashes = keys[start : start + _TILE_SIZE, None] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes >> 32

    def sketch(self, text: bytes) -> tuple:
        """Return a text's shingle count, shingle set digest, signature, and LSH bucket for each band.

        The signature stores the two low bits of each MinHash value as two bit planes. An empty set has no buckets.
        """
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        min_hashes = self.minima(shingles)
        signature = np.packbits(
            np.concatenate([min_hashes & 1, min_hashes & 2]) > 0
        ).view(np.int64)
        band_terms = (min_hashes * self._coefficients[2])[
            : self.n_hashes - self.n_hashes % self.band_rows
        ]
        buckets = band_terms.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return len(shingles), xxh3_128_digest(shingles.tobytes()), signature, buckets

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures are close enough to justify an exact comparison of their shingle sets."""
        words_per_plane = self.n_hashes // 64
        xor_words = [
            left[word].bitwiseXOR(right[word]) for word in range(2 * words_per_plane)
        ]
        distance = sum(
            F.bit_count(low.bitwiseOR(high))
            for low, high in zip(xor_words, xor_words[words_per_plane:])
        )
        return distance <= self.max_differences

    def enough_in_common(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check the Jaccard threshold, using integer arithmetic so that pairs exactly at the threshold match."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (denominator + numerator) * overlap.cast("long") >= numerator * (
            left_size.cast("long") + right_size
        )
