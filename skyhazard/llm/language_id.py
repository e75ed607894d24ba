"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar (+1/-1) vector. A trigram vector binds (multiplies) its letter vectors, each rotated
by its position. A text vector bundles (sums) its trigram vectors, and a language prototype bundles its text vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.texts import (
    CODE_POINT_BITS,
    iter_blocks,
    code_points,
    map_blocks,
    encode_utf8,
)

UNDETERMINED = "und"
# Capped because the prototypes are sent to every task.
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
# Number of trigram vectors held in memory at a time.
_TILE_SIZE = 1024

# Distinct trigrams, each packed into one integer, and their weights.
TrigramProfile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the nearest language and its cosine similarity for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        profiles = [trigram_profile(text) for text in texts]
        similarities = (
            _l2_normalise(bundle(profiles, self.prototypes.shape[1]))
            @ self.prototypes.T
        )
        best_matches = zip(
            similarities.round(12).argmax(axis=1),
            similarities.max(axis=1).clip(0, 1).round(9),
        )
        return [
            (self.languages[index], score) if len(trigrams) else (UNDETERMINED, 0.0)
            for (trigrams, _), (index, score) in zip(profiles, best_matches)
        ]


def fit_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing its text vectors. Rows with a null language or no letters are ignored.

    Each task emits one integer partial sum per language, so the result is independent of partitioning.
    Duplicate rows are counted each time.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for block in iter_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    merged_profile = _merge_profiles(
                        [trigram_profile(text) for text in block]
                    )
                    sums[language] = sums.get(language, 0) + bundle(
                        [merged_profile], dimensions
                    )[0].astype(np.int64)
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch(
                    {
                        "lang": [language] * dimensions,
                        "axis": np.arange(dimensions),
                        "value": total,
                    }
                )

    labelled = docs.select(
        docs["lang"].cast("string"), encode_utf8(docs["text"]).alias("text")
    ).dropna(subset="lang")
    prototypes = (
        labelled.mapInArrow(sum_partition, "lang string, axis long, value long")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in prototypes], float).reshape(
        -1, dimensions
    )
    return LanguageModel(tuple(row.lang for row in prototypes), _l2_normalise(vectors))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in sorted order. Each prediction depends only on the row's full text.
    """
    prediction = map_blocks(
        docs["text"], model.predict, "struct<language: string, score: double>"
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def trigram_profile(text: bytes) -> TrigramProfile:
    """Extract weighted trigrams from the lowercased text, collapsing each run of non-letters to one space.

    Each weight is the rounded square root of the count, so that a few repeated words do not dominate the profile.
    """
    codes = code_points(text)
    is_letter = np.char.isalpha(codes.view("U1"))
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    letters = np.where(is_letter, codes, _SPACE)[keep_mask].astype(np.int64)
    packed = (
        letters[:-2] << 2 * CODE_POINT_BITS
        | letters[1:-1] << CODE_POINT_BITS
        | letters[2:]
    )
    trigrams, counts = np.unique(packed, return_counts=True)
    return trigrams, np.sqrt(counts).round()


def bundle(profiles: Sequence[TrigramProfile], dimensions: int) -> np.ndarray:
    """Compute the weighted sum of trigram vectors, with one row per profile."""
    profile_ids = np.repeat(
        np.arange(len(profiles)), [len(trigrams) for trigrams, _ in profiles]
    )
    trigrams, weights = map(np.concatenate, zip(*profiles))
    vocabulary, columns = np.unique(trigrams, return_inverse=True)
    tile_ids = (columns // _TILE_SIZE).astype(np.uint16)
    indices_by_tile = np.split(
        np.argsort(tile_ids, kind="stable"), np.cumsum(np.bincount(tile_ids))
    )
    vectors = np.zeros((len(profiles), dimensions))
    for start, indices in zip(range(0, len(vocabulary), _TILE_SIZE), indices_by_tile):
        tile_vectors = trigram_vectors(
            vocabulary[start : start + _TILE_SIZE], dimensions
        )
        tile_weights = np.zeros((len(profiles), len(tile_vectors)), np.float32)
        tile_weights[profile_ids[indices], columns[indices] - start] = weights[indices]
        vectors += tile_weights @ tile_vectors
    return vectors


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Multiply each trigram's letter vectors element-wise, rotating the first by two and the second by one."""
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for rotation in range(3):
        letters = (trigrams >> rotation * CODE_POINT_BITS) % 2**CODE_POINT_BITS
        codes, inverse = np.unique(letters, return_inverse=True)
        vectors *= np.roll(letter_vectors(codes, dimensions), rotation, axis=1)[inverse]
    return vectors.astype(np.float32)


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a random bipolar vector seeded by each code point, so no shared alphabet is needed."""
    random_bytes = b"".join(
        shake_128(b"%d" % code).digest(-(-dimensions // 8)) for code in codes
    )
    bits = np.unpackbits(
        np.frombuffer(random_bytes, np.uint8).reshape(len(codes), -1),
        axis=1,
        count=dimensions,
    )
    return 1 - 2 * bits.view(np.int8)


def _merge_profiles(profiles: Sequence[TrigramProfile]) -> TrigramProfile:
    trigrams, weights = map(np.concatenate, zip(*profiles))
    vocabulary, inverse = np.unique(trigrams, return_inverse=True)
    return vocabulary, np.bincount(inverse, weights)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
