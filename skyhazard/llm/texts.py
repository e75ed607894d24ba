"""Helpers for applying NumPy kernels to text columns, and the hash functions those kernels share."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Approximate input limits per kernel call, to bound memory use. A longer text is still processed whole.
BLOCK_BYTES = 2**20
BLOCK_TEXTS = 1024

CODE_POINT_BITS = 21

# The multipliers of the SplitMix64 generator.
_MIXING_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused memory afterwards, since the Python worker may idle while the executor is busy."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive blocks of texts from an Arrow array, limited by byte size and text count."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= block_bytes or len(block) == BLOCK_TEXTS:
            yield block
            block, size = [], 0
    if block:
        yield block


def map_blocks(
    text: Column, kernel: Callable[[list[bytes]], Sequence], result_type: str
) -> Column:
    """Apply a kernel that takes a block of UTF-8 texts and returns one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @releasing
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch):
                yield pa.array(kernel(block), arrow_type)

    return F.arrow_udf(apply, spark_type)(encode_utf8(text))


def map_texts(
    text: Column, kernel: Callable[[bytes], object], result_type: str
) -> Column:
    """Apply a kernel to each UTF-8 text individually."""
    return map_blocks(
        text, lambda block: [kernel(text_bytes) for text_bytes in block], result_type
    )


def hash_bytes(tokens: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each n-gram of ``length`` consecutive token hashes."""
    ngram_hashes = hashes
    for offset in range(1, length):
        ngram_hashes = _mix_bits(ngram_hashes[:-1]) + hashes[offset:]
    return ngram_hashes


class HashedWords:
    """Case-insensitive hashes of a text's alphanumeric words, computed without allocating a string per word.

    A word's hash is the sum of the hashes of its (position, character) pairs, so any prefix can be hashed too.
    """

    def __init__(self, text: bytes) -> None:
        codes = code_points(text)
        is_alnum = np.char.isalnum(codes.view("U1"))
        boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1])
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._starts = self._lengths.cumsum() - self._lengths
        characters = codes[is_alnum]
        positions = np.arange(len(characters)) - self._starts.repeat(self._lengths)
        self._sums = np.zeros(len(characters) + 1, np.uint64)
        _mix_bits((positions << CODE_POINT_BITS | characters).view(np.uint64)).cumsum(
            out=self._sums[1:]
        )

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_length`` characters."""
        lengths = (
            self._lengths
            if max_length is None
            else np.minimum(self._lengths, max_length)
        )
        return self._sums[self._starts + lengths] - self._sums[self._starts]


def code_points(text: bytes) -> np.ndarray:
    """Return the code points of the case-folded text, padded with a space at each end."""
    return np.frombuffer(
        f" {text.decode(errors='replace').casefold()} ".encode("utf-32-le"), np.uint32
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIXING_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> 31
    return values
