"""NumPy kernels for suffix array deduplication. A *window* is a fixed-length byte prefix of a suffix."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from skyhazard.llm.texts import hash_bytes

# Stop appending same-anchor runs to a chunk once it has this many windows.
MAX_PIECE_WINDOWS = 512

# Number of windows hashed or compared per batch when processing a long text.
_STRIDE = 2**15
_BYTE_HASHES = hash_bytes([bytes([byte]) for byte in range(256)]).astype(np.uint32)


def split_by_minimiser(text: bytes, window_size: int, anchor_bytes: int) -> list[list]:
    """Split a text's windows into chunks, returned as ``[anchor, start, end, periodic, digest]``.

    A window's anchor is the hash of its minimiser: the leftmost substring of length ``anchor_bytes`` with the lowest
    rolling hash. Identical windows therefore share an anchor. A chunk spans consecutive windows with the same anchor.
    It can contain a duplicate window only if its minimiser occurs twice, in which case it is marked ``periodic``.
    """
    chunks: list[list] = []
    for start, stop, minimiser_pos in _minimiser_runs(text, window_size, anchor_bytes):
        anchor = (
            xxh3_64_intdigest(text[minimiser_pos : minimiser_pos + anchor_bytes]) >> 1
        )
        if (
            chunks
            and chunks[-1][0] == anchor
            and start - chunks[-1][1] < MAX_PIECE_WINDOWS
        ):
            chunks[-1][2:] = stop + window_size - 1, True
        else:
            chunks.append([anchor, start, stop + window_size - 1, False])
    for chunk in chunks:
        chunk.append(xxh3_128_digest(text[chunk[1] : chunk[2]]))
    return chunks


def find_repeated_runs(
    chunks: Sequence[bytes], window_size: int, keep_first: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index and start and end offsets of each run of duplicate windows. Chunks must be in corpus order.

    A window is a duplicate if its longest previous factor covers it. The first occurrence is the source of the second.
    """
    sizes = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(sizes) - sizes
    chunk_ids = np.repeat(np.arange(len(chunks)), sizes - window_size + 1)
    positions = np.arange(len(chunk_ids)) + chunk_ids * (window_size - 1)
    suffixes = sliding_window_view(
        np.frombuffer(b"".join(chunks), np.uint8), window_size
    )[positions]

    factors, sources = longest_previous_factors(suffixes)
    is_duplicate = factors == window_size
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True

    positions = positions[is_duplicate]
    chunk_ids = chunk_ids[is_duplicate]
    is_run_start = np.diff(positions, prepend=-2) != 1
    is_run_end = np.diff(positions, append=-2) != 1
    offsets = chunk_starts[chunk_ids[is_run_start]]
    return (
        chunk_ids[is_run_start],
        positions[is_run_start] - offsets,
        positions[is_run_end] + window_size - offsets,
    )


def longest_previous_factors(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's longest common prefix (LCP) length with any earlier row, and that row's index.

    Only the nearest earlier row on each side in sorted order needs checking (Crochemore and Ilie, 2008).
    """
    order = suffix_array(suffixes)
    factors = np.zeros(len(order), np.int64)
    sources = np.full(len(order), -1)
    for scan_order in (order, order[::-1]):
        nearest = previous_smaller(scan_order)
        rows = scan_order[nearest >= 0]
        earlier_rows = scan_order[nearest[nearest >= 0]]
        lcp = _common_prefix_lengths(suffixes, rows, earlier_rows)
        is_longer = lcp > factors[rows]
        factors[rows[is_longer]], sources[rows[is_longer]] = (
            lcp[is_longer],
            earlier_rows[is_longer],
        )
    return factors, sources


def suffix_array(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the byte rows lexicographically."""
    return np.argsort(
        suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable"
    ).astype(np.int32)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or -1 if there is none.

    Uses vectorised binary lifting over a sparse table, skipping ranges whose minimum is not smaller.
    """
    sparse_table = [np.concatenate([[-1], values], dtype=values.dtype)]
    while 2 * (span := 2 ** (len(sparse_table) - 1)) <= len(values):
        prev_level = sparse_table[-1]
        sparse_table.append(
            np.concatenate(
                [prev_level[:span], np.minimum(prev_level[span:], prev_level[:-span])]
            )
        )
    cursor = np.arange(len(values))
    for level, range_minima in reversed(list(enumerate(sparse_table))):
        cursor -= (range_minima[cursor] >= values) << level
    return cursor - 1


def _common_prefix_lengths(
    suffixes: np.ndarray, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    lengths = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _STRIDE):
        batch = slice(start, start + _STRIDE)
        mismatches = suffixes[rows[batch]] != suffixes[other_rows[batch]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[batch] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, suffixes.shape[1]
        )
    return lengths


def _minimiser_runs(
    text: bytes, window_size: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, stop and minimiser position of each run of windows that share a minimiser."""
    n_candidates = window_size - anchor_bytes + 1
    for offset in range(0, len(text) - window_size + 1, _STRIDE):
        hashes = _BYTE_HASHES.take(
            np.frombuffer(text[offset : offset + _STRIDE + window_size - 1], np.uint8)
        )
        hashes = _rolling_reduce(
            hashes,
            anchor_bytes,
            lambda left, right: (left ^ left >> 15) * np.uint32(0x2C1B3C6D) + right,
        )
        minima = _rolling_reduce(hashes, n_candidates, np.minimum)
        change_points = (
            np.flatnonzero(
                (minima[1:] != minima[:-1]) | (hashes[: len(minima) - 1] == minima[:-1])
            )
            + 1
        )
        bounds = np.concatenate([[0], change_points, [len(minima)]])
        minimiser_positions = bounds[:-1] + sliding_window_view(hashes, n_candidates)[
            bounds[:-1]
        ].argmin(axis=1)
        bounds = (bounds + offset).tolist()
        yield from zip(bounds, bounds[1:], (minimiser_positions + offset).tolist())


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span that each element covers."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
