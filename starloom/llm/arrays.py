"""Small numpy routines that the operators' tasks share."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one-to-one, so that similar inputs give unrelated outputs."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``limit``; a larger item stands alone."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(totals):
        reach = limit + (totals[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(totals, reach, "right")))
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List every member of some integer ranges: the number of its range, and its value."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return owners, np.arange(len(owners)) + shifts[owners]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where a run of rows that are equal in all ``columns`` begins."""
    opens = np.arange(len(columns[0])) == 0
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Repack batches sorted by a number ``key`` into tables that split no group.

    Each table comes with the sizes of its groups, and exceeds ``rows`` only if it is one group.
    """
    waiting = []
    for batch in batches:
        table = pa.concat_tables([*(held for held, _ in waiting), pa.table(batch)])
        borders = np.append(
            find_run_starts(*(table[name].to_numpy() for name in key)), len(table)
        )
        sizes = np.diff(borders)
        packed = [
            (table[borders[run.start] : borders[run.stop]], sizes[run])
            for run in batch_by_size(sizes, rows)
        ]
        yield from packed[:-1]
        waiting = packed[-1:]
    yield from waiting


class HashSet:
    """Sorted 64-bit hashes, with a bitmap that turns most strangers away before any search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        bits = min(max(len(self.hashes).bit_length() + 5, 10), 26)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a member, and the number of each such member."""
        places = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        members = np.searchsorted(self.hashes, hashes[places]).clip(max=len(self) - 1)
        found = self.hashes[members] == hashes[places]
        return places[found], members[found]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Turn log-odds of any size into probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
