"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for string collections.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (WABI 2012). Each row represents one suffix in sorted order. The BWT stores the
symbol preceding the suffix, and the LCP array stores the length of its longest common prefix with
the previous row. Each iteration extends every string one symbol to the left, inserting one row per
string. Suffixes are never compared: a new row's position and LCP are derived from symbol counts and
range minima over the two arrays. Both arrays are stored in files that each iteration reads and
rewrites sequentially, one block at a time.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem


@dataclass(frozen=True)
class CollectionIndex:
    """Index of the sorted suffixes of a string collection. Ties keep the input string order.

    Attributes:
        transform: The symbol preceding each row's suffix, or -1 if the suffix is a full string.
        prefixes: The capped LCP length between each row and the previous row.
        first_rows: The row of each string's full-length suffix.
    """

    transform: np.ndarray
    prefixes: np.ndarray
    first_rows: np.ndarray

    def longest_matches(self, num_offsets: int) -> np.ndarray:
        """Return the longest repeat length at the first ``num_offsets`` offsets of each string.

        Values past the end of a string are undefined.
        """
        max_neighbour_lcp = np.maximum(self.prefixes, np.roll(self.prefixes, -1))
        next_suffix_rows = _counting_argsort(self.transform)
        matches = np.empty((num_offsets, len(self.first_rows)), self.prefixes.dtype)
        rows = self.first_rows
        for offset in range(num_offsets):
            matches[offset] = max_neighbour_lcp[rows]
            rows = next_suffix_rows[rows]
        return matches.T


def build_index(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    max_lcp: int,
    file_system: FileSystem,
    folder: str,
    block_rows: int = 1 << 18,
) -> CollectionIndex:
    """Index strings stored in an array of small unsigned integers, ordered longest first.

    LCP values are capped at ``max_lcp``. Temporary files are written to a new subfolder of
    ``folder``, which is deleted afterwards.
    """
    temp_dir = f"{folder}/{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        bwt_file = _ArrayFile(file_system, f"{temp_dir}/transform", data.dtype)
        lcp_file = _ArrayFile(
            file_system, f"{temp_dir}/prefixes", np.min_scalar_type(max_lcp)
        )
        alphabet = np.arange(int(data.max()) + 1, dtype=data.dtype)
        empty = np.zeros(0, np.int64)
        updates = _Growth(empty, empty, empty, empty)
        for column in range(lengths[0], -1, -1):
            updates = updates.below_empty_suffixes(np.count_nonzero(lengths >= column))
            symbols = data[starts[updates.strings] + column - 1]
            scanner = _BlockScanner(alphabet, max_lcp)
            _insert_column(bwt_file, lcp_file, updates, symbols, scanner, block_rows)
            if column:
                updates = scanner.growth()
        first_rows = updates.rows[np.argsort(updates.strings)]
        bwt = bwt_file.read_all().astype(np.int16)
        bwt[first_rows] = -1
        return CollectionIndex(bwt, lcp_file.read_all(), first_rows)
    finally:
        file_system.delete_dir(temp_dir)


@dataclass(frozen=True)
class _Growth:
    """One iteration's updates: ``rows`` to insert for ``strings``, and new LCP ``values``."""

    rows: np.ndarray
    strings: np.ndarray
    patched_rows: np.ndarray
    values: np.ndarray

    def below_empty_suffixes(self, num_active: int) -> "_Growth":
        """Shift rows past the empty suffixes of ``num_active`` strings, adding any new strings."""
        new_string_ids = np.arange(len(self.strings), num_active)
        return _Growth(
            np.concatenate([new_string_ids, self.rows + num_active]),
            np.concatenate([new_string_ids, self.strings]),
            self.patched_rows + num_active,
            self.values,
        )


class _ArrayFile:
    """File-backed array. A ``with`` block streams the current version and writes the next."""

    def __init__(self, file_system: FileSystem, stem: str, dtype: np.dtype):
        self._file_system = file_system
        self._stem = stem
        self._dtype = dtype
        self._version = 0
        self.length = 0
        file_system.open_output_stream(self._path(0)).close()

    def __enter__(self) -> None:
        self._old = self._file_system.open_input_stream(self._path(self._version))
        self._new = self._file_system.open_output_stream(self._path(self._version + 1))
        self.length = 0

    def __exit__(self, *exc_info) -> None:
        self._old.close()
        self._new.close()
        self._file_system.delete_file(self._path(self._version))
        self._version += 1

    def read_into(self, is_existing: np.ndarray, count: int) -> np.ndarray:
        """Read the next ``count`` values into the ``is_existing`` positions of a zeroed block."""
        block = np.zeros(len(is_existing), self._dtype)
        block[is_existing] = np.frombuffer(
            self._old.read(count * self._dtype.itemsize), self._dtype
        )
        return block

    def write(self, block: np.ndarray) -> None:
        self._new.write(block)
        self.length += len(block)

    def read_all(self) -> np.ndarray:
        with self._file_system.open_input_stream(self._path(self._version)) as stream:
            return np.frombuffer(stream.read(), self._dtype)

    def _path(self, version: int) -> str:
        return f"{self._stem}-{version}"


class _BlockScanner:
    """Computes the next iteration's updates from the blocks written in the current one.

    By the LF mapping, the n-th row with BWT symbol ``c`` maps to the n-th row starting with ``c``.
    That row's LCP is one plus the minimum LCP since the previous ``c``, or 0 if there was none.
    """

    def __init__(self, alphabet: np.ndarray, max_lcp: int):
        self._alphabet, self._cap = alphabet, max_lcp
        self._seen = np.zeros(len(alphabet), np.int64)
        self._least_since = np.full(len(alphabet), -1)
        self._notes = []

    def add(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        new_rows: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Process a block whose ``new_rows`` hold the longest suffixes of ``string_ids``."""
        symbol_order = _counting_argsort(symbols)
        stops = np.searchsorted(symbols, self._alphabet, "right", symbol_order)
        starts = np.append(0, stops[:-1])
        present_symbols = np.flatnonzero(stops > starts)

        # The LCP changes at an inserted row and at its successor, which may be in a later block.
        is_new = np.zeros(len(symbols), bool)
        is_new[new_rows] = True
        new_positions = np.flatnonzero(is_new.take(symbol_order, mode="clip"))
        needs_update = np.zeros(len(symbols) + 1, bool)
        needs_update[new_positions] = needs_update[new_positions + 1] = needs_update[
            starts
        ] = True
        positions = np.flatnonzero(needs_update[:-1])
        rows = symbol_order[positions]
        row_symbols = symbols[rows]
        ranks = positions - starts[row_symbols]
        min_lcp = _range_minima(
            lcp, np.where(ranks > 0, symbol_order[positions - 1] + 1, 0), rows + 1
        )
        min_lcp[ranks == 0] = np.minimum(
            min_lcp[ranks == 0], self._least_since[present_symbols]
        )
        row_string_ids = np.full(len(positions), -1)
        row_string_ids[is_new[rows]] = string_ids[_counting_argsort(symbols[new_rows])]
        self._notes.append(
            (row_symbols, self._seen[row_symbols] + ranks, min_lcp, row_string_ids)
        )

        self._seen += stops - starts
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        tail_starts = symbol_order[stops[present_symbols] - 1] + 1
        self._least_since[present_symbols] = _range_minima(lcp, tail_starts, len(lcp))

    def growth(self) -> _Growth:
        """Return the next iteration's updates, with rows relative to the first non-empty suffix."""
        columns = [np.concatenate(column) for column in zip(*self._notes)]
        order = _counting_argsort(columns[0])
        symbols, ranks, min_lcp, string_ids = (column[order] for column in columns)
        rows = (np.cumsum(self._seen) - self._seen)[symbols] + ranks
        is_new = string_ids >= 0
        return _Growth(
            rows[is_new], string_ids[is_new], rows, np.minimum(min_lcp + 1, self._cap)
        )


def _insert_column(
    bwt_file: _ArrayFile,
    lcp_file: _ArrayFile,
    updates: _Growth,
    symbols: np.ndarray,
    scanner: _BlockScanner,
    block_rows: int,
) -> None:
    """Rewrite both files with one new row per string, passing each block to ``scanner``."""
    total_rows = bwt_file.length + len(updates.rows)
    with bwt_file, lcp_file:
        for start in range(0, total_rows, block_rows):
            stop = min(start + block_rows, total_rows)
            insert_slice = slice(*np.searchsorted(updates.rows, (start, stop)))
            patch_slice = slice(*np.searchsorted(updates.patched_rows, (start, stop)))
            new_rows = updates.rows[insert_slice] - start
            is_existing = np.ones(stop - start, bool)
            is_existing[new_rows] = False

            block_symbols = bwt_file.read_into(
                is_existing, len(is_existing) - len(new_rows)
            )
            block_symbols[new_rows] = symbols[insert_slice]
            block_lcp = lcp_file.read_into(
                is_existing, len(is_existing) - len(new_rows)
            )
            block_lcp[updates.patched_rows[patch_slice] - start] = updates.values[
                patch_slice
            ]

            bwt_file.write(block_symbols)
            lcp_file.write(block_lcp)
            scanner.add(
                block_symbols, block_lcp, new_rows, updates.strings[insert_slice]
            )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return each range's minimum. An empty range at the array's end gives the dtype's maximum."""
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # reduceat also reduces the gaps between ranges; descending order makes those gaps empty.
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts, stops
    return np.minimum.reduceat(padded, bounds.ravel())[-2::-2].astype(np.int64)


def _counting_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of small integers, using counting sort."""
    return pc.array_sort_indices(pa.array(values)).to_numpy().view(np.int64)
