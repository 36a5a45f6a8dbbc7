"""Find repeated substrings in a block of byte strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is filled in order of increasing value by extending intervals
backwards one symbol at a time (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the minimum
repeat length: adjacent suffixes that are still unresolved share a prefix at least that long.
"""

import numpy as np

from dealwright.llm.batches import Texts, is_run_start, expand_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS
_SYMBOL_BITS = 9
_TERMINATOR = 256


def find_repeated_windows(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of positions whose next ``length`` bytes also occur elsewhere in the texts.

    Returns each run's text index, start offset within that text and number of positions.
    """
    symbols = np.insert(texts.codes.astype(np.uint16), texts.borders[1:], _TERMINATOR)
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols")
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    is_repeated = np.zeros(len(symbols), dtype=bool)
    is_repeated[suffix_array] = np.maximum(lcp[:-1], lcp[1:]) >= length
    offsets = texts.borders + np.arange(len(texts) + 1)
    is_repeated &= np.arange(len(symbols)) + length < np.repeat(
        offsets[1:], np.diff(offsets)
    )
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return text_indices, starts - offsets[text_indices], ends - starts


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation start offsets sorted on at least ``depth`` symbols, using prefix doubling."""
    positions = np.arange(len(symbols))
    keys, prefix_length = symbols.astype(np.int64), 1
    while 2 * prefix_length * _SYMBOL_BITS <= 2 * _POSITION_BITS:
        keys = keys << prefix_length * _SYMBOL_BITS | np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length
    while True:
        sorted_keys = np.sort(keys << _POSITION_BITS | positions)
        suffix_array = sorted_keys & (MAX_SYMBOLS - 1)
        is_new_rank = is_run_start(sorted_keys >> _POSITION_BITS)
        if prefix_length >= depth or is_new_rank.all():
            return suffix_array
        keys[suffix_array] = np.cumsum(is_new_rank) - 1
        keys = keys << _POSITION_BITS | np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from a BWT, with values capped at ``max_lcp``.

    Entry ``i`` is the common prefix length of rows ``i - 1`` and ``i``; both end entries are 0.

    Each iteration's queue holds the row intervals of substrings of the same length. Prepending a
    symbol to each gives the next iteration's intervals. An interval that ends at an unvisited
    boundary sets that boundary's LCP value, and only those intervals need to be extended further.
    """
    num_symbols = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    first_column = bwt[sort_order]
    last_to_first = np.empty(num_symbols, dtype=np.int64)
    last_to_first[sort_order] = np.arange(num_symbols)

    lcp = np.full(num_symbols + 1, max_lcp, dtype=np.int32)
    lcp[[0, num_symbols]] = 0
    starts = np.array([0])
    sizes = np.array([num_symbols])
    for prefix_length in range(max_lcp):
        extended_rows = last_to_first[expand_ranges(starts, sizes)]
        packed_keys = np.sort(
            extended_rows << _POSITION_BITS | np.repeat(starts, sizes)
        )
        rows = packed_keys >> _POSITION_BITS
        parents = packed_keys & (MAX_SYMBOLS - 1)
        child_starts = np.flatnonzero(
            is_run_start(parents) | is_run_start(first_column[rows])
        )
        starts = rows[child_starts]
        sizes = np.diff(child_starts, append=len(rows))
        is_unvisited = lcp[starts + sizes] == max_lcp
        starts = starts[is_unvisited]
        sizes = sizes[is_unvisited]
        if not len(starts):
            break
        lcp[starts + sizes] = prefix_length
    return lcp
