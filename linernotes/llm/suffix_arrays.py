"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting",
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (both 2009).
"""

import numpy as np

_EMPTY_SLOT = -1
_MAX_BLOCK = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, 0))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of two or more symbols that end in a unique 0 sentinel."""
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    suffix_array = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    sorted_lms = suffix_array[is_lms[suffix_array]]
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    limits = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
    is_new_substring = (
        _compute_lcp_lengths(symbols, sorted_lms[:-1], sorted_lms[1:], limits)
        < lengths[1:]
    )
    if not is_new_substring.all():
        reduced_symbols = np.zeros(len(sorted_lms), np.int64)
        reduced_symbols[lms_indices[1:]] = np.cumsum(is_new_substring)
        sorted_lms = lms_positions[_sort_suffixes(reduced_symbols)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes (smaller than the next). The last suffix is S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from `sorted_lms`, then of S-type suffixes from those."""
    bucket_sizes = np.bincount(symbols)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it is a safe placeholder for the non-LMS S-type suffixes.
    suffix_array = np.where(is_s_slot, 0, _EMPTY_SLOT)
    keys = symbols[sorted_lms]
    suffix_array[
        (bucket_ends - s_type_counts)[keys] + _positions_within_groups(keys)
    ] = sorted_lms
    _scan(
        suffix_array,
        bucket_ends - bucket_sizes,
        symbols,
        np.append(False, ~is_s_type[:-1]),
    )
    suffix_array[1:][is_s_slot[1:]] = _EMPTY_SLOT
    _scan(
        suffix_array[::-1],
        len(symbols) - bucket_ends,
        symbols,
        np.append(False, is_s_type[:-1]),
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    symbols: np.ndarray,
    induces: np.ndarray,
) -> None:
    """Scan left to right, inserting each inducing suffix's predecessor at the head of its bucket.

    All suffixes up to the next empty slot are processed in one vectorized step.
    """
    pos, block_size = 0, _MAX_BLOCK
    while pos < len(suffix_array):
        block = suffix_array[pos : pos + block_size]
        min_index = block.argmin()
        if block[min_index] == _EMPTY_SLOT:
            block = block[:min_index]
        pos = pos + len(block)
        block_size = min(4 * len(block) + 256, _MAX_BLOCK)
        induced = block[induces[block]] - 1
        if len(induced):
            induced = induced[symbols[induced].argsort(kind="stable")]
            keys = symbols[induced].astype(np.intp)
            suffix_array[bucket_heads[keys] + _positions_within_groups(keys)] = induced
            np.add.at(bucket_heads, keys, 1)


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    positions = np.arange(len(sorted_keys))
    positions[1:] -= np.maximum.accumulate(
        positions[1:] * (sorted_keys[1:] != sorted_keys[:-1])
    )
    return positions


def _compute_lcp_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at its limit."""
    lengths = np.zeros(len(left), np.int64)
    active, length = np.flatnonzero(limits > 0), 0
    while len(active):
        shifted = symbols[length:]
        active = active[shifted[left[active]] == shifted[right[active]]]
        length += 1
        lengths[active] = length
        active = active[limits[active] > length]
    return lengths


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than the
    value at the previous text position. Only irreducible values are computed by comparison.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (data[:-1] == data[predecessors[1:] - 1]) & (
        predecessors[1:] > 0
    )
    starts = np.flatnonzero(~is_reducible)
    predecessor_starts = predecessors[starts]
    match_ends = np.zeros(size, np.int64)
    limits = size - np.maximum(starts, predecessor_starts)
    match_ends[starts] = starts + _compute_lcp_lengths(
        data, starts, predecessor_starts, limits
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)
