"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and its permuted LCP array."""

import numpy as np

from orecart.llm import arrays

_PENDING = -1
_MIN_LOOKAHEAD = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative ``symbols``. A suffix that is a prefix of another sorts first."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _s_type_mask(symbols)
    is_lms = is_s_type & arrays.changes(is_s_type)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    sa = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    if len(lms_positions) < 2:
        return sa
    sorted_lms = sa[is_lms[sa]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    ranks = _rank_lms_substrings(
        symbols,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[lms_indices] = ranks
        sorted_lms = lms_positions[suffix_array(reduced)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _s_type_mask(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). A run of equal symbols has a single type."""
    starts = np.flatnonzero(arrays.changes(symbols))
    run_symbols = symbols[starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return dense ranks of sorted LMS substrings. The last one in the text is the only one with a length of one."""
    is_new_rank = arrays.changes(lengths)
    tied_indices = np.flatnonzero(~is_new_rank)
    offset = 0
    while len(tied_indices):
        differs = (
            symbols[starts[tied_indices] + offset]
            != symbols[starts[tied_indices - 1] + offset]
        )
        is_new_rank[tied_indices[differs]] = True
        offset += 1
        tied_indices = tied_indices[~differs & (lengths[tied_indices] > offset)]
    ranks = np.cumsum(is_new_rank) - 1
    return ranks.astype(np.min_scalar_type(ranks[-1]))


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """From the leftmost S-type (LMS) suffixes, induce L-type suffixes left to right, then S-type right to left."""
    bucket_sizes = np.bincount(symbols)
    bucket_ends = np.cumsum(bucket_sizes)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    is_l_slot = arrays.prefix_mask(bucket_sizes, l_type_counts)
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that stay empty during the first pass.
    sa = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    _append_to_buckets(
        sa,
        bucket_ends - bucket_sizes + l_type_counts,
        lms_positions,
        symbols[lms_positions],
    )
    bucket_heads = bucket_ends - bucket_sizes
    last_suffix = np.array([len(symbols) - 1])
    _append_to_buckets(sa, bucket_heads, last_suffix, symbols[last_suffix])
    _run_induction_pass(sa, bucket_heads, symbols, ~is_s_type)
    reversed_sa = np.where(is_l_slot, sa, np.int32(_PENDING))[::-1].copy()
    _run_induction_pass(reversed_sa, len(symbols) - bucket_ends, symbols, is_s_type)
    return reversed_sa[::-1]


def _run_induction_pass(
    sa: np.ndarray, bucket_heads: np.ndarray, symbols: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan ``sa`` once, appending each suffix's predecessor to its bucket if ``type_mask`` selects it.

    All entries before the next pending slot are final, so they are processed in one vectorised step.
    """
    predecessor_mask = np.concatenate(([False], type_mask[:-1]))
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(sa):
        chunk = sa[position : position + lookahead]
        min_idx = chunk.argmin()
        ready = chunk[:min_idx] if chunk[min_idx] == _PENDING else chunk
        predecessors = ready[predecessor_mask[ready]] - 1
        first_symbols = symbols[predecessors]
        bucket_order = np.argsort(first_symbols, kind="stable")
        _append_to_buckets(
            sa, bucket_heads, predecessors[bucket_order], first_symbols[bucket_order]
        )
        position = position + len(ready)
        lookahead = 2 * len(ready) + _MIN_LOOKAHEAD


def _append_to_buckets(
    sa: np.ndarray, bucket_heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write ``suffixes`` to the next free slots of their buckets. The input must be sorted by bucket."""
    if len(suffixes):
        bounds = np.concatenate(
            ([0], (buckets[1:] != buckets[:-1]).nonzero()[0] + 1, [len(buckets)])
        )
        unique_buckets = buckets[bounds[:-1]]
        counts = bounds[1:] - bounds[:-1]
        sa[
            np.arange(len(suffixes))
            + (bucket_heads[unique_buckets] - bounds[:-1]).repeat(counts)
        ] = suffixes
        bucket_heads[unique_buckets] += counts


def compute_permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the longest common prefix (LCP) length of each suffix and the one before it in ``sa``.

    A value is reducible if its two suffixes continue the previous position's pair, and is then one less than the
    previous value. Only irreducible values require byte comparisons (Karkkainen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    positions = np.arange(len(data), dtype=np.int32)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[sa[1:]] = sa[:-1]
    words = arrays.sliding_uint64(data)
    match_ends = positions.copy()
    prev_bytes_match = np.roll(data, 1) == data[prev_suffix - 1]
    starts = np.flatnonzero(arrays.changes(prev_suffix - positions) | ~prev_bytes_match)
    left, right = starts, prev_suffix[starts]
    while len(starts):
        diff_bits = words[left] ^ words[right]
        match_lengths = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left, right),
        )
        match_ends[starts] = left + match_lengths
        is_full_match = match_lengths == 8
        starts = starts[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - positions
