"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for a single shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix is *S-type* if it is
smaller than the next suffix and *L-type* if larger. An *LMS* (leftmost S-type) suffix is an S-type that follows an L-type.
"""

from __future__ import annotations

import numpy as np

from vaultloom.llm.texts import lengths_to_offsets, concat_ranges, run_starts

_UNFILLED = -1
_PAIR_BATCH_SIZE = 2**16
_WAVE_BITS = 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order. ``symbols`` must be non-negative."""
    if len(symbols) < 2:
        return np.zeros(len(symbols), np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    if len(lms_positions) > 1:
        initial_order = _induced_sort(
            symbols,
            is_s_type,
            lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
        )
        sorted_lms = initial_order.compress(is_lms.take(initial_order))
        ranks = np.empty(len(symbols), np.int32)
        ranks[sorted_lms] = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
        max_rank = ranks[sorted_lms[-1]]
        if max_rank == len(lms_positions) - 1:
            lms_positions = sorted_lms
        else:
            lms_positions = lms_positions[
                suffix_array(ranks[lms_positions].astype(np.min_scalar_type(max_rank)))
            ]
    return _induced_sort(symbols, is_s_type, lms_positions)


def permuted_lcp(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, return the common prefix length of its suffix and the preceding suffix in ``order``.

    If both suffixes are preceded by the same symbol, the value is the previous position's value minus one. Only the
    remaining, irreducible values are computed by comparing symbols.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[order] = np.append(size, order[:-1])
    is_reducible = (
        np.append(False, symbols[:-1] == symbols[prev_suffix[1:] - 1])
        & (prev_suffix > 0)
        & (prev_suffix < size)
    )
    positions = np.flatnonzero(~is_reducible)
    predecessors = prev_suffix[positions]
    ends = np.zeros(size, np.int64)
    ends[positions] = positions + _common_prefix_lengths(
        symbols, positions, predecessors, size - np.maximum(positions, predecessors)
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols is determined by the next symbol."""
    starts = run_starts(symbols)
    run_symbols = symbols[starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(starts, append=len(symbols)),
    )


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the ``sorted_lms`` suffixes in their buckets and induce the order of all other suffixes."""
    size, counts = len(symbols), np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(counts)
    l_type_counts = np.bincount(symbols.compress(~is_s_type), minlength=len(counts))
    lms_counts = np.bincount(symbols[sorted_lms], minlength=len(counts))
    slot_counts = np.column_stack((l_type_counts, counts - l_type_counts)).ravel()
    is_l_type_slot = np.repeat(np.tile([True, False], len(counts)), slot_counts)

    # Suffix 0 induces nothing, so it serves as a placeholder in slots that the scan should skip.
    order = np.where(is_l_type_slot, np.int32(_UNFILLED), np.int32(0))
    order[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = sorted_lms
    # The last suffix is induced by the empty suffix, which sorts first.
    heads = bucket_offsets[:-1].copy()
    order[heads[symbols[-1]]] = size - 1
    heads[symbols[-1]] += 1
    _induction_pass(order, heads, symbols, np.append(False, ~is_s_type[:-1]))
    reversed_order = np.where(is_l_type_slot, order, np.int32(_UNFILLED))[::-1].copy()
    _induction_pass(
        reversed_order,
        size - bucket_offsets[1:],
        symbols,
        np.append(False, is_s_type[:-1]),
    )
    return reversed_order[::-1].copy()


def _induction_pass(
    order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, induce_mask: np.ndarray
) -> None:
    """Scan ``order`` once. For each suffix i set in ``induce_mask``, place suffix i - 1 at the head of its bucket.

    All slots before the next unfilled one are final, so they are processed as one vectorized batch.
    """
    cursor = 0
    window_size = 64
    index_range = np.arange(2**_WAVE_BITS)
    while cursor < len(order):
        window = order[cursor : cursor + window_size]
        min_index = window.argmin()
        batch = window[:min_index] if window[min_index] == _UNFILLED else window
        cursor = cursor + len(batch)
        window_size = min(4 * len(batch) + 64, len(index_range))
        induced = batch.compress(induce_mask.take(batch)) - 1
        # Sorting packed (symbol, index) keys is by far the fastest way to get a stable sort.
        indices = index_range[: len(induced)]
        sort_keys = (
            np.left_shift(symbols.take(induced), _WAVE_BITS, dtype=np.int64) | indices
        )
        sort_keys.sort()
        buckets = sort_keys >> _WAVE_BITS
        slots = (
            heads.take(buckets)
            + indices
            - np.maximum.accumulate(indices * (buckets != buckets.take(indices - 1)))
        )
        order[slots] = induced.take(sort_keys & (len(index_range) - 1))
        heads[buckets] = slots + 1


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of the sorted LMS substrings, each of which spans one LMS position to the next."""
    lengths = np.zeros(len(symbols), np.int32)
    # The last substring extends to the end of the text and is always unique, so its length stays 0.
    lengths[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = lengths[sorted_lms]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    differs = np.ones(len(sorted_lms) - 1, bool)
    differs[candidates] = (
        _common_prefix_lengths(
            symbols,
            sorted_lms[candidates],
            sorted_lms[candidates + 1],
            lengths[candidates],
        )
        < lengths[candidates]
    )
    return lengths_to_offsets(differs)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each position pair's common prefix length, capped at ``max_lengths``. Compares eight bytes at a time."""
    width = symbols.itemsize
    padded = np.append(symbols, np.zeros(8, symbols.dtype))
    blocks = np.ndarray(len(symbols) + 1, "<u8", padded, strides=(width,)).copy()
    lengths = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        active_pairs = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(left)))
        offset = 0
        while len(active_pairs):
            difference = blocks.take(left.take(active_pairs) + offset) ^ blocks.take(
                right.take(active_pairs) + offset
            )
            equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
            lengths[active_pairs] += equal_bits // (8 * width)
            offset += 8 // width
            active_pairs = active_pairs.compress(
                (difference == 0) & (max_lengths.take(active_pairs) > offset)
            )
    return np.minimum(lengths, max_lengths)
