"""Per-shard suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and the permuted LCP array."""

import numpy as np

from anchorline.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)

# One vectorized step over part of a bucket costs about as much as moving this many suffixes individually.
_STEP_COST = 200


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    return _sa_is(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the longest common prefix length of its suffix and the previous one in ``order``.

    When both suffixes are preceded by the same byte, the value is that of the previous position minus one, so only the
    remaining (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(data))
    prev_suffix = np.empty_like(positions)
    prev_suffix[order] = np.append(len(data), order)[:-1]
    prev_byte = np.append(np.int16(-1), data)
    windows = sliding_uint64(data)
    match_end = positions.copy()
    active = np.flatnonzero(prev_byte[:-1] != prev_byte[prev_suffix])
    while len(active):
        pos = match_end[active]
        other_pos = prev_suffix[active] + pos - active
        diff_bits = windows[pos] ^ windows[other_pos]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        equal_bytes = np.minimum(
            equal_bits // 8, len(data) - np.maximum(pos, other_pos)
        )
        match_end[active] = pos + equal_bytes
        active = active[equal_bytes == 8]
    return np.maximum.accumulate(match_end) - positions


def _sa_is(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive symbols terminated by a single 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    run_bounds = run_offsets(symbols)
    run_symbols = symbols[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), run_lengths
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    longest_runs = np.zeros(symbols.max() + 1, np.int64)
    np.maximum.at(longest_runs, run_symbols, run_lengths)
    use_vectorized = len(longest_runs) < 1 << 10 and (
        longest_runs + 1
    ).sum() * _STEP_COST < len(symbols)
    induce = _InducedSorter(
        symbols, is_s_type, _induce_by_bucket if use_vectorized else _induce_by_suffix
    )

    order = induce(lms_positions[np.argsort(symbols[lms_positions])])
    lms_order = (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    all_unique = ranks.max() + 1 == len(ranks)
    return induce(lms_positions[lms_order if all_unique else _sa_is(ranks)])


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring, given their sorted order."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    positions = ranges(starts[same_length], lengths[same_length])
    mismatches = (
        symbols[positions]
        != symbols[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    differs[same_length] = (
        np.diff(
            lengths_to_offsets(mismatches)[lengths_to_offsets(lengths[same_length])]
        )
        > 0
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = lengths_to_offsets(differs)
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the LMS suffixes: L-type left to right, then S-type right to left."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray, sweep):
        self.symbols = symbols
        self.sweep = sweep
        self.bounds = lengths_to_offsets(np.bincount(symbols))
        # The S-type sweep is the L-type sweep on a reversed view. Each takes an array that maps a suffix to the bucket
        # of the preceding suffix, or to 0 if the preceding suffix is of the other type.
        self.mirrored_bounds = np.append(0, len(symbols) - self.bounds[::-1])
        self.larger_before = np.roll(symbols * ~is_s_type, 1)
        self.smaller_before = np.append(
            np.int32(0), ((len(self.bounds) - 1 - symbols) * is_s_type)[:-1]
        )

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        order = np.zeros(len(self.symbols), np.int32)
        counts = np.bincount(self.symbols[seeds], minlength=len(self.bounds) - 1)
        order[ranges(self.bounds[1:] - counts, counts)] = seeds
        self.sweep(order, self.larger_before, self.bounds)
        self.sweep(order[::-1], self.smaller_before, self.mirrored_bounds)
        return order


def _induce_by_suffix(
    order: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    slots = memoryview(order)
    buckets = memoryview(bucket_before)
    heads = memoryview(bounds.astype(np.int32))
    for suffix in slots:
        if bucket := buckets[suffix]:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1


def _induce_by_bucket(
    order: np.ndarray, bucket_before: np.ndarray, bounds: np.ndarray
) -> None:
    """Run a vectorized sweep for small alphabets, processing all pending suffixes of a bucket in each step."""
    heads = bounds[:-1].copy()
    bucket_before = bucket_before.astype(np.uint16)
    for bucket in np.flatnonzero(np.diff(bounds)):
        cursor, end = bounds[bucket : bucket + 2]
        while cursor < end:
            suffixes = order[cursor : heads[bucket] if cursor < heads[bucket] else end]
            cursor += len(suffixes)
            target_buckets = bucket_before[suffixes]
            counts = np.bincount(target_buckets, minlength=len(heads))
            num_skipped, counts[0] = counts[0], 0
            order[ranges(heads, counts)] = (
                suffixes[np.argsort(target_buckets, kind="stable")[num_skipped:]] - 1
            )
            heads += counts
