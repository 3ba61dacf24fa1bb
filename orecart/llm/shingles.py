"""Build, sample and compare weighted sets of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orecart.llm import arrays

_DRAWS_PER_BATCH = 1 << 15


def count_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, their counts, and per-text offsets into both."""
    word_hashes, word_counts = _hash_words(texts)
    padded_lengths = np.maximum(word_counts, width)
    starts = arrays.lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = hashes * arrays.GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    hashes = arrays.mix64(hashes)
    sizes = padded_lengths - width + 1
    for start, size in zip(starts.tolist(), sizes.tolist()):
        hashes[start : start + size].sort()
    hashes = hashes[arrays.window_start_mask(padded_lengths, width)]
    run_starts = np.flatnonzero(
        arrays.changes(hashes, np.repeat(np.arange(len(sizes)), sizes))
    )
    return (
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, arrays.lengths_to_offsets(sizes)),
    )


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words, in order, and the word count of each text."""
    data, offsets = arrays.to_bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    starts, stops = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    chunk_counts = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * arrays.concat_ranges(
        0, chunk_counts
    )
    bytes_left = (np.repeat(stops, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = arrays.sliding_uint64(data)[chunk_starts] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    hashes = np.add.reduceat(
        arrays.mix64(chunks + bytes_left * arrays.GOLDEN_GAMMA),
        arrays.lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def clip_rarity_to_median(rarity: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cap each shingle's rarity at the lower median rarity of its text.

    Duplicates make a text's shingles frequent, while shingles introduced by an edit stay rare. Without the cap, the
    same edit would gain weight as the number of duplicates grows. Boilerplate is still down-weighted because it is
    more frequent than the rest of the text.
    """
    medians = [
        np.sort(rarity[start:stop])[(stop - start - 1) // 2]
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]
    return np.minimum(rarity, np.repeat(medians, np.diff(offsets)))


def build_filter_prefixes(
    keys: np.ndarray,
    weights: np.ndarray,
    frequency: np.ndarray,
    offsets: np.ndarray,
    min_overlap: np.ndarray,
) -> pa.Array:
    """Build each text's prefix for prefix filtering: every ``shingle`` that could be the rarest shared with a match.

    All texts use the same shingle order, by ascending frequency. The weighted overlap of two texts is bounded by each
    text's suffix weight (``shared``) at their first common shingle, so the prefix ends where that weight drops below
    the text's ``min_overlap``.
    """
    order = np.empty(len(keys), np.intp)
    suffix_weights = np.empty(len(keys))
    for text_idx in np.flatnonzero(np.diff(offsets)):
        span = slice(offsets[text_idx], offsets[text_idx + 1])
        order[span] = span.start + np.argsort(frequency[span], kind="stable")
        suffix_weights[span] = np.cumsum(weights[order[span]][::-1], dtype=float)[::-1]
    prefix_idx = np.flatnonzero(
        (frequency[order] > 1)
        & (suffix_weights >= np.repeat(min_overlap, np.diff(offsets)))
    )
    entries = pa.StructArray.from_arrays(
        [keys[order[prefix_idx]].view(np.int64), suffix_weights[prefix_idx]],
        ["shingle", "shared"],
    )
    return arrays.to_list_array(entries, np.searchsorted(prefix_idx, offsets))


def weighted_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity, sum(min) / sum(max), of two (sorted keys, weights) vectors."""
    (keys, weights), (other_keys, other_weights) = first, second
    indices = np.searchsorted(other_keys, keys).clip(max=len(other_keys) - 1)
    intersection = np.minimum(weights, other_weights[indices])[
        other_keys[indices] == keys
    ].sum(dtype=float)
    return intersection / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - intersection
    )


class WeightedSampler:
    """Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two vectors produce the same sample equals their weighted Jaccard similarity. Random values
    are derived by hashing each key, so they are consistent across tasks without a lookup table.
    """

    def __init__(self, num_samples: int, seed: int):
        self.samples = num_samples
        self.multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(5, num_samples, 1), dtype=np.uint32
            )
            | 1
        )

    def signature(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected key and its quantized log weight."""
        min_cost = np.full(self.samples, np.inf, np.float32)
        signature = np.zeros(self.samples, np.uint64)
        sample_idx = np.arange(self.samples)
        batch_size = max(_DRAWS_PER_BATCH // self.samples, 1)
        for start in range(0, len(keys), batch_size):
            batch_keys = keys[start : start + batch_size]
            u1, u2, u3, u4, shift = self._uniforms(batch_keys)
            rate, scale = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(np.log(weights[start : start + batch_size]) / rate + shift)
            cost = np.log(scale) - rate * (level - shift + 1)
            best = cost.argmin(axis=1)
            hashes = (
                batch_keys[best]
                + level[sample_idx, best].astype(np.int64).view(np.uint64)
                * arrays.GOLDEN_GAMMA
            )
            signature = np.where(cost[sample_idx, best] < min_cost, hashes, signature)
            min_cost = np.minimum(min_cost, cost[sample_idx, best])
        return signature

    def buckets(
        self, keys: np.ndarray, weights: np.ndarray, num_bands: int
    ) -> np.ndarray:
        """Hash each band of the signature to an LSH bucket."""
        sample_hashes = arrays.mix64(
            self.signature(keys, weights) + np.arange(self.samples, dtype=np.uint64)
        )
        return sample_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)

    def _uniforms(self, keys: np.ndarray) -> list[np.ndarray]:
        """Return five matrices of shape (samples, keys) with uniform values in the open interval (0, 1)."""
        seeds = arrays.mix64(
            keys + np.arange(1, 6, dtype=np.uint64)[:, None] * arrays.GOLDEN_GAMMA
        ).astype(np.uint32)
        draws = (
            (multipliers * row >> 8 | 1).view(np.int32)
            for multipliers, row in zip(self.multipliers, seeds)
        )
        return [draw.astype(np.float32) * np.float32(2**-24) for draw in draws]
