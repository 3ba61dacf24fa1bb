"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of Nystroem landmarks.

Two words are similar if they share three-character subsequences, including word boundary markers. Each skipped
character multiplies a subsequence's weight by ``DECAY``, so insertions weaken a match but do not break it.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orecart.llm import arrays

DECAY = 0.8

# Longer words are split into overlapping segments of this many characters, and their kernel values are summed.
SEGMENT_LENGTH = 24
_STRIDE = 16
_WORDS_PER_BATCH = 1024


class _Occurrences(NamedTuple):
    """Occurrences of one letter in a batch of strings, with decayed letter counts ``before`` and ``after`` each.

    Rows are grouped into layers: the first occurrence in each of ``strings``, then the second, and so on. Strings are
    sorted by descending occurrence count, so every later layer aligns with a prefix of the first.
    """

    strings: np.ndarray
    layers: list[int]
    before: np.ndarray
    after: np.ndarray

    def by_string(self, rows: np.ndarray) -> np.ndarray:
        """Sum the occurrence rows for each string, modifying ``rows`` in place."""
        for start, stop in pairwise(self.layers):
            rows[: stop - start] += rows[start:stop]
        return rows[: len(self.strings)]


class LandmarkKernel:
    """Compares words with landmarks using two powers of the normalised kernel.

    The low (broad) power matches obfuscated spellings; the high (sharp) power separates insults from similarly
    spelled benign words.
    """

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        characters, lengths, _ = _segment_words(self.words)
        if len(lengths) != len(self.words):
            raise ValueError(f"A landmark has at most {SEGMENT_LENGTH - 2} characters.")
        self._alphabet = np.unique(characters)
        self._by_letter = dict(self._occurrences(characters, lengths))

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield batches with one row per word: its broad, then its sharp, kernel values against the landmarks."""
        for batch in arrays.slice_by_cost(
            np.fromiter(map(len, words), int) // _STRIDE + 1, _WORDS_PER_BATCH
        ):
            characters, lengths, word_ids = _segment_words(words[batch])
            offsets = arrays.lengths_to_offsets(lengths)
            num_words = batch.stop - batch.start
            values = self._powers(characters[: offsets[num_words]], lengths[:num_words])
            for start, stop in pairwise(
                [*range(num_words, len(lengths), _WORDS_PER_BATCH), len(lengths)]
            ):
                segment_values = self._powers(
                    characters[offsets[start] : offsets[stop]], lengths[start:stop]
                )
                np.add.at(values, word_ids[start:stop], segment_values)
            yield values

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from similarities to features whose dot products approximate the kernel."""
        size = len(self.words)
        gram = np.vstack(list(self.similarities(self.words)))
        result = np.zeros((2 * size, 2 * size), np.float32)
        for block in (slice(0, size), slice(size, None)):
            eigenvalues, eigenvectors = np.linalg.eigh(
                gram[:, block].astype(np.float64)
            )
            result[block, block] = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-3))
        return result

    def _powers(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        broad = np.square(self._kernel(characters, lengths))
        # Clamp from below so that the high power cannot produce subnormal floats, which are slow on CPUs.
        sharp = np.maximum(broad, 1e-3)
        for _ in range(3):
            sharp *= sharp
        return np.hstack((broad, sharp))

    def _kernel(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the kernel by summing, over shared middle letters, the product of left and right context matches."""
        values = np.zeros((len(lengths), len(self.words)), np.float32)
        for letter, query_occ in self._occurrences(characters, lengths):
            landmark_occ = self._by_letter[letter]
            pair_scores = landmark_occ.before @ query_occ.before.T
            pair_scores *= landmark_occ.after @ query_occ.after.T
            by_landmark = np.zeros(
                (len(self.words), len(query_occ.strings)), np.float32
            )
            by_landmark[landmark_occ.strings] = query_occ.by_string(
                landmark_occ.by_string(pair_scores).T
            ).T
            values[query_occ.strings] += by_landmark.T
        return values

    def _occurrences(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, _Occurrences]]:
        """Yield the occurrences of each landmark letter. ``before`` is divided by the string's feature-space norm."""
        alphabet_size = len(self._alphabet)
        offsets = arrays.lengths_to_offsets(lengths)
        letters = np.searchsorted(self._alphabet, characters).clip(
            max=alphabet_size - 1
        )
        letters[self._alphabet[letters] != characters] = alphabet_size
        before, after = np.empty((2, len(characters), alphabet_size), np.float32)
        prior_counts, total_counts = np.empty((2, len(characters)), np.uint8)
        one_hot = np.eye(alphabet_size + 1, alphabet_size, dtype=np.float32)
        for length in np.unique(lengths):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            decay = np.tril(
                DECAY ** (np.arange(length)[:, None] - np.arange(length) - 1.0), -1
            ).astype(np.float32)
            matches = (
                characters[positions][:, :, None] == characters[positions][:, None, :]
            ).astype(np.float32)
            squared_norms = np.einsum(
                "nij,nij,nij->n",
                matches,
                _congruence_transform(matches, decay.T),
                _congruence_transform(matches, decay),
            )
            prior_counts[positions] = np.einsum("nij,ij->ni", matches, np.sign(decay))
            total_counts[positions] = np.einsum("nij->ni", matches)
            counts = one_hot[letters[positions]]
            before[positions] = (
                decay / np.sqrt(np.maximum(squared_norms, 1))[:, None, None] @ counts
            )
            after[positions] = decay.T @ counts
        order = np.lexsort(
            (SEGMENT_LENGTH - total_counts, prior_counts, letters.astype(np.uint16))
        )
        string_ids = np.repeat(np.arange(len(lengths)), lengths)
        for letter, (start, stop) in enumerate(
            pairwise(np.searchsorted(letters[order], np.arange(alphabet_size + 1)))
        ):
            if start < stop:
                positions = order[start:stop]
                layers = np.bincount(prior_counts[positions]).cumsum().tolist()
                yield letter, _Occurrences(
                    string_ids[positions[: layers[0]]],
                    layers,
                    before[positions],
                    after[positions],
                )


def _congruence_transform(matrices: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Compute ``factor.T @ matrix @ factor`` for a batch of small symmetric matrices using two large products."""
    return np.tensordot(np.tensordot(matrices, factor, 1), factor, (1, 0))


def _segment_words(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segments' concatenated code points, lengths and word indices. All initial segments come first."""
    characters = np.frombuffer(
        "".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32
    )
    sizes = np.fromiter(map(len, words), int) + 2
    extra_segment_counts = -(-np.maximum(sizes - SEGMENT_LENGTH, 0) // _STRIDE)
    word_ids = np.concatenate(
        (np.arange(len(sizes)), np.repeat(np.arange(len(sizes)), extra_segment_counts))
    )
    starts = np.concatenate(
        (np.zeros_like(sizes), arrays.concat_ranges(1, extra_segment_counts) * _STRIDE)
    )
    lengths = np.minimum(sizes[word_ids] - starts, SEGMENT_LENGTH)
    return (
        characters[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sizes)[word_ids] + starts, lengths
            )
        ],
        lengths,
        word_ids,
    )
