"""Weighted word shingles and exact Jaccard similarity within a block of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stintwise.llm.hashing import expand_run_lengths, ngram_hashes, mix64, word_hashes


def weighted_shingles(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of a text's distinct shingles of ``size`` words.

    The text is lowercased and split on whitespace. A text with fewer than ``size`` words,
    including an empty one, produces a single shingle.
    """
    words = word_hashes(map(str.encode, text.lower().split() or [""]))
    *_, shingles = ngram_hashes(words, min(size, len(words)))
    return np.unique(mix64(shingles), return_counts=True)


class ShingleBlock:
    """The shingles of a block of texts, concatenated and dictionary-encoded within the block."""

    def __init__(self, texts: Sequence[str], size: int):
        hashes, weights = zip(
            *(weighted_shingles(text, size) for text in texts), strict=True
        )
        self.distinct, self.codes = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        self.weights = np.concatenate(weights)
        self.lengths = np.array([len(text_hashes) for text_hashes in hashes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.totals = np.add.reduceat(self.weights, self.starts)
        self._held = np.zeros(len(self.distinct), self.weights.dtype)

    def similarities(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between one text and each of ``candidates``."""
        text_slice = slice(
            self.starts[text_index], self.starts[text_index] + self.lengths[text_index]
        )
        candidate_idx, offsets = expand_run_lengths(self.lengths[candidates])
        positions = self.starts[candidates][candidate_idx] + offsets
        self._held[self.codes[text_slice]] = self.weights[text_slice]
        min_weights = np.minimum(
            self._held[self.codes[positions]], self.weights[positions]
        )
        intersection = np.bincount(candidate_idx, min_weights)
        self._held[self.codes[text_slice]] = 0
        return intersection / (
            self.totals[text_index] + self.totals[candidates] - intersection
        )

    def merge_classes(self, labels: np.ndarray, threshold: float) -> np.ndarray:
        """Merge clusters connected by a pair of similar texts and return each text's new label.

        Each text is compared only with later texts that are in a different cluster and whose
        total weight makes it possible to reach ``threshold``.
        """
        labels = labels.copy()
        for i, total in enumerate(self.totals[:-1]):
            later_totals = self.totals[i + 1 :]
            passes_size_filter = (
                np.minimum(later_totals, total) / np.maximum(later_totals, total)
                >= threshold
            )
            candidates = (
                i
                + 1
                + np.flatnonzero(passes_size_filter & (labels[i + 1 :] != labels[i]))
            )
            if len(candidates):
                matches = candidates[self.similarities(i, candidates) >= threshold]
                labels_to_merge = labels[np.append(matches, i)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def sole_holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each distinct shingle, the index of a text containing it and its weight there.

        The weight is 0 if the shingle occurs in more than one text.
        """
        positions = np.empty(len(self.distinct), np.int64)
        positions[self.codes] = np.arange(len(self.codes))
        text_indices = self.starts.searchsorted(positions, side="right") - 1
        return text_indices, np.where(
            np.bincount(self.codes) == 1, self.weights[positions], 0
        )
