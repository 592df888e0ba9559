"""Task-level steps of the Jaccard join: sketch texts, prune candidate pairs and verify the rest."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from barloom.llm import arrays
from barloom.llm.linking import NON_CORE, Pairs, Tile

NUM_BANDS = 48
# The low bits are enough to distinguish MinHash values; collisions only weaken pruning.
SIGNATURE_DTYPE = np.dtype(np.uint16)

_MAX_BAND_ROWS = 8
_MIN_CLUSTER_SIZE = 3
_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class MinHashSimilarity:
    """MinHash LSH near-duplicate detection. A text shorter than a shingle counts as one shingle.

    Attributes:
        threshold: Minimum Jaccard similarity between two texts' sets of 64-bit shingle hashes.
        shingle_words: Number of consecutive words per shingle.
        tolerance: Posterior probability below which a pair is pruned. Also the maximum probability
            that a pair at the threshold collides in no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )
        if not self.band_rows:
            raise ValueError(
                f"{NUM_BANDS} bands cannot meet this tolerance at so low a threshold"
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum number of MinHash values per band that satisfies the tolerance."""
        miss_probs = (
            (1 - self.threshold**r) ** NUM_BANDS for r in range(1, _MAX_BAND_ROWS + 1)
        )
        return sum(prob <= self.tolerance for prob in miss_probs)

    @cached_property
    def required_matches(self) -> list[int]:
        """The minimum matches needed to keep a pair after each step of `NUM_BANDS` comparisons.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1)
        posterior, whose mass above t equals P(Binomial(n + 1, t) <= m).
        """
        t, required = self.threshold, []
        for n in range(NUM_BANDS, NUM_BANDS * self.band_rows + 1, NUM_BANDS):
            pmf = [
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            ]
            required.append(int(np.cumsum(pmf).searchsorted(self.tolerance)))
        return required

    def centres(self, sample: pa.Array) -> list[np.ndarray]:
        """Return the centroid (majority shingles) of each cluster of similar texts in a sample."""
        shingles, bounds = self._shingles(sample)
        sizes, overlaps = _set_overlaps(shingles, bounds, *[slice(0, len(sample))] * 2)
        is_similar = (
            overlaps / np.maximum(sizes[:, None] + sizes - overlaps, 1)
            >= self.threshold
        )
        centroids = []
        while (
            len(cluster := max(map(np.flatnonzero, is_similar), key=len, default=[]))
            >= _MIN_CLUSTER_SIZE
        ):
            shingle_sets = [
                np.unique(shingles[bounds[i] : bounds[i + 1]]) for i in cluster
            ]
            distinct, doc_freq = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centroids.append(distinct[2 * doc_freq > len(cluster)])
            is_similar[cluster] = is_similar[:, cluster] = False
        return centroids

    def sketch(
        self, centroids: list[np.ndarray], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace `text` with its `shingles` count, MinHash `signature` and `kind`.

        `kind` is the 1-based index of the first centroid whose core contains the text, or
        `NON_CORE` if there is none.
        """
        centroid_sketches = [
            (c, self._signatures(c, np.array([0, len(c)]))) for c in centroids
        ]
        for batch in arrays.slice_batches(batches):
            shingles, bounds = self._shingles(batch["text"])
            signatures = self._signatures(shingles, bounds)
            kinds = np.full(len(batch), NON_CORE)
            for kind, (centroid, signature) in enumerate(
                centroid_sketches, start=NON_CORE + 1
            ):
                is_candidate = (signatures == signature).mean(axis=1) >= self.threshold
                for i in np.flatnonzero(is_candidate & (kinds == NON_CORE)):
                    if self._is_in_core(shingles[bounds[i] : bounds[i + 1]], centroid):
                        kinds[i] = kind
            yield (
                batch.drop_columns("text")
                .append_column("shingles", np.diff(bounds))
                .append_column(
                    "signature", pa.array(map(bytes, signatures), pa.binary())
                )
                .append_column("kind", kinds)
            )

    def prune(self, tile: Tile) -> pa.RecordBatch:
        """Return the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(tile.rows), bool)
        for first, second in self._plausible_pairs(tile):
            is_candidate[first] = is_candidate[second] = True
        return tile.rows.drop_columns("signature").filter(is_candidate)

    def verify(self, tile: Tile) -> pa.RecordBatch:
        """Return link statistics for candidate pairs whose exact similarity meets the threshold."""
        sizes, overlaps = _set_overlaps(
            *self._shingles(tile.rows["text"]), tile.left, tile.right
        )

        def verify_pairs(pairs: Pairs) -> Pairs:
            first, second = pairs
            overlap = overlaps[first, second - tile.right.start]
            is_link = (
                overlap / (sizes[first] + sizes[second] - overlap) >= self.threshold
            )
            return first[is_link], second[is_link]

        return tile.outcomes(map(verify_pairs, self._plausible_pairs(tile)))

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and each text's offsets into them."""
        words = arrays.Words(texts)
        counts = np.diff(words.bounds)
        padding = np.where(counts > 0, np.maximum(self.shingle_words - counts, 0), 0)
        hashes = np.insert(words.hashes(), words.bounds[1:].repeat(padding), 0)
        bounds = arrays.lengths_to_bounds(counts + padding)
        starts = arrays.window_starts(bounds, self.shingle_words)
        return arrays.rolling_hashes(hashes, self.shingle_words)[
            starts
        ], starts.searchsorted(bounds)

    def _signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, using multiplication by an odd number as each permutation."""
        seeds = np.arange(1, NUM_BANDS * self.band_rows + 1, dtype=np.uint64)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        permuted = (
            values * multiplier
            for multiplier in arrays.mix64(seeds).astype(np.uint32) | 1
        )
        minima = [np.minimum.reduceat(hashes, bounds[non_empty]) for hashes in permuted]
        signatures = np.zeros((len(bounds) - 1, len(seeds)), SIGNATURE_DTYPE)
        signatures[non_empty] = np.transpose(minima)
        return signatures

    def _is_in_core(self, shingles: np.ndarray, centroid: np.ndarray) -> bool:
        """Return whether the Jaccard distance (a metric) is below half the distance threshold."""
        shingle_set = set(shingles.tolist())
        overlap = len(shingle_set.intersection(centroid.tolist()))
        return (
            overlap / (len(shingle_set) + len(centroid) - overlap)
            > (1 + self.threshold) / 2
        )

    def _plausible_pairs(self, tile: Tile) -> Iterator[Pairs]:
        """Yield the pairs that first collide in this tile's band and pass every pruning step."""
        size, band = len(tile.rows), tile.shared("band")
        values = arrays.to_byte_buffer(tile.rows["signature"])[0].view(SIGNATURE_DTYPE)
        powers = np.full(self.band_rows, arrays.HASH_MULTIPLIER).cumprod()
        prev_bands = np.ascontiguousarray(
            (values.reshape(size, NUM_BANDS, -1)[:, :band] @ powers).T
        )
        chunks = values.reshape(size, -1, NUM_BANDS).swapaxes(0, 1)

        def is_first_collision(rows: slice, columns: slice) -> np.ndarray:
            return (prev_bands[:, rows, None] != prev_bands[:, None, columns]).all(
                axis=0
            )

        for first, second in tile.pairs_where(is_first_collision):
            matches = np.zeros(len(first), np.int16)
            for chunk, required in zip(chunks, self.required_matches, strict=True):
                matches += (chunk[first] == chunk[second]).sum(axis=1, dtype=np.int16)
                keep_mask = matches >= required
                first = first[keep_mask]
                second = second[keep_mask]
                matches = matches[keep_mask]
            yield first, second


def _set_overlaps(
    elements: np.ndarray, bounds: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's distinct element count and the intersection size of each left-right pair.

    Intersection sizes are products of incidence matrices over the elements found in multiple runs.
    """
    num_sets = len(bounds) - 1
    order = elements.argsort()
    codes = arrays.run_ids(arrays.run_bounds(elements[order]))
    cells = np.sort(codes * num_sets + arrays.run_ids(bounds)[order])
    element_ids, set_ids = np.divmod(cells[arrays.run_bounds(cells)[:-1]], num_sets)
    sizes = np.bincount(set_ids, minlength=num_sets)
    freq = np.diff(arrays.run_bounds(element_ids))
    set_ids = set_ids[(freq > 1).repeat(freq)]
    offsets = arrays.lengths_to_bounds(freq[freq > 1])

    overlaps = np.zeros((left.stop - left.start, right.stop - right.start))
    batch_size = math.ceil(_CELLS_PER_BATCH / max(num_sets, 1))
    for start in range(0, len(offsets) - 1, batch_size):
        batch_offsets = offsets[start : start + batch_size + 1]
        incidence = np.zeros((num_sets, len(batch_offsets) - 1), np.float32)
        incidence[
            set_ids[batch_offsets[0] : batch_offsets[-1]], arrays.run_ids(batch_offsets)
        ] = 1
        overlaps += incidence[left] @ incidence[right].T
    return sizes, overlaps
