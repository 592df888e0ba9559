"""Interpolated Kneser-Ney character models, trained with Spark and stored in sorted hash arrays.

Text is lowercased, and each run of characters other than letters and marks becomes one space.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.frames import materialize
from barloom.session import create_small_dataframe

# Unigrams back off to a uniform distribution over 2^17 characters, roughly all Unicode letters.
UNIFORM_BITS = 17

_SPACE = ord(" ")
_DISCOUNT_RANGE = (0.1, 0.9)


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. The hash also depends on the n-gram length."""
    hashes = np.ones(len(ngrams), np.uint64)
    for codepoints in ngrams.T:
        hashes += codepoints
        hashes *= arrays.HASH_MULTIPLIER
    return hashes


class NGrams:
    """Dictionary-encoded n-grams, one ending at each character. `codes` indexes into `distinct`."""

    def __init__(self, texts: Sequence[str], order: int):
        codepoints, bounds = arrays.code_points(
            [f"{' ' * order}{text} " for text in texts]
        )
        codepoints = arrays.translate(codepoints, _letter_or_space)
        is_letter = codepoints != _SPACE
        is_ngram_end = is_letter | np.roll(is_letter, 1)
        # Keep the leading padding as context for the first letters of each text.
        keep_mask = is_ngram_end.copy()
        keep_mask[bounds[:-1, None] + np.arange(order)] = True
        windows = sliding_window_view(codepoints.compress(keep_mask), order)
        starts = np.flatnonzero(is_ngram_end.compress(keep_mask)) - order + 1

        encoded = pa.array(_hash_ngrams(windows).take(starts)).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.bounds = arrays.lengths_to_bounds(
            np.add.reduceat(is_ngram_end, bounds[:-1], dtype=np.int64)
        )
        start_by_code = np.empty(len(encoded.dictionary), np.int64)
        start_by_code[self.codes] = starts
        self.distinct = windows[start_by_code]


class SortedHashMap:
    """A read-only map from hashes to numbers, using binary search over sorted keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = keys.argsort()
        # Append a maximum-value sentinel key to keep every search in bounds.
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], 0)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return each key's value, or `default` if missing. Fastest when `keys` is sorted."""
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._values[indices], default)


@dataclass(frozen=True)
class CharNGramModel:
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`left_over`)."""

    shares: SortedHashMap
    left_over: SortedHashMap


def ngram_probabilities(
    models: Sequence[CharNGramModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
    lookups = [
        [
            np.unique(_hash_ngrams(rows), return_inverse=True)
            for rows in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    for model in models:
        probs = 2.0**-UNIFORM_BITS
        for (ngram_keys, ngram_idx), (context_keys, context_idx) in lookups:
            backoff_probs = model.left_over.get(context_keys, 1.0)[context_idx] * probs
            probs = model.shares.get(ngram_keys, 0.0)[ngram_idx] + backoff_probs
        yield probs


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Return the `count` per `model` and `gram`, given string columns `model` and `text`."""
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_batch_ngrams, order), "model string, gram string, count long"
    )
    return partial_counts_df.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def _count_batch_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_slice(batch: pa.RecordBatch) -> pa.Table:
        ngrams = NGrams(batch["text"].to_pylist(), order)
        ngram_strings = pa.array(
            ngrams.distinct.view(f"<U{order}").ravel().tolist(), pa.string()
        )
        return pa.table({"gram": ngram_strings, "count": np.bincount(ngrams.codes)})

    for batch in batches:
        for model in batch["model"].unique():
            slice_counts = map(
                count_slice,
                arrays.slice_batches([batch.filter(pc.equal(batch["model"], model))]),
            )
            totals = (
                pa.concat_tables(slice_counts)
                .group_by("gram", False)
                .aggregate([("count", "sum")])
            )
            columns = [
                pa.repeat(model, len(totals)),
                totals["gram"],
                totals["count_sum"],
            ]
            yield from pa.table(columns, ["model", "gram", "count"]).to_batches()


def build_models(
    counts_df: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharNGramModel]:
    """Build models from materialized `count_ngrams` output, with at most `max_ngrams` total entries.

    Above that limit, the rarest n-grams are pruned. They still count toward context totals, and
    their probability mass goes to lower-order contexts, so every distribution sums to 1.
    """
    length, ngram = F.col("length"), F.col("gram")
    # Lower orders use continuation counts (distinct preceding characters), not raw frequencies.
    suffixes = F.explode(
        F.array(*(F.right(ngram, F.lit(n)) for n in range(2, order + 1)))
    )
    suffixes_df = counts_df.select("model", suffixes.alias("gram")).distinct()
    continuation_counts_df = suffixes_df.groupBy(
        "model", F.substring(ngram, 2, order).alias("gram")
    ).count()
    # Partition size is bounded because each context has at most one row per character.
    context_window = Window.partitionBy("model", F.left(ngram, length - 1))
    ngrams_df = materialize(
        counts_df.unionByName(continuation_counts_df)
        .withColumn("length", F.length(ngram))
        .withColumn("total", F.sum("count").over(context_window))
    )
    entries = (
        ngrams_df.join(
            F.broadcast(_compute_smoothing_params(ngrams_df, max_ngrams)),
            ["model", "length"],
        )
        .filter(F.col("count") >= F.col("min_count"))
        .select("model", "length", ngram, F.expr("(count - discount) / total AS share"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("model", "length", "gram")])
    )
    model_names = entries["model"].unique().to_pylist()
    return {
        name: _build_model(entries.filter(pc.field("model") == name))
        for name in model_names
    }


def _compute_smoothing_params(ngrams_df: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute `discount` and `min_count` per model and n-gram length from the counts of counts."""
    count = F.col("count")
    power_of_two = F.expr("shiftleft(1L, length(bin(count)) - 1)")
    count_bin = F.when(count < 4, count).otherwise(power_of_two)
    histograms = defaultdict(Counter)
    for *key, lower_bound, num_ngrams in (
        ngrams_df.groupBy("model", "length", count_bin).count().collect()
    ):
        histograms[tuple(key)][lower_bound] = num_ngrams

    def estimate_params(histogram: Counter) -> tuple[float, int]:
        discount = np.clip(
            (histogram[1] + 1) / (histogram[1] + 2 * histogram[2] + 2), *_DISCOUNT_RANGE
        )
        budget = max_ngrams // len(histograms)
        min_count = 2 * max(histogram)
        for lower_bound in sorted(histogram, reverse=True):
            budget -= histogram[lower_bound]
            min_count = lower_bound if budget >= 0 else min_count
        return float(discount), min_count

    rows = (
        (*key, *estimate_params(histogram)) for key, histogram in histograms.items()
    )
    schema = "model string, length int, discount double, min_count long"
    return create_small_dataframe(ngrams_df.sparkSession, rows, schema)


def _build_model(entries: pa.Table) -> CharNGramModel:
    """Build one model's lookup tables from entries sorted by n-gram length."""
    lengths = entries["length"].to_numpy()
    discounted_probs = entries["share"].to_numpy()
    codepoints, bounds = arrays.code_points(entries["gram"].to_numpy())
    ngrams_by_length = [
        codepoints[bounds[start] : bounds[end]].reshape(end - start, -1)
        for start, end in pairwise(arrays.run_bounds(lengths))
    ]
    ngram_keys = np.concatenate([_hash_ngrams(ngrams) for ngrams in ngrams_by_length])
    context_keys = np.concatenate(
        [_hash_ngrams(ngrams[:, :-1]) for ngrams in ngrams_by_length]
    )
    unique_contexts, context_idx = np.unique(context_keys, return_inverse=True)
    backoff_weights = np.maximum(
        1 - np.bincount(context_idx, discounted_probs), np.finfo(float).eps
    )
    return CharNGramModel(
        SortedHashMap(ngram_keys, discounted_probs),
        SortedHashMap(unique_contexts, backoff_weights),
    )
