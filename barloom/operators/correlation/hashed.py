"""Locality-sensitive hashing (LSH) to find highly correlated stocks without comparing all pairs.

Random hyperplanes (Charikar, 2002) map a year of returns to a short signature, so that series with
high cosine similarity differ in few bits. A band is a small subset of these bits, and stocks that
match on a band share a bucket. Only tickers and signatures are shuffled to the buckets of all
bands. Full series are joined in only where a pair with similar signatures first collides, and the
exact correlation is computed there. Both steps are tiled, so a skewed bucket is split across
tasks rather than truncated.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.correlation.tiles import (
    BLOCK_STOCKS,
    PAIR_COLUMNS,
    correlate,
    map_block_pairs,
    pack_returns,
    unpack,
    varies_on,
)
from barloom.operators.joins import with_group_aggregates
from barloom.session import checkpoint

_DAYS_PER_YEAR = 366
_WEEKDAYS_PER_YEAR = 261
_VIEWS = 2
_BITS_PER_VIEW = 512
# The hash length targets buckets of about this many stocks, assuming this baseline market
# correlation between unrelated stocks.
_STOCKS_PER_BUCKET = 256
_MARKET_CORRELATION = 0.3
_MISS_RATE = 0.05
# The Hamming distance may exceed that of a pair at the threshold by this many standard deviations.
_TOLERANCE = 3.0
# In the clipped view, returns are capped at this many median absolute deviations.
_DAMPING = 6.0

_BUCKET_KEY = ["year", "band", "hash"]
_MEMBER_SCHEMA = "year int, band int, hash bigint, ticker string, signature binary"


def _collision_probability(cosine: float) -> float:
    """Return the probability that two series fall on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def choose_lsh_params(stocks: int, min_cosine: float) -> tuple[int, int]:
    """Return the bits per hash and bands per view for the given number of stocks."""
    bucket_fraction = _STOCKS_PER_BUCKET / max(stocks, 1)
    bits = max(
        2,
        math.ceil(
            math.log(bucket_fraction, _collision_probability(_MARKET_CORRELATION))
        ),
    )
    return bits, math.ceil(
        math.log(_MISS_RATE) / -(_collision_probability(min_cosine) ** bits)
    )


def _build_return_views(stocks: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield mean-centred returns by day of year, first unclipped and then with outliers clipped.

    An outlier shared by a pair may drive its correlation, while one on a day missing from the
    other stock does not contribute to it. Each view handles one of these two cases.
    """
    stock_indices, days, values = unpack(stocks)
    series = np.full((len(stocks), _DAYS_PER_YEAR), np.nan)
    series[stock_indices, days % _DAYS_PER_YEAR] = values
    limit = _DAMPING * np.nanmedian(np.abs(series), axis=1, keepdims=True)
    limit[limit == 0] = np.inf
    for view in (series, np.clip(series, -limit, limit)):
        yield np.nan_to_num(view - np.nanmean(view, axis=1, keepdims=True))


class _HyperplaneLSH:
    """Random hyperplane LSH that computes signatures and selects candidate pairs in a bucket."""

    def __init__(self, stocks: int, min_cosine: float, seed: int):
        (bits, bands), self._seed = choose_lsh_params(stocks, min_cosine), seed
        order = (
            np.random.default_rng(seed)
            .random((_VIEWS * bands, _BITS_PER_VIEW))
            .argsort()
        )
        # Assign bands to views round-robin.
        self._band_bits = (
            order[:, :bits] + np.arange(len(order))[:, None] % _VIEWS * _BITS_PER_VIEW
        )
        in_band = np.zeros((len(order), _VIEWS * _BITS_PER_VIEW), bool)
        np.put_along_axis(in_band, self._band_bits, True, axis=1)
        self._masks = np.packbits(in_band, axis=1).view(np.uint64)
        mean_distance = _BITS_PER_VIEW * (1 - _collision_probability(min_cosine))
        self._max_differing = mean_distance + _TOLERANCE * math.sqrt(
            mean_distance * _collision_probability(min_cosine)
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each packed series with its `signature` and its `hashes`, one per band."""
        shape = _VIEWS, _DAYS_PER_YEAR, _BITS_PER_VIEW
        planes = np.random.default_rng([self._seed, 1]).standard_normal(shape)
        for batch in batches:
            sign_bits = np.hstack(
                [
                    view @ planes[i] > 0
                    for i, view in enumerate(_build_return_views(batch))
                ]
            )
            hashes = [
                sign_bits[:, bits] @ (1 << np.arange(len(bits)))
                for bits in self._band_bits
            ]
            yield (
                batch.select(["year", "ticker"])
                .append_column(
                    "signature", pa.array(map(bytes, np.packbits(sign_bits, axis=1)))
                )
                .append_column("hashes", pa.array(list(np.column_stack(hashes))))
            )

    def candidates(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs that are close in any view and did not collide in an earlier band."""
        left_sigs, right_sigs = (
            np.frombuffer(b"".join(side["signature"].to_pylist()), np.uint64).reshape(
                len(side), -1
            )
            for side in (left, right)
        )
        bit_diffs = np.bitwise_count(
            left_sigs.T[:, :, None] ^ np.ascontiguousarray(right_sigs.T)[:, None]
        )
        distances = bit_diffs.reshape(_VIEWS, -1, len(left), len(right)).sum(
            axis=1, dtype=np.int16
        )
        is_close = distances.min(axis=0) <= self._max_differing
        rows, columns = np.nonzero(np.triu(is_close, 1) if left is right else is_close)
        for mask in self._masks[: left["band"][0].as_py()]:
            is_new = ((left_sigs[rows] ^ right_sigs[columns]) & mask).any(axis=1)
            rows, columns = rows[is_new], columns[is_new]
        return rows, columns


def approx_correlated_pairs(
    returns: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = 200,
    seed: int = 42,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Find nearly all pairs that meet both thresholds in a calendar year, with exact statistics."""
    yearly = pack_returns(returns, by=[F.year("trade_date").alias("year")])
    packed = checkpoint(yearly.filter(varies_on(min_days)))
    max_stocks_per_year = (
        packed.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    )
    # Non-overlapping days lower a pair's cosine similarity, most when each stock has half of them.
    overlap = min(1.0, 2 * min_days / (_WEEKDAYS_PER_YEAR + min_days))
    lsh = _HyperplaneLSH(max_stocks_per_year, min_correlation * overlap, seed)

    def select_candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = zip((left, right), lsh.candidates(left, right), strict=True)
        selected = pa.concat_tables(side.take(np.unique(rows)) for side, rows in sides)
        return selected.select([*_BUCKET_KEY, "ticker", "signature"])

    def verify_candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        tile, (rows, columns) = correlate(left, right), lsh.candidates(left, right)
        is_match = tile.related(min_days, min_correlation)[rows, columns]
        rows, columns = rows[is_match], columns[is_match]
        return tile.pairs(rows, columns).append_column("year", left["year"].take(rows))

    def map_buckets(
        members: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        with_size = with_group_aggregates(
            members, _BUCKET_KEY, "ticker", stocks=F.count("*")
        )
        num_blocks = F.ceil(F.col("stocks") / block_stocks)
        colliding = with_size.filter(F.col("stocks") > 1)
        return map_block_pairs(
            colliding, num_blocks, lambda *pair: [func(*pair)], schema, _BUCKET_KEY
        )

    signature_schema = "year int, ticker string, signature binary, hashes array<bigint>"
    signatures = checkpoint(packed.mapInArrow(lsh.sign, signature_schema))
    members = signatures.select("*", F.posexplode("hashes").alias("band", "hash")).drop(
        "hashes"
    )
    candidates = checkpoint(
        map_buckets(members, select_candidates, _MEMBER_SCHEMA).distinct()
    )
    candidate_series = candidates.join(packed, ["year", "ticker"])
    return map_buckets(
        candidate_series, verify_candidates, f"{PAIR_COLUMNS}, year int"
    ).select(
        "year",
        F.least("ticker_a", "ticker_b").alias("ticker_a"),
        F.greatest("ticker_a", "ticker_b").alias("ticker_b"),
        "common_days",
        "correlation",
    )
