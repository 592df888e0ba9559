"""Rule-based quality filtering with a statistical bound on the false rejection rate.

The rules' nominal limits are scaled by a shared threshold from a grid ordered lenient to strict.
For each stratum, a threshold is certified if an exact binomial test on labelled good documents
shows that its false rejection rate is low enough ("Learn then Test", Angelopoulos et al., 2021).
Fixed-sequence testing over thresholds and a Bonferroni correction over strata make all guarantees
hold simultaneously, so any certified threshold may be selected. The grid does not depend on the
labels, so all of them serve as holdout data.

All document processing uses built-in Spark functions.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_text,
    unwrap_rows,
    words,
    wrap_rows,
)
from barloom.llm.frames import materialize
from barloom.operators.joins import broadcast_if_small

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Leniency multipliers: a document fails if a rule's ratio exceeds its nominal limit times the value.
_THRESHOLD_GRID = tuple(2 ** (step / 8) for step in range(48, -9, -1))


class QualityRule(NamedTuple):
    """A nominal upper limit on the ratio of two quality metrics."""

    name: str
    numerator: str
    denominator: str
    limit: float


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("capitals", "n_capitals", "word_chars", 0.25),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.35),
    QualityRule("long_words", "word_chars", "n_words", 10),
    QualityRule("short_words", "n_words", "word_chars", 1 / 3),
)


class Cutoff(NamedTuple):
    """A certified threshold, with total and rejected counts of its stratum's labelled documents."""

    leniency: float
    good: int
    good_rejected: int
    junk: int
    junk_rejected: int


@dataclass(frozen=True)
class QualityFilter:
    """Quality rules with a cutoff per sufficiently labelled stratum and a pooled one for the rest.

    A cutoff is None if no threshold could be certified, in which case only the base rules apply.
    """

    rules: Sequence[QualityRule]
    stratum: str
    cutoffs: Mapping[str, Cutoff | None]
    pooled: Cutoff | None

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add `kept` and `failed_rule`, which is `base`, the most severely violated rule, or null."""
        cutoffs = (self.pooled, *self.cutoffs.values())
        leniencies = F.lit(
            [cutoff.leniency if cutoff else math.inf for cutoff in cutoffs]
        )
        leniency = F.get(leniencies, _stratum_index(self.stratum, list(self.cutoffs)))
        worst = _worst_rule(self.rules)
        failed_rule = F.when(F.col("base_failed"), "base").when(
            worst.severity > leniency, worst.rule
        )
        return metrics.withColumns(
            {"kept": failed_rule.isNull(), "failed_rule": failed_rule}
        )


def screen_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Calibrate a filter on the labelled documents, then apply it to all rows without a shuffle.

    Returns the input columns plus those added by `measure_quality` and `QualityFilter.judge`.
    `options` are passed to `calibrate_quality`. A null or empty text fails the base rules, and
    duplicate rows get the same result.
    """
    labelled = documents.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "semi"
    )
    quality_filter = calibrate_quality(measure_quality(labelled), labels, **options)
    return quality_filter.judge(measure_quality(documents))


def measure_quality(documents: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns and `base_failed`, which flags short or repetitive texts.

    Only lines containing a word are counted. `n_repeat_words` is the number of words covered by
    duplicate n-grams (n = `REPEAT_WINDOW`) within the text. All metrics are 0 for a null text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokenized: Column) -> Column:
        values = (
            F.size(tokenized.words),
            F.length(F.concat_ws("", tokenized.words)),
            count_matches(text, "[#*$%&|<>]"),
            F.size(tokenized.lines) - F.size(F.array_distinct(tokenized.lines)),
            _bind(_window_hashes(tokenized.words), _count_repeated_words),
            F.size(tokenized.lines),
            count_matches(text, r"\p{Lu}"),
            count_matches(text, r"[^\p{L}\s\p{M}]"),
        )
        named_values = zip(MEASURES, values, strict=True)
        return F.struct(
            *(value.cast("long").alias(name) for name, value in named_values)
        )

    tokenized = F.struct(words(text).alias("words"), lines.alias("lines"))
    # A generator blocks predicate pushdown, so later filters cannot make Spark recompute the metrics.
    metric_columns = F.inline(F.transform(F.array(tokenized), compute_metrics))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = wrap_rows(documents, document_text()).select("row", metric_columns)
    flagged = metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    return unwrap_rows(flagged, *MEASURES, "base_failed")


def calibrate_quality(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_labels: int = 200,
    max_strata: int = 200,
) -> QualityFilter:
    """Select the certified threshold with the fewest classification errors for each stratum.

    With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`
    among good documents that pass the base rules, provided the labelled documents are a random
    sample. Ties are broken by taking the middle threshold. The `max_strata` strata with the most
    good labels are certified individually if they have at least `min_labels` of them. All other
    strata, including null, are pooled.

    `labels` has columns `doc_id` and `quality` (1 for good). Nulls are ignored, and the good label
    takes precedence when labels conflict.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    severity = _worst_rule(rules).severity
    thresholds = F.lit(list(_THRESHOLD_GRID))
    first_failed_index = _bind(
        severity, lambda value: F.size(F.filter(thresholds, lambda t: value <= t))
    )
    passing = metrics.filter(~F.col("base_failed")).select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        first_failed_index.alias("rung"),
    )
    holdout = materialize(passing.distinct().join(doc_labels, "doc_id").drop("doc_id"))

    good_counts = holdout.filter("good").dropna().groupBy("stratum").count()
    eligible_strata = good_counts.filter(F.col("count") >= min_labels).orderBy(
        F.desc("count"), "stratum"
    )
    strata = [row.stratum for row in eligible_strata.take(max_strata)]
    histograms = defaultdict(Counter)
    counts = holdout.groupBy(_stratum_index("stratum", strata), "good", "rung").count()
    for stratum_index, is_good, threshold_index, doc_count in counts.collect():
        histograms[stratum_index, is_good][threshold_index] = doc_count

    alpha = (1 - confidence) / (len(strata) + 1)
    pooled, *cutoffs = (
        _select_cutoff(
            histograms[i, True], histograms[i, False], max_false_rejection, alpha
        )
        for i in range(len(strata) + 1)
    )
    return QualityFilter(
        rules, stratum, dict(zip(strata, cutoffs, strict=True)), pooled
    )


def max_allowed_failures(trials: int, rate: float, alpha: float) -> int:
    """Return the largest failure count whose exact binomial CDF is at most `alpha`, or -1 if none."""
    cdf, log_pmf = 0.0, trials * math.log1p(-rate)
    for failures in range(trials):
        cdf += math.exp(log_pmf)
        if cdf > alpha:
            return failures - 1
        log_pmf += math.log((trials - failures) / (failures + 1) * rate / (1 - rate))
    return trials - 1


def _select_cutoff(
    good_counts: Counter, junk_counts: Counter, rate: float, alpha: float
) -> Cutoff | None:
    """Select a stratum's cutoff from labelled document counts keyed by first failed grid index."""

    def evaluate_threshold(index: int) -> Cutoff:
        rejected = [
            sum(n for i, n in counts.items() if i <= index)
            for counts in (good_counts, junk_counts)
        ]
        return Cutoff(
            _THRESHOLD_GRID[index],
            good_counts.total(),
            rejected[0],
            junk_counts.total(),
            rejected[1],
        )

    def count_errors(cutoff: Cutoff) -> int:
        return cutoff.good_rejected + cutoff.junk - cutoff.junk_rejected

    max_rejections = max_allowed_failures(good_counts.total(), rate, alpha)
    candidates = map(evaluate_threshold, range(len(_THRESHOLD_GRID)))
    certified = list(
        takewhile(lambda cutoff: cutoff.good_rejected <= max_rejections, candidates)
    )
    min_errors = min(map(count_errors, certified), default=None)
    best = [cutoff for cutoff in certified if count_errors(cutoff) == min_errors]
    return best[len(best) // 2] if best else None


def _stratum_index(column: str, strata: list[str]) -> Column:
    """Return the 1-based index of a row's stratum in `strata`, or 0 if it is not listed."""
    position = F.array_position(
        F.lit(strata).cast("array<string>"), F.col(column).cast("string")
    )
    return F.coalesce(position.cast("int"), F.lit(0))


def _worst_rule(rules: Sequence[QualityRule]) -> Column:
    """Return a struct of the highest `severity` (ratio divided by limit) and its `rule` name."""

    def score_rule(rule: QualityRule) -> Column:
        ratio = F.col(rule.numerator) / F.greatest(rule.denominator, F.lit(1))
        return F.struct(
            (ratio / rule.limit).alias("severity"), F.lit(rule.name).alias("rule")
        )

    return F.array_max(F.array(*map(score_rule, rules)))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _slice_from(array: Column, index: int) -> Column:
    return F.slice(array, index + 1, F.size(array))


def _window_hashes(tokens: Column) -> Column:
    """Return a 64-bit hash of each `REPEAT_WINDOW`-word window, using three passes instead of eight."""

    def extend_windows(hashes: Column, step: int) -> Column:
        def combine(current: Column) -> Column:
            heads = F.slice(current, 1, F.greatest(F.size(current) - step, F.lit(0)))
            return F.zip_with(
                heads,
                _slice_from(current, step),
                lambda head, tail: F.xxhash64(head, tail),
            )

        return _bind(hashes, combine)

    window_size = 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        tokens = extend_windows(tokens, step)
        window_size = window_size + step
    return tokens


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows, sorting by hash to make duplicates adjacent."""

    def get_matching_starts(left: Column, right: Column) -> Column:
        return F.when(
            left.hash == right.hash, F.array(left.start, right.start)
        ).otherwise(F.array())

    def find_duplicate_starts(ordered: Column) -> Column:
        return F.sort_array(
            F.flatten(F.zip_with(ordered, _slice_from(ordered, 1), get_matching_starts))
        )

    def get_span_length(start: Column, next_start: Column) -> Column:
        return F.least(next_start - start, F.lit(REPEAT_WINDOW))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.zip_with(starts, _slice_from(starts, 1), get_span_length)
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    windows = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    repeated_count = _bind(
        _bind(F.sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), repeated_count
    ).otherwise(0)
