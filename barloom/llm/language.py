"""Language identification by the lowest cross-entropy per character, with calibrated rejection.

Each language gets a Kneser-Ney character model. Trial models are first trained with 10% of the
texts held out. The holdout set calibrates each language's cross-entropy rejection threshold, and
maps the margin over the runner-up to a confidence score. The final models use all texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.calibration import fit_logistic, sigmoid
from barloom.llm.columns import document_id, document_text
from barloom.llm.frames import materialize
from barloom.llm.kneser_ney import (
    UNIFORM_BITS,
    CharNGramModel,
    NGrams,
    build_models,
    count_ngrams,
    ngram_probabilities,
)

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
# Counts and models are keyed by one of these prefixes followed by the language name.
_TRIAL, _FINAL = "t", "f"
# Intercept and margin coefficient before calibration: a tie gets probability 0.5.
_PRIOR_WEIGHTS = (0.0, 2.0)

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, cross_entropy double, lead double, "
    "rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds."""

    order: int
    models: Mapping[str, CharNGramModel]
    limits: Mapping[str, float] = field(default_factory=dict)
    weights: tuple[float, float] = _PRIOR_WEIGHTS

    def predict(self, documents: DataFrame) -> DataFrame:
        """Predict each row's language independently from its full text, without a shuffle.

        Returns `doc_id` and these columns:

        - `lang_pred`: the language with the lowest `cross_entropy`, in bits per character. Ties
          go to the first language by name.
        - `score`: the probability that the prediction is correct, estimated from `lead`, the
          margin over the runner-up.
        - `rejected`: the cross-entropy exceeds that language's threshold, so the text is probably
          in an unknown language.

        Texts that are null or contain no letters are labeled `und` and rejected, with score 0.
        The same applies to every text if no models were trained.
        """
        return self._predict(
            documents.select(document_id(), document_text()), _PREDICTION_SCHEMA
        )

    def _predict(self, texts: DataFrame, schema: str) -> DataFrame:
        """Replace the `text` column with the prediction columns."""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                passthrough = {
                    name: batch[name] for name in batch.schema.names if name != "text"
                }
                yield pa.record_batch(
                    passthrough | self._judge(batch["text"].to_pylist())
                )

        return texts.mapInArrow(predict_batches, schema)

    def _judge(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        ngrams = NGrams(texts, self.order)
        lengths = np.diff(ngrams.bounds)
        non_empty = np.flatnonzero(lengths)
        languages = [*sorted(self.models), UNDETERMINED]
        # The last two rows are a uniform baseline, the runner-up when there is only one language.
        entropies = np.full((len(languages) + 1, len(texts)), float(UNIFORM_BITS))
        models = [self.models[lang] for lang in languages[:-1]]
        for row, probs in zip(entropies, ngram_probabilities(models, ngrams.distinct)):
            bits = np.add.reduceat(
                -np.log2(probs).take(ngrams.codes), ngrams.bounds[non_empty]
            )
            row[non_empty] = bits / lengths[non_empty]

        is_scorable = np.array(
            [bool(models) and any(map(str.isalpha, text)) for text in texts]
        )
        best = np.where(
            is_scorable, entropies[: max(len(models), 1)].argmin(axis=0), len(models)
        )
        best_idx = best, np.arange(len(texts))
        entropy, entropies[best_idx] = entropies[best_idx], np.inf
        margin = np.log1p(
            np.maximum(entropies.min(axis=0) - entropy, 0) * np.sqrt(lengths)
        )
        thresholds = np.array([self.limits.get(lang, np.inf) for lang in languages])
        return {
            "lang_pred": pa.array(languages).take(best),
            "score": is_scorable * sigmoid(self.weights[0] + self.weights[1] * margin),
            "cross_entropy": pa.array(entropy, mask=~is_scorable),
            "lead": pa.array(margin, mask=~is_scorable),
            "rejected": ~is_scorable | (entropy > thresholds[best]),
        }


def fit_language_identifier(
    documents: DataFrame,
    order: int = 4,
    false_rejection: float = 0.01,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on the `text` of every row with a non-null `lang`. Rows are not deduplicated.

    Args:
        order: Number of characters per n-gram.
        false_rejection: Allowed false rejection rate per language. A language with too few
            calibration texts to guarantee this rate rejects nothing.
        max_grams: Maximum total number of entries across all models, which are broadcast.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    examples = documents.select(F.col("lang").cast("string"), document_text()).dropna()
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    model_key = F.concat(F.when(is_holdout, _FINAL).otherwise(_TRIAL), "lang").alias(
        "model"
    )
    fold_counts = count_ngrams(examples.select(model_key, "text"), order)
    # A trial model's counts also contribute to the final model.
    model_keys = F.array_distinct(
        F.array("model", F.overlay("model", F.lit(_FINAL), 1))
    )
    counts = fold_counts.withColumn("model", F.explode(model_keys)).groupBy(
        "model", "gram"
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))

    models = build_models(counts, order, max_grams)
    trial, final = (
        LanguageIdentifier(
            order, {key[1:]: models[key] for key in models if key[0] == prefix}
        )
        for prefix in (_TRIAL, _FINAL)
    )
    schema = _PREDICTION_SCHEMA.replace("doc_id long", "lang string")
    predictions = materialize(
        trial._predict(examples.filter(is_holdout), schema).dropna()
    )
    return replace(
        final,
        limits=_fit_rejection_thresholds(predictions, false_rejection),
        weights=_fit_calibration_weights(predictions),
    )


def _fit_rejection_thresholds(
    predictions: DataFrame, false_rejection: float
) -> dict[str, float]:
    """Return each language's conformal quantile of cross-entropy, rounded up to 0.01 bits."""
    entropy_bin = (F.ceil(100 * F.col("cross_entropy")) / 100).alias("limit")
    lang_window = Window.partitionBy("lang")
    num_accepted = F.sum("count").over(lang_window.orderBy("limit"))
    meets_coverage = num_accepted >= (1 - false_rejection) * (
        F.sum("count").over(lang_window) + 1
    )
    histogram = (
        predictions.filter("lang = lang_pred").groupBy("lang", entropy_bin).count()
    )
    candidates = histogram.withColumn("is_enough", meets_coverage).filter("is_enough")
    return dict(candidates.groupBy("lang").min("limit").collect())


def _fit_calibration_weights(predictions: DataFrame) -> tuple[float, float]:
    """Fit a logistic model of prediction accuracy on a histogram of the margins."""
    aggregates = F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")
    histogram = predictions.groupBy(F.round("lead", 2)).agg(*aggregates).collect()
    margin, correct, total = np.reshape(sorted(histogram), (-1, 3)).T
    features = np.column_stack([np.ones(len(margin)), margin])
    return tuple(fit_logistic(features, correct, total, _PRIOR_WEIGHTS))
