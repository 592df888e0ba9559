"""Toxicity scoring with a learned lexicon, fuzzy matching and down-weighted quotations.

Spark counts each word's occurrences in labelled documents, and the words and stems that predict
the toxic label form the lexicon. `mentions` finds them in full texts, including misspellings, and
scores the window around each. Logistic regression maps a text's evidence and length to a score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import arrays
from barloom.llm.calibration import fit_logistic, sigmoid
from barloom.llm.columns import document_id, document_text
from barloom.llm.frames import materialize, seeded_sample
from barloom.llm.levenshtein import SUFFIX_WILDCARD
from barloom.llm.mentions import Lexicon, MentionFinder, Mentions, Tokens

# Priors: the number of abusive words in a corpus, their rate in clean documents relative to other
# words, and the probability that an unseen fuzzy match is a misspelling.
_EXPECTED_TERMS = 200
_CLEAN_RATE = 0.05
_VARIANT_CONFIDENCE = 0.8
_MIN_LOG_ODDS = -2.5
_SEED_LOG_ODDS = 10.0
# Intercept, evidence and length weights without labels: one direct mention makes a text toxic.
_PRIOR_WEIGHTS = (-3.0, 6.0, 0.0)
_TYPICAL_WORDS = 200

_MAX_TERM_LENGTH = 40
_STEM_LENGTHS = range(3, 9)
_BENIGN_WORDS_PER_TERM = 20

_SCORE_SCHEMA = (
    "doc_id long, score double, "
    "mentions array<struct<start: long, end: long, term: string, edits: long, abuse: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for a text's evidence and length."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and the `mentions` that explain it for each row.

        Each mention holds its byte range, matched term, edit distance and the `abuse` score of its
        window. Scores depend only on the text, with null treated as empty. No shuffle is required.
        """
        lexicon, weights = self.lexicon, self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            finder = MentionFinder(lexicon)
            terms = pa.array(lexicon.terms, pa.string())
            for batch in arrays.slice_batches(batches):
                mentions = finder.find(tokens := Tokens(batch["text"]))
                features = _features(tokens, mentions, lexicon.log_odds[mentions.term])
                fields = mentions._asdict() | {"term": terms.take(mentions.term)}
                mention_structs = (
                    pa.record_batch(fields)
                    .drop_columns(["text", "weight"])
                    .to_struct_array()
                )
                bounds = mentions.text.searchsorted(np.arange(len(batch) + 1))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": sigmoid((features * weights).sum(axis=1)),
                        "mentions": pa.ListArray.from_arrays(bounds, mention_structs),
                    }
                )

        return documents.select(document_id(), document_text()).mapInArrow(
            score_batches, _SCORE_SCHEMA
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_labels: int = 200_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model from `labels`, which has the columns `doc_id` and `toxic` (1 or 0).

    Null labels are ignored, and conflicting labels resolve to toxic. Without labels the lexicon
    contains only the seed terms; with neither, every text gets a low score.

    Args:
        seed_terms: Words, or stems such as `nitwit*`, treated as abusive regardless of the labels.
        max_labels: Maximum number of labelled documents in the seeded training sample.
        max_terms: Maximum number of learned terms. Those with the highest log odds are kept.
    """
    doc_labels_df = (
        labels.groupBy(document_id()).agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    sample_df = F.broadcast(seeded_sample(doc_labels_df, max_labels, "doc_id"))
    train_df = documents.select(document_id(), document_text()).join(
        sample_df, "doc_id"
    )

    usage_df = train_df.mapInArrow(
        _extract_word_usage, "word string, context long, clean long"
    )
    agg_exprs = F.count_distinct("context").alias("toxic"), F.sum("clean").alias(
        "clean"
    )
    word_counts_df = materialize(usage_df.groupBy("word").agg(*agg_exprs))
    vocab_size, toxic_count, clean_count = word_counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((toxic_count or 0) + 1) / ((toxic_count or 0) + (clean_count or 0) + 2)
    # The change in a word's log odds of being abusive per clean and per toxic occurrence.
    log_likelihood_ratios = np.log(
        [_CLEAN_RATE, (1 - _CLEAN_RATE * (1 - base_rate)) / base_rate]
    )
    prior = math.log(min(_EXPECTED_TERMS / max(vocab_size, 1), 0.01))

    log_odds = (
        prior
        + F.col("clean") * log_likelihood_ratios[0]
        + F.col("toxic") * log_likelihood_ratios[1]
    ).alias("log_odds")
    candidates_df = word_counts_df.unionByName(_compute_stem_stats(word_counts_df))
    eligible_df = candidates_df.select("word", log_odds).filter(
        F.col("log_odds") >= _MIN_LOG_ODDS
    )
    seeds = dict.fromkeys(map(str.lower, seed_terms), _SEED_LOG_ODDS)
    terms = (
        seeds
        | dict(eligible_df.orderBy(F.desc("log_odds"), "word").take(max_terms))
        | seeds
    )
    lexicon = Lexicon(list(terms), np.array(list(terms.values())), np.ones(len(terms)))
    lexicon = _validate_variants(lexicon, word_counts_df, base_rate)
    return ToxicityModel(lexicon, _calibrate(lexicon, train_df, log_likelihood_ratios))


def _extract_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean document count, and one context per toxic document containing it.

    A context is a hash of the two neighbouring words. Counting distinct contexts prevents
    duplicates of one toxic document from making all its rare words look abusive.
    """
    for batch in arrays.slice_batches(batches, max_bytes=4 * 2**20):
        tokens = Tokens(batch["text"])
        vocab_size = len(tokens.distinct)
        hashes = tokens.words.hashes()
        prev_hashes = np.roll(hashes, 1) * (np.diff(tokens.text_of, prepend=-1) == 0)
        next_hashes = np.roll(hashes, -1) * (np.diff(tokens.text_of, append=-1) == 0)
        doc_word_keys = tokens.text_of * vocab_size + tokens.codes
        order = doc_word_keys.argsort()
        run_starts = arrays.run_bounds(doc_word_keys[order])[:-1]
        contexts = np.minimum.reduceat(
            (prev_hashes * arrays.HASH_MULTIPLIER + next_hashes)[order], run_starts
        )
        doc_indices, word_codes = np.divmod(
            doc_word_keys[order[run_starts]], vocab_size
        )

        lengths = np.diff(arrays.to_byte_buffer(tokens.distinct)[1])[word_codes]
        is_candidate = (lengths > 0) & (lengths <= _MAX_TERM_LENGTH)
        is_toxic = np.asarray(batch["toxic"])[doc_indices]
        toxic_mask = is_toxic & is_candidate
        clean_counts = np.bincount(word_codes[~is_toxic & is_candidate])
        clean_codes = np.flatnonzero(clean_counts)
        yield pa.record_batch(
            {
                "word": tokens.distinct.take(word_codes[toxic_mask]),
                "context": contexts[toxic_mask].view(np.int64),
                "clean": np.zeros(toxic_mask.sum(), np.int64),
            }
        )
        yield pa.record_batch(
            {
                "word": tokens.distinct.take(clean_codes),
                "context": pa.nulls(len(clean_codes), pa.int64()),
                "clean": clean_counts[clean_codes],
            }
        )


def _compute_stem_stats(word_counts_df: DataFrame) -> DataFrame:
    """For each word prefix, count the forms that are mostly toxic and those that are not.

    This detects inflected insults for which no single form is frequent enough.
    """
    word = F.col("word")
    stems = F.array(
        *(F.when(F.length(word) >= n, word.substr(1, n)) for n in _STEM_LENGTHS)
    )
    is_toxic = F.col("toxic") > F.col("clean")
    return (
        word_counts_df.withColumn("stem", F.explode(F.array_compact(stems)))
        .groupBy(F.concat("stem", F.lit(SUFFIX_WILDCARD)).alias("word"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )


def _validate_variants(
    lexicon: Lexicon, word_counts_df: DataFrame, base_rate: float
) -> Lexicon:
    """Separate misspellings from benign fuzzy matches, such as "closer" and "lower" for "loser".

    Variants that occur in several clean documents are treated as benign words. The labels of the
    remaining variants determine the confidence in unseen variants of the same term.
    """

    def find_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        stem_ids = np.flatnonzero(lexicon.is_stem())
        for batch in batches:
            term_ids, edits = automaton.match(
                batch["word"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("term", term_ids).filter(
                (edits > 0) | np.isin(term_ids, stem_ids)
            )

    schema = "word string, toxic long, clean long, term long"
    variants_df = materialize(word_counts_df.mapInArrow(find_variants, schema))
    is_benign = F.col("clean") > F.greatest("toxic", F.lit(1))
    benign_df = variants_df.filter(is_benign).orderBy(F.desc("clean"), "word")
    benign_rows = benign_df.take(_BENIGN_WORDS_PER_TERM * len(lexicon.terms))

    confidence = np.full(len(lexicon.terms), _VARIANT_CONFIDENCE)
    term_counts_df = (
        variants_df.filter(~is_benign).groupBy("term").sum("toxic", "clean")
    )
    for term_id, toxic_count, clean_count in term_counts_df.collect():
        excess_toxic = max(toxic_count - clean_count * base_rate / (1 - base_rate), 0)
        confidence[term_id] = (excess_toxic + _VARIANT_CONFIDENCE) / (
            toxic_count + clean_count + 1
        )
    return replace(
        lexicon,
        variant_trust=confidence,
        innocent=frozenset(row.word for row in benign_rows),
    )


def _features(tokens: Tokens, mentions: Mentions, log_odds: np.ndarray) -> np.ndarray:
    """Build one feature row per text: intercept, log-scaled evidence and log-scaled length."""
    lengths = np.diff(tokens.words.bounds)
    evidence = np.bincount(
        mentions.text, mentions.weight * sigmoid(log_odds), len(lengths)
    )
    columns = (
        np.ones(len(lengths)),
        np.log1p(evidence),
        np.log1p(lengths / _TYPICAL_WORDS),
    )
    return np.column_stack(columns)


def _calibrate(
    lexicon: Lexicon, train_df: DataFrame, log_likelihood_ratios: np.ndarray
) -> np.ndarray:
    """Fit the weights on leave-one-out term log odds, excluding each document's contribution."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = MentionFinder(lexicon)
        for batch in arrays.slice_batches(batches):
            mentions = finder.find(tokens := Tokens(batch["text"]))
            doc_contribution = log_likelihood_ratios[
                np.asarray(batch["toxic"], int)[mentions.text]
            ]
            _, evidence, length = _features(
                tokens, mentions, lexicon.log_odds[mentions.term] - doc_contribution
            ).T
            labelled = batch.drop_columns("text").append_column("evidence", evidence)
            yield labelled.append_column("length", length)

    schema = "doc_id long, toxic boolean, evidence double, length double"
    max_evidence_row = F.max(F.struct("evidence", "length", "toxic")).alias("row")
    # Deduplicate to one row per sampled label.
    features_df = (
        train_df.mapInArrow(extract_features, schema)
        .groupBy("doc_id")
        .agg(max_evidence_row)
    )
    table = features_df.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    ones = np.ones(len(table))
    features = np.column_stack([ones, table["evidence"], table["length"]])
    return fit_logistic(
        features, np.asarray(table["toxic"], float), ones, _PRIOR_WEIGHTS
    )
