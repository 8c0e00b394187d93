"""Language identification using character language models, with calibrated rejection.

Each language has an interpolated Kneser-Ney model. A text is assigned the language with the lowest
per-character cross-entropy, and is rejected if even that is implausibly high for a text of its
length. Prediction is a single pass with no shuffle.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    to_struct_array,
    segment_sum,
)
from earshot.llm.kneser_ney import (
    Table,
    extract_char_ngrams,
    estimate_model,
    build_suffix_levels,
    compute_probabilities,
)
from earshot.llm.sampling import sample_by_label
from earshot.llm.tasks import chunk_batches, apply_text_kernel, broadcast_model

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, cross_entropy: double, rejected: boolean>"
)

_CHUNK_BYTES = 1 << 20
_CALIBRATION_FOLDS = 4
_TAIL_FRACTION = 0.05
_TEMPERATURES = np.geomspace(0.1, 100, 61)
# Beyond roughly this length, variation between texts comes more from topic than sampling noise.
_SATURATION_LENGTH = 200
_MIN_MARGIN_BITS = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted language models. Their size is bounded by the ``sample_bytes`` of :func:`fit`."""

    languages: list[str]
    models: list[list[Table]]
    order: int
    usual_bits: np.ndarray
    limit: float = np.inf
    temperature: float = 1.0

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language from each full text alone, as a ``PREDICTION_SCHEMA`` struct.

        ``score`` is the probability of ``lang`` among the trained languages, with ties broken
        alphabetically. ``cross_entropy`` is in bits per character. A rejected text still reports
        its closest language. A text that is null or has no letters is ``und``, scores 0 and is
        rejected. If no languages were trained, all other texts are also ``und`` but not rejected.
        """
        broadcast = broadcast_model(self)
        return apply_text_kernel(
            lambda texts: broadcast.value.verdicts(texts),
            PREDICTION_SCHEMA,
            text,
            _CHUNK_BYTES,
        )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and text lengths (0 if no letters)."""
        ngrams = extract_char_ngrams(texts, self.order)
        levels = build_suffix_levels(ngrams.distinct)
        lengths = np.diff(ngrams.offsets)
        cross_entropy = np.zeros((len(texts), len(self.models)))
        for index, model in enumerate(self.models):
            neg_log_probs = -np.log2(compute_probabilities(model, levels))
            cross_entropy[:, index] = segment_sum(
                neg_log_probs[ngrams.sequence], ngrams.offsets
            ) / lengths.clip(min=1)
        return cross_entropy, lengths * ngrams.has_letter

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Compute the predictions of :meth:`identify` for one Arrow array of texts."""
        cross_entropy, lengths = self.measure(texts)
        is_blank = lengths == 0
        if not self.languages:
            return to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
                cross_entropy=pa.nulls(len(texts), pa.float64()),
                rejected=is_blank,
            )
        best_index = cross_entropy.argmin(axis=1)
        min_cross_entropy = cross_entropy.min(axis=1)
        confidence = _compute_posteriors(cross_entropy, lengths, self.temperature).max(
            axis=1
        )
        return to_struct_array(
            lang=pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_blank, 0, best_index + 1)
            ),
            score=np.where(is_blank, 0.0, confidence),
            cross_entropy=pa.array(min_cross_entropy, mask=is_blank),
            rejected=is_blank
            | (
                _compute_outlier_scores(
                    min_cross_entropy - self.usual_bits[best_index], lengths
                )
                > self.limit
            ),
        )


def fit(
    labelled_docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    order: int = 4,
    sample_bytes: int = 24 << 20,
    calibration_rows: int = 10_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on ``sample_bytes`` of full texts sampled from ``labelled_docs``.

    A quarter of the sample is held out first. Up to ``calibration_rows`` of those rows calibrate
    the score temperature and the rejection threshold, targeting ``false_rejection_rate`` on
    in-distribution texts. A text within one bit per character of its language's median is never
    rejected. The final models are trained on the full sample. Rows with a null language or no
    letters are ignored, and duplicate texts count once.
    """
    sample = sample_by_label(labelled_docs, lang, text, sample_bytes)
    is_holdout = F.col("draw") % _CALIBRATION_FOLDS == 0
    calibration_model = _train(sample.filter(~is_holdout), order)
    holdout = sample.filter(
        is_holdout & F.col("label").isin(calibration_model.languages)
    )
    return _calibrate(
        _train(sample, order),
        calibration_model,
        holdout,
        calibration_rows,
        false_rejection_rate,
    )


def _train(sample: DataFrame, order: int) -> LanguageIdentifier:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            labels = chunk["label"].to_numpy(zero_copy_only=False)
            for label in set(labels):
                ngrams = extract_char_ngrams(
                    chunk["text"].filter(labels == label), order
                )
                n_distinct = len(ngrams.distinct)
                packed = to_binary_array(
                    ngrams.distinct.ravel(), np.arange(n_distinct + 1) * order
                )
                columns = (
                    pa.repeat(label, n_distinct),
                    packed.cast("binary"),
                    np.bincount(ngrams.sequence),
                )
                yield pa.record_batch(list(columns), ["label", "gram", "n"])

    def build_model(ngram_counts: pa.Table) -> pa.Table:
        ngrams = (
            to_ragged_bytes(ngram_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        tables = [
            tuple(table)
            for table in estimate_model(ngrams, ngram_counts["n"].to_numpy())
        ]
        return pa.table(
            {"label": ngram_counts["label"][:1], "model": [pickle.dumps(tables)]}
        )

    model_rows = sorted(
        sample.mapInArrow(count_ngrams, "label string, gram binary, n long")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("label")
        .applyInArrow(build_model, "label string, model binary")
        .collect()
    )
    models = [
        [Table(*table) for table in pickle.loads(row.model)] for row in model_rows
    ]
    return LanguageIdentifier(
        [row.label for row in model_rows], models, order, np.zeros(len(model_rows))
    )


def _calibrate(
    final_model: LanguageIdentifier,
    calibration_model: LanguageIdentifier,
    holdout: DataFrame,
    max_rows: int,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Calibrate ``final_model`` by evaluating ``calibration_model`` on held-out texts, if any."""
    broadcast = broadcast_model(calibration_model)

    def score_texts(texts: pa.Array) -> pa.Array:
        cross_entropy, lengths = broadcast.value.measure(texts)
        offsets = np.arange(len(cross_entropy) + 1) * cross_entropy.shape[1]
        return to_struct_array(
            bits=to_list_array(cross_entropy.ravel(), offsets), n=lengths
        )

    scores = apply_text_kernel(
        score_texts, "struct<bits: array<double>, n: long>", "text", _CHUNK_BYTES
    )
    rows = (
        holdout.select("draw", "label", scores.alias("measured"))
        .select("draw", "label", "measured.*")
        .filter(F.col("n") > 0)
        .orderBy("draw", "label")
        .take(max_rows)
    )
    if not rows:
        return final_model
    cross_entropy = np.array([row.bits for row in rows])
    lengths = np.array([row.n for row in rows])
    true_labels = np.array(
        [calibration_model.languages.index(row.label) for row in rows]
    )
    true_indices = np.arange(len(rows)), true_labels
    medians = {
        calibration_model.languages[index]: np.median(
            cross_entropy[true_indices][true_labels == index]
        )
        for index in set(true_labels)
    }
    excess_bits = cross_entropy.min(axis=1) - [medians[row.label] for row in rows]

    def log_loss(temperature: float) -> float:
        return -np.log(
            _compute_posteriors(cross_entropy, lengths, temperature)[true_indices]
            + 1 / len(rows)
        ).sum()

    return replace(
        final_model,
        usual_bits=np.array(
            [medians.get(language, np.inf) for language in final_model.languages]
        ),
        limit=_estimate_rejection_threshold(
            _compute_outlier_scores(excess_bits, lengths), false_rejection_rate
        ),
        temperature=min(_TEMPERATURES[::-1], key=log_loss),
    )


def _compute_outlier_scores(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Normalize excess bits per character by length, giving short texts more tolerance."""
    return excess_bits / np.sqrt(1 + _SATURATION_LENGTH / lengths.clip(min=1))


def _estimate_rejection_threshold(
    outlier_scores: np.ndarray, false_rejection_rate: float
) -> float:
    """Estimate an upper quantile, extrapolating an exponential tail if the sample is too small."""
    tail_start = np.quantile(outlier_scores, 1 - _TAIL_FRACTION)
    extrapolated = tail_start + (
        outlier_scores[outlier_scores >= tail_start] - tail_start
    ).mean() * np.log(_TAIL_FRACTION / false_rejection_rate)
    return float(
        max(
            extrapolated,
            np.quantile(outlier_scores, 1 - false_rejection_rate),
            _MIN_MARGIN_BITS,
        )
    )


def _compute_posteriors(
    cross_entropy: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute language posteriors with a temperature-scaled softmax.

    Characters are far from independent, so logits scale with the square root of the text length.
    """
    gap_to_best = cross_entropy - cross_entropy.min(axis=1, keepdims=True)
    odds = np.exp2(-gap_to_best * np.sqrt(lengths)[:, None] / temperature)
    return odds / odds.sum(axis=1, keepdims=True)
