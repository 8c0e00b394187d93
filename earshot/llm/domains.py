"""A text classifier that predicts the probability of each domain.

The model is a multinomial logistic regression on a hashed bag of words and a few surface
features, such as word repetition.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    to_ragged_bytes,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    to_struct_array,
    segment_sum,
)
from earshot.llm.sampling import MAX_LABELS, sample_by_label
from earshot.llm.tasks import apply_text_kernel, broadcast_model
from earshot.session import materialize_to_parquet

MEMBERSHIP_SCHEMA = "struct<n_tokens: long, posteriors: array<double>>"

_WORD_HASH_BITS = 18
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"",
    string.punctuation,
    "\n",
]
_CHAR_CLASS_MASKS = [
    np.isin(np.arange(256), list(chars.encode())) for chars in _CHAR_CLASSES
]
_NUM_SURFACE_FEATURES = len(_CHAR_CLASSES) + 4
_FEATURE_SCHEMA = "struct<words: array<int>, form: array<double>>"


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with just over 2**18 weights for each of its ``domains``."""

    domains: list[str]
    word_weights: np.ndarray
    form_weights: np.ndarray

    def membership(self, text: Column | str = "text") -> Column:
        """Return each full text's word count and its ``posteriors``, in ``domains`` order.

        Null text is treated as empty: it has no words but still gets posteriors.
        """
        model_bc = broadcast_model(self)

        def predict(texts: pa.Array) -> pa.Array:
            buckets, offsets, surface_features, word_counts = _extract_features(texts)
            probs = model_bc.value.posteriors(buckets, offsets, surface_features)
            row_offsets = np.arange(len(texts) + 1) * len(probs)
            return to_struct_array(
                n_tokens=word_counts,
                posteriors=to_list_array(probs.T.ravel(), row_offsets),
            )

        return apply_text_kernel(predict, MEMBERSHIP_SCHEMA, text)

    def posteriors(
        self, buckets: np.ndarray, offsets: np.ndarray, surface_features: np.ndarray
    ) -> np.ndarray:
        """Return softmax probabilities with shape ``(num_domains, num_texts)``."""
        logits = (self.form_weights[:, None] * surface_features).sum(axis=2)
        for logit, weights in zip(logits, self.word_weights, strict=True):
            logit += segment_sum(weights[buckets], offsets)
        exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=0)


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domain_col: str = "domain",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 30_000,
    sample_bytes: int = 12 << 20,
    words_per_domain: int = 200,
    epochs: int = 400,
) -> DomainClassifier:
    """Train a domain classifier on a sample of the documents labeled in ``labels_df``.

    The sample has at most ``sample_rows`` rows and about ``sample_bytes`` of untruncated text.
    Domains are balanced in both the sample and the loss, and each contributes its
    ``words_per_domain`` most discriminative words. Priors are the label frequencies before
    sampling. Rows with a null id, domain or text are ignored, and duplicate texts are sampled once.
    If no rows remain, the model has no domains.
    """
    id_labels_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("label")
    )
    label_counts = dict(
        id_labels_df.dropna().groupBy("label").count().take(MAX_LABELS + 1)
    )
    sampled_labels_df = F.broadcast(
        _sample_balanced(id_labels_df.dropna(), label_counts, sample_rows)
    )
    labeled_df = materialize_to_parquet(
        docs_df.select(id_col, text_col)
        .toDF("id", "text")
        .join(sampled_labels_df, "id")
    )

    def featurize(texts: pa.Array) -> pa.Array:
        buckets, offsets, surface_features, _ = _extract_features(texts)
        surface_features = to_list_array(
            surface_features.ravel(), np.arange(len(texts) + 1) * _NUM_SURFACE_FEATURES
        )
        return to_struct_array(
            words=to_list_array(buckets.astype(np.int32), offsets),
            form=surface_features,
        )

    sample = (
        sample_by_label(labeled_df, "label", "text", sample_bytes)
        .select(
            "draw",
            "label",
            apply_text_kernel(featurize, _FEATURE_SCHEMA, "text").alias("features"),
        )
        .orderBy("draw", "label")
        .limit(sample_rows)
        .select("label", "features.*")
        .toArrow()
    )
    domains, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    model = DomainClassifier(
        list(domains),
        np.zeros((len(domains), 1 << _WORD_HASH_BITS)),
        np.zeros((len(domains), _NUM_SURFACE_FEATURES)),
    )
    if len(domains) > 1:
        bucket_lists, surface_features = (
            sample[name].combine_chunks() for name in ("words", "form")
        )
        buckets, offsets = bucket_lists.flatten().to_numpy(), lengths_to_offsets(
            bucket_lists.value_lengths().to_numpy()
        )
        is_selected = _select_discriminative_words(
            buckets, targets[offsets_to_parent_indices(offsets)], words_per_domain
        )[buckets]
        offsets = lengths_to_offsets(segment_sum(is_selected, offsets, np.int64))
        surface_features = (
            surface_features.flatten().to_numpy().reshape(-1, _NUM_SURFACE_FEATURES)
        )
        _fit_adagrad(
            model, buckets[is_selected], offsets, surface_features, targets, epochs
        )
        model.form_weights[:, -1] += np.log([label_counts[name] for name in domains])
    return model


def _sample_balanced(
    labels_df: DataFrame, label_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash, roughly balanced across labels."""
    count_map = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )
    uniform_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 53)) / (1 << 53)
    approx_rank = uniform_hash * count_map.cast("map<string, long>")[F.col("label")]
    return labels_df.orderBy(approx_rank, "id", "label").limit(max_rows)


def _extract_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word buckets (with offsets), surface features and word count."""
    words, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    buckets = (hash_strings(words) >> 64 - _WORD_HASH_BITS).view(np.int64)
    keys = offsets_to_parent_indices(offsets) << _WORD_HASH_BITS | buckets
    adjacent_repeats = segment_sum(np.diff(keys, prepend=-1) == 0, offsets, np.int64)
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    distinct_counts = np.bincount(keys >> _WORD_HASH_BITS, minlength=len(texts))
    data, byte_offsets = to_ragged_bytes(texts)
    ratios = [
        segment_sum(mask[data], byte_offsets, np.int32) / (np.diff(byte_offsets) + 1)
        for mask in _CHAR_CLASS_MASKS
    ]
    ratios += [
        adjacent_repeats / (word_counts + 1),
        1 - (distinct_counts + 1) / (word_counts + 1),
    ]
    surface_features = np.column_stack(
        [*np.sqrt(ratios) * 4, np.log1p(word_counts) / 4, np.ones(len(texts))]
    )
    return (
        keys & (1 << _WORD_HASH_BITS) - 1,
        lengths_to_offsets(distinct_counts),
        surface_features,
        word_counts,
    )


def _select_discriminative_words(
    buckets: np.ndarray, domains: np.ndarray, top_k: int
) -> np.ndarray:
    """Return a mask of the ``top_k`` most over-represented hash buckets in each domain."""
    is_selected = np.zeros(1 << _WORD_HASH_BITS, bool)
    total_counts = np.bincount(buckets, minlength=len(is_selected))
    for domain in np.unique(domains):
        domain_counts = np.bincount(
            buckets[domains == domain], minlength=len(is_selected)
        )
        is_selected[
            np.argsort(
                -domain_counts / (total_counts - domain_counts + 2), kind="stable"
            )[:top_k]
        ] = True
    return is_selected


def _fit_adagrad(
    model: DomainClassifier,
    buckets: np.ndarray,
    offsets: np.ndarray,
    surface_features: np.ndarray,
    targets: np.ndarray,
    epochs: int,
) -> None:
    """Minimize class-balanced log loss with AdaGrad and an L1 penalty for sparse word weights."""
    one_hot = targets == np.arange(len(model.domains))[:, None]
    sample_weights = 1 / np.bincount(targets)[targets]
    l1_penalty = 2 / len(targets)
    active_buckets, dense_indices = np.unique(buckets, return_inverse=True)
    row_indices = offsets_to_parent_indices(offsets)
    word_scale = 1e-4
    surface_scale = 1e-4
    for _ in range(epochs):
        errors = (
            model.posteriors(buckets, offsets, surface_features) - one_hot
        ) * sample_weights
        gradient = np.array(
            [
                np.bincount(dense_indices, error[row_indices], len(active_buckets))
                for error in errors
            ]
        )
        word_scale = np.hypot(word_scale, gradient)
        new_weights = model.word_weights[:, active_buckets] - gradient / word_scale
        model.word_weights[:, active_buckets] = np.sign(new_weights) * (
            abs(new_weights) - l1_penalty / word_scale
        ).clip(0)
        gradient = errors @ surface_features
        surface_scale = np.hypot(surface_scale, gradient)
        model.form_weights[:] -= gradient / surface_scale
