"""Resample documents to target domain weights under soft domain membership.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, contributes an expected
``r * t * p[d]`` tokens to domain ``d``. Projected gradient descent finds the nonnegative rates that
minimize the squared error between these totals and their targets. The problem is underdetermined,
so a small ridge penalty favors the rates closest to those that would be correct if every posterior
were 0 or 1.

Each step shrinks a rate, adds the dot product of the document's posteriors with one short vector,
and clips the result. These steps are the only state: rates are recomputed from them on demand.
Each iteration is one aggregation over a narrow table, and texts are never shuffled.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.domains import DomainClassifier

_STEP_SIZES = [1.0, 1.5, 2.5, 4.0, 8.0, 20.0]
_RIDGE_PENALTY = 0.002
_DRAW_RANGE = 1 << 53


@dataclass
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token totals per domain."""

    max_rate: float
    wanted: np.ndarray
    expected: np.ndarray
    steps: list[tuple[float, np.ndarray]] = field(default_factory=list)

    def rate(self, posteriors: Column | str = "posteriors") -> Column:
        """Return the sampling rate (expected copies) of a document with the given posteriors."""
        initial_rate = F.lit(min(1.0, self.max_rate))
        return F.aggregate(
            _steps_to_literal(self.steps),
            initial_rate,
            lambda acc, step: self.moved(acc, step, posteriors),
        )

    def moved(
        self, rate: Column, step: Column, posteriors: Column | str = "posteriors"
    ) -> Column:
        """Apply one gradient step to ``rate`` and clip the result to ``[0, max_rate]``."""
        unclipped = rate * step["shrink"] + _dot(posteriors, step["push"])
        return F.least(F.greatest(unclipped, F.lit(0.0)), F.lit(self.max_rate))


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = float("inf"),
    tolerance: float = 0.01,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates from the ``n_tokens`` and ``posteriors`` columns of ``memberships``.

    Posteriors must be in the order of ``domains``. ``weights`` are normalized to sum to 1 over the
    domains that have tokens; missing weights default to 0. ``total_tokens`` defaults to the largest
    total that requires no domain to be upsampled. Rows with nulls contribute nothing, and duplicate
    rows each count. If no weighted domain has tokens, there is no target and every rate is 1.

    The descent stops once a step's relative improvement in loss is at most ``tolerance``, and
    warns if it reaches ``max_steps`` first. Infeasible targets are approximated.
    """
    if any(weight < 0 for weight in weights.values()) or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    memberships = memberships.select("n_tokens", "posteriors")
    gram_matrix = _evaluate_rates(
        memberships, F.col("posteriors"), len(domains), len(domains)
    )[0]
    available_tokens = gram_matrix.sum(axis=0)
    proportions = np.array([weights.get(domain, 0.0) for domain in domains]) * (
        available_tokens > 0
    )
    if not proportions.any():
        return Mixture(float(max_rate), available_tokens, available_tokens)
    proportions = proportions / proportions.sum()
    if total_tokens is None:
        total_tokens = (
            available_tokens[proportions > 0] / proportions[proportions > 0]
        ).min()
    mixture = Mixture(float(max_rate), proportions * total_tokens, available_tokens)
    baseline_rates = mixture.wanted / np.where(
        available_tokens > 0, available_tokens, 1
    )
    # With this preconditioner, a step size of 1 nearly reaches the targets unless rates are clipped.
    preconditioner = np.linalg.pinv(
        gram_matrix + _RIDGE_PENALTY * np.diag(available_tokens), hermitian=True
    )
    loss = _apply_best_step(
        [(0.0, baseline_rates)], mixture, memberships, baseline_rates, preconditioner
    )
    for _ in range(max_steps):
        descent_direction = _RIDGE_PENALTY * baseline_rates - preconditioner @ (
            mixture.expected - mixture.wanted
        )
        candidate_steps = [
            (1 - step_size * _RIDGE_PENALTY, step_size * descent_direction)
            for step_size in _STEP_SIZES
        ]
        previous_loss = loss
        loss = _apply_best_step(
            candidate_steps, mixture, memberships, baseline_rates, preconditioner
        )
        if previous_loss - loss <= tolerance * previous_loss:
            break
    else:
        warnings.warn(f"the rates still move after {max_steps} steps", stacklevel=2)
    return mixture


def copies(rate: Column | str, doc_id: Column | str, seed: int = 0) -> Column:
    """Stochastically round a rate to a copy count, reproducibly for a given id and seed."""
    uniform_draw = (
        F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(_DRAW_RANGE)) / _DRAW_RANGE
    )
    return F.floor(F.try_add(rate, uniform_draw))


def resample(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by :func:`copies`.

    Rows with the same id, including null, use the same random draw for rounding.
    """
    classified = docs.select(
        F.struct("*").alias("row"),
        classifier.membership(text)["posteriors"].alias("posteriors"),
    )
    n_copies = copies(mixture.rate(), F.col("row")[doc_id], seed).cast("int")
    return classified.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")


def _apply_best_step(
    candidate_steps: list[tuple],
    mixture: Mixture,
    memberships: DataFrame,
    baseline_rates: np.ndarray,
    preconditioner: np.ndarray,
) -> float:
    """Evaluate candidate steps in one pass, apply the best to ``mixture`` and return its loss."""
    baseline_rate = _dot("posteriors", F.lit(baseline_rates.tolist()))
    state = F.struct(mixture.rate().alias("rate"), baseline_rate.alias("anchor"))
    with_rates = memberships.select("n_tokens", "posteriors", F.inline(F.array(state)))
    rates = F.transform(
        _steps_to_literal(candidate_steps),
        lambda step: mixture.moved(F.col("rate"), step),
    )
    totals, squared_deviations = _evaluate_rates(
        with_rates, rates, len(candidate_steps), len(baseline_rates), F.col("anchor")
    )
    residuals = totals - mixture.wanted
    losses = ((residuals @ preconditioner) * residuals).sum(
        axis=1
    ) + _RIDGE_PENALTY * squared_deviations
    mixture.steps.append(candidate_steps[losses.argmin()])
    mixture.expected = totals[losses.argmin()]
    return losses.min()


def _evaluate_rates(
    memberships: DataFrame,
    rates: Column,
    n_candidates: int,
    n_domains: int,
    baseline_rate: Column | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate each candidate in the ``rates`` array.

    Returns the token totals per domain and the token-weighted squared deviations from
    ``baseline_rate``.
    """
    n_tokens, rate = F.col("n_tokens"), F.col("col")
    terms = [
        *(
            rate * F.get("posteriors", domain_index)
            for domain_index in range(n_domains)
        ),
        (rate - baseline_rate) ** 2,
    ]
    sums = np.zeros((n_candidates, len(terms)))
    by_candidate = memberships.select("*", F.posexplode(rates)).groupBy("pos")
    for candidate_index, *row in by_candidate.agg(
        *(F.zeroifnull(F.sum(n_tokens * x)) for x in terms)
    ).collect():
        sums[candidate_index] = row
    return sums[:, :-1], sums[:, -1]


def _steps_to_literal(steps: list[tuple]) -> Column:
    step_array = F.array(
        *(
            F.struct(F.lit(shrinkage), F.lit(update.tolist()))
            for shrinkage, update in steps
        )
    )
    return step_array.cast("array<struct<shrink: double, push: array<double>>>")


def _dot(left: Column | str, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
