"""Empirical Bayes smoothing that shrinks each ad's click-through rate towards a global prior.

The beta-binomial likelihood depends on the data only through three histograms of per-ad counts:
clicks, impressions without a click, and impressions. Spark builds these in one pass, using bins
that are 0.1% wide. Counts below 1,000 get their own bin and 64-bit counts need under 44,000 bins,
so the cost of optimizing the prior is independent of the number of ads.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from adledger.sources.scratch import materialize, create_scratch_dir

MIN_PRIOR_PARAMETER = 1e-3
MAX_PRIOR_PARAMETER = 1e6

_BINS_PER_LOG_UNIT = 1000
_STIRLING_THRESHOLD = 16
_COUNT_TYPES = ("clicks", "misses", "impressions")


class BetaPrior(NamedTuple):
    """Parameters of a beta prior on click-through rates."""

    alpha: float
    beta: float


def is_valid_observation() -> Column:
    """Check that a row has an ad ID, positive impressions, and clicks between 0 and impressions."""
    impressions = F.col("impressions")
    return (
        F.col("ad_id").isNotNull()
        & (impressions > 0)
        & F.col("clicks").between(0, impressions)
    )


class _Histogram:
    """Histogram of positive counts, approximating a bin by two points with its mean and variance."""

    def __init__(self, bins: list[Row]):
        self.small = [(b.mean, b.ads) for b in bins if b.mean < _STIRLING_THRESHOLD]
        large_bins = [b for b in bins if b.mean >= _STIRLING_THRESHOLD]
        self.counts = np.array(
            [b.mean + sign * b.spread for b in large_bins for sign in (-1, 1)]
        )
        self.weights = np.repeat([b.ads / 2 for b in large_bins], 2)
        self.ads = sum(b.ads for b in bins)

    def log_rising(self, shape: float) -> float:
        """Return the sum over ads of `lgamma(count + shape) - lgamma(count) - lgamma(shape)`."""
        x, shifted = self.counts, self.counts + shape
        stirling = (x - 0.5) * np.log1p(shape / x) + shape * (np.log(shifted) - 1)
        large_sum = (self.weights * (stirling + (1 / shifted - 1 / x) / 12)).sum()
        small_sum = sum(
            num_ads * (math.lgamma(n + shape) - math.lgamma(n))
            for n, num_ads in self.small
        )
        return float(large_sum) + small_sum - self.ads * math.lgamma(shape)


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float, tolerance: float
) -> float:
    """Return the argmax of a unimodal function using golden-section search."""
    inverse_phi = (math.sqrt(5) - 1) / 2
    best = low + inverse_phi * (high - low)
    best_value = objective(best)
    while abs(high - low) > tolerance:
        candidate = low + inverse_phi * (best - low)
        candidate_value = objective(candidate)
        if candidate_value > best_value:
            high = best
            best = candidate
            best_value = candidate_value
        else:
            low, high = high, candidate
    return best


def _maximize_likelihood(
    clicks: _Histogram, misses: _Histogram, impressions: _Histogram
) -> BetaPrior:
    """Return the maximum-likelihood prior.

    The log-likelihood is concave for a fixed concentration (`alpha + beta`), so only the
    concentration needs a grid search.
    """

    def fit_at_concentration(log_concentration: float) -> BetaPrior:
        concentration = math.exp(log_concentration)
        min_shape = max(MIN_PRIOR_PARAMETER, concentration - MAX_PRIOR_PARAMETER)
        max_log_odds = abs(math.log((concentration - min_shape) / min_shape))

        def to_prior(log_odds: float) -> BetaPrior:
            return BetaPrior(
                concentration / (1 + math.exp(-log_odds)),
                concentration / (1 + math.exp(log_odds)),
            )

        return to_prior(
            _golden_section_search(
                lambda log_odds: score_prior(to_prior(log_odds)),
                -max_log_odds,
                max_log_odds,
                1e-5,
            )
        )

    def score_prior(prior: BetaPrior) -> float:
        return clicks.log_rising(prior.alpha) + misses.log_rising(prior.beta)

    def profile_log_likelihood(log_concentration: float) -> float:
        return score_prior(
            fit_at_concentration(log_concentration)
        ) - impressions.log_rising(math.exp(log_concentration))

    grid = np.linspace(
        math.log(2 * MIN_PRIOR_PARAMETER), math.log(2 * MAX_PRIOR_PARAMETER), 28
    )
    best_index = int(np.argmax([profile_log_likelihood(point) for point in grid]))
    bracket = grid[max(best_index - 1, 0)], grid[min(best_index + 1, len(grid) - 1)]
    best_prior = fit_at_concentration(
        _golden_section_search(profile_log_likelihood, *bracket, 1e-4)
    )
    return BetaPrior(
        *np.clip(best_prior, MIN_PRIOR_PARAMETER, MAX_PRIOR_PARAMETER).tolist()
    )


def fit_prior(ad_totals: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-ad `total_clicks` and `total_impressions` by maximum likelihood."""
    clicks = F.col("total_clicks")
    impressions = F.col("total_impressions")
    bins = (
        ad_totals.select(clicks, impressions - clicks, impressions)
        .toDF(*_COUNT_TYPES)
        .unpivot([], list(_COUNT_TYPES), "kind", "n")
        .filter(F.col("n") > 0)
        .groupBy("kind", F.floor(F.log("n") * _BINS_PER_LOG_UNIT))
        .agg(
            F.count("*").alias("ads"),
            F.avg("n").alias("mean"),
            F.stddev_pop("n").alias("spread"),
        )
        .collect()
    )
    return _maximize_likelihood(
        *(
            _Histogram(sorted(b for b in bins if b.kind == kind))
            for kind in _COUNT_TYPES
        )
    )


def compute_smoothed_rates(history: DataFrame) -> DataFrame:
    """Return each ad's totals, the fitted prior, and its posterior mean click-through rate."""
    totals = (
        history.filter(is_valid_observation())
        .groupBy("ad_id")
        .agg(
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
        )
    )
    totals = materialize(totals, create_scratch_dir(history.sparkSession, "ad-totals"))
    alpha, beta = fit_prior(totals)
    smoothed_ctr = (F.col("total_clicks") + alpha) / (
        F.col("total_impressions") + alpha + beta
    )
    return totals.withColumns(
        {
            "prior_alpha": F.lit(alpha),
            "prior_beta": F.lit(beta),
            "smoothed_ctr": smoothed_ctr,
        }
    )
