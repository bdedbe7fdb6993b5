"""Predict click-through rates (CTR) by hierarchical smoothing: global, goal type, campaign, ad.

Each level uses its parent's estimate as a prior and updates it with its own observations, so a
new ad falls back to its campaign's rate and a new campaign to its goal type's rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.models.smoothing import is_valid_observation
from adledger.operators.keyed import lookup_join
from adledger.schemas import KEY_COLUMNS
from adledger.sources.scratch import stash_measured, create_scratch_dir

# Impressions at which an ad has weight 0.5 in its campaign's rate. The weight saturates at 1.
HALF_WEIGHT_IMPRESSIONS = 1000

# Prior strength of the parent estimate: in ads for pooled levels, and in clicks for a single ad.
PRIOR_WEIGHT = 1.5
PRIOR_CLICKS = 4.0

_CAMPAIGN_KEYS = ("goalType", "campaign_id")


@dataclass(frozen=True)
class ClickRateModel:
    """A CTR model holding training totals by ad, campaign and goal type, and the global mean CTR."""

    evidence: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, history: DataFrame) -> ClickRateModel:
        """Fit the model on the valid rows of `history` in a single pass."""
        smoothed_impressions = F.col("impressions") + HALF_WEIGHT_IMPRESSIONS
        totals = (
            history.filter(is_valid_observation())
            .groupBy("ad_id", *_CAMPAIGN_KEYS)
            .agg(
                F.sum("impressions").alias("impressions"),
                F.sum("clicks").alias("clicks"),
            )
            .withColumns(
                {
                    "votes": F.col("impressions") / smoothed_impressions,
                    "voted_rate": F.col("clicks") / smoothed_impressions,
                }
            )
        )
        evidence, metrics = stash_measured(
            totals,
            create_scratch_dir(history.sparkSession, "click-rates"),
            rate=zero_if_null(F.try_divide(F.sum("voted_rate"), F.sum("votes"))),
        )
        return cls(evidence, metrics["rate"])

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add `predicted_ctr` to a DataFrame with `ad_id`, `campaign_id` and `goalType` columns."""
        prior_rate = F.col("predicted_ctr")
        predictions = ads.withColumn("predicted_ctr", F.lit(self.overall_rate))
        for level_keys in (_CAMPAIGN_KEYS[:1], _CAMPAIGN_KEYS):
            level_totals = self.evidence.groupBy(*level_keys).agg(
                F.sum("votes").alias("votes"), F.sum("voted_rate").alias("voted_rate")
            )
            smoothed_rate = (zero_if_null("voted_rate") + PRIOR_WEIGHT * prior_rate) / (
                zero_if_null("votes") + PRIOR_WEIGHT
            )
            predictions = lookup_join(predictions, level_totals, level_keys).select(
                *ads.columns, smoothed_rate.alias("predicted_ctr")
            )

        ad_totals = self.evidence.groupBy("ad_id").agg(
            F.sum("impressions").alias("own_impressions"),
            F.sum("clicks").alias("own_clicks"),
        )
        return lookup_join(predictions, ad_totals, ["ad_id"]).select(
            *ads.columns, _apply_observed_lift(prior_rate).alias("predicted_ctr")
        )


def _apply_observed_lift(prior_rate: Column) -> Column:
    expected_clicks = prior_rate * zero_if_null("own_impressions")
    lift = (zero_if_null("own_clicks") + PRIOR_CLICKS) / (
        expected_clicks + PRIOR_CLICKS
    )
    return F.least(prior_rate * lift, F.lit(1.0))


def train_and_predict(history: DataFrame, cutoff: date) -> DataFrame:
    """Train on dates before `cutoff` and return predictions and actuals for the remaining ad-days."""
    model = ClickRateModel.fit(history.filter(F.col("date") < cutoff))
    holdout = (
        history.filter(F.col("date") >= cutoff)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum(F.when(is_valid_observation(), F.col("impressions"))).alias(
                "impressions"
            ),
            F.sum(F.when(is_valid_observation(), F.col("clicks"))).alias("clicks"),
            F.max(F.struct(*_CAMPAIGN_KEYS)).alias("campaign"),
        )
        .filter(F.isnotnull("impressions"))
        .select(*KEY_COLUMNS, "impressions", "clicks", "campaign.*")
    )
    return model.predict(holdout).drop(*_CAMPAIGN_KEYS)
