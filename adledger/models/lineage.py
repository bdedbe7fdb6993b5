"""Group campaigns into families based on the ads that moved between them.

A family is a connected component of the graph that links campaigns sharing an ad.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.components import find_connected_components
from adledger.operators.keyed import all_not_null, lookup_join
from adledger.sources.scratch import materialize, create_scratch_dir


def _links(ad_campaigns: DataFrame) -> DataFrame:
    """Build edges from each of an ad's campaigns to its minimum campaign ID, avoiding all pairs."""
    valid_ad_campaigns = ad_campaigns.filter(all_not_null("ad_id"))
    moved_ads = (
        valid_ad_campaigns.groupBy("ad_id")
        .agg(F.min("campaign_id").alias("parent"), F.count("*").alias("campaigns"))
        .filter(F.col("campaigns") > 1)
    )
    return (
        lookup_join(valid_ad_campaigns, moved_ads, ["ad_id"], "inner")
        .select(F.col("campaign_id").alias("child"), "parent")
        .filter(F.col("child") != F.col("parent"))
        .distinct()
    )


def find_campaign_families(history: DataFrame) -> DataFrame:
    """Return each campaign with its family's ID (the minimum campaign ID), size and total cost."""
    scratch_dir = create_scratch_dir(history.sparkSession, "lineage")
    ad_campaigns = materialize(
        history.filter(all_not_null("campaign_id"))
        .groupBy("ad_id", "campaign_id")
        .agg(F.sum("cost").alias("cost")),
        scratch_dir / "ads",
    )
    components = find_connected_components(_links(ad_campaigns), scratch_dir)
    members = (
        ad_campaigns.groupBy("campaign_id")
        .agg(F.sum("cost").alias("cost"))
        .join(
            components.withColumnRenamed("child", "campaign_id"), "campaign_id", "left"
        )
        .withColumn("family_id", F.coalesce("parent", "campaign_id"))
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.sum("cost").alias("family_cost_cents")
    )
    return lookup_join(
        members.select("campaign_id", "family_id"), families, ["family_id"]
    )
