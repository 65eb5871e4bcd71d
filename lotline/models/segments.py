"""Market segmentation: clusters of neighborhoods with a similar price level and property mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.quantiles import exact_quantiles
from lotline.operators.sightings import latest_cards
from lotline.schemas import APARTMENT_TYPES, LAND_TYPES
from lotline.session import materialize

NEIGHBORHOOD_KEYS = ("city", "neighborhood")
FEATURES = ("log_median", "land_share", "apartment_share")
MIN_LISTINGS = 3


def neighborhood_profiles(cards: DataFrame) -> DataFrame:
    """Return the log median price and the land and apartment shares of each neighborhood with enough listings."""
    listings = (
        latest_cards(cards, *NEIGHBORHOOD_KEYS, "base_type", "amount")
        .dropna()
        .where(F.col("amount") > 0)
    )
    listings = materialize(listings)
    medians = exact_quantiles(listings, NEIGHBORHOOD_KEYS, median=0.5).where(
        F.col("listings") >= MIN_LISTINGS
    )
    shares = listings.groupBy(*NEIGHBORHOOD_KEYS).agg(
        F.avg(F.col("base_type").isin(*LAND_TYPES).cast("int")).alias("land_share"),
        F.avg(F.col("base_type").isin(*APARTMENT_TYPES).cast("int")).alias(
            "apartment_share"
        ),
    )
    profiles = medians.withColumn("log_median", F.log("median")).join(
        shares, list(NEIGHBORHOOD_KEYS)
    )
    return profiles.select(*NEIGHBORHOOD_KEYS, *FEATURES)


def neighborhood_segments(cards: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the profiles with a k-means ``segment`` fitted on standardized features, numbered by ascending price."""
    profiles = materialize(neighborhood_profiles(cards))
    stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled = [
        (F.col(name) - mean) / (stddev or float("inf"))
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=1, tol=0.02).fit(features_df)

    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = F.lit([sorted(centers).index(center) for center in centers])
    return model.transform(features_df).select(
        *profiles.columns, segment_ids[F.col("prediction")].alias("segment")
    )
