"""Models that predict one listing attribute from the other card fields."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.prices import (
    MAX_PLAUSIBLE_PRICE,
    MIN_PLAUSIBLE_PRICE,
    is_plausible_price,
)
from lotline.functions.property_types import is_repossessed
from lotline.functions.text import extract_first_match, strip_text
from lotline.functions.times import SECONDS_PER_HOUR, seconds_between
from lotline.models.training import (
    TEST,
    LinearEstimator,
    SavedModel,
    ScoringResult,
    log_bucket,
    error_report,
    assign_split,
    build_feature_tokens,
)
from lotline.operators.sightings import derived_column, latest_cards, sightings
from lotline.schemas import CARD_ORDER, HOME_TYPES, PROPERTY_TYPES
from lotline.session import materialize

# Fallback predictions for when there is too little training data.
TYPICAL_PRICE = 200_000.0
TYPICAL_BEDROOMS = 3.0

BEDROOM_RANGE = (1, 20)
BEDROOMS_IN_TITLE = r"(?iU)([0-9]+)\s*(?:hab|cuartos|bed)"
# A listing must be observed this long before the absence of a price cut is a reliable negative label.
MIN_OBSERVATION_HOURS = 168


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def asking_price_model(
    cards: DataFrame, saved: SavedModel | None = None
) -> ScoringResult:
    """Predict asking prices with a hedonic regression of log price on location, type, rooms, lot size and title."""
    base_type = F.col("base_type")
    area = F.col("area_m2")
    input_cols = (
        "amount",
        "title",
        "city",
        "neighborhood",
        "base_type",
        "type_2",
        "bedrooms",
        "bathrooms",
        "area_m2",
    )
    examples = latest_cards(cards, *input_cols).select(
        "listing_id",
        assign_split(is_plausible_price(F.col("amount"))),
        "amount",
        F.log(F.col("amount") / TYPICAL_PRICE).alias("target"),
        build_feature_tokens(
            city=F.col("city"),
            place=F.struct("city", "neighborhood"),
            type=base_type,
            repossessed=is_repossessed(F.col("type_2")),
            bedrooms=F.struct(base_type.isin(*HOME_TYPES), "bedrooms"),
            bathrooms=F.col("bathrooms"),
            lot_size=F.struct(base_type, log_bucket(area)),
        ),
    )
    examples = materialize(examples)
    model, training = LinearEstimator(
        LinearRegression(solver="l-bfgs"), shrinkage=3
    ).model_for(examples, saved)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    price = _clamp(
        TYPICAL_PRICE * F.exp("prediction"), MIN_PLAUSIBLE_PRICE, MAX_PLAUSIBLE_PRICE
    )
    return ScoringResult(
        scored.select("listing_id", "split", "amount", price.alias("predicted_price")),
        error_report(scored, F.log(price / TYPICAL_PRICE)),
        training,
    )


def property_type_model(
    cards: DataFrame, saved: SavedModel | None = None
) -> ScoringResult:
    """Predict every listing's type from title, rooms, price and location. The report gives accuracy per type."""
    classes = F.lit(list(PROPERTY_TYPES))
    label = F.when(F.col("base_type").isin(*PROPERTY_TYPES), F.col("base_type"))
    examples = latest_cards(
        cards,
        "base_type",
        "title",
        "rooms",
        "bedrooms",
        "amount",
        "location",
        "area_m2",
    ).select(
        "listing_id",
        assign_split(label.isNotNull()),
        label.alias("label"),
        (F.array_position(classes, label) - 1).alias("target"),
        build_feature_tokens(
            price=log_bucket(F.col("amount"), per_doubling=2),
            shows_rooms=strip_text(F.col("rooms")) != "",
            bedrooms=F.col("bedrooms"),
            kind_of_place=F.substring_index(strip_text(F.col("location")), "-", 1),
            lot_size=log_bucket(F.col("area_m2")),
        ),
    )
    examples = materialize(examples)
    classifier = LogisticRegression(family="multinomial")
    model, training = LinearEstimator(
        classifier, shrinkage=3, buckets=2**14
    ).model_for(examples, saved)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    predicted_type = classes[F.col("prediction").cast("int")]
    predictions = scored.select(
        "listing_id", "split", "label", predicted_type.alias("predicted_type")
    )

    is_correct = (F.col("predicted_type") == F.col("label")).cast("int")
    test_by_label = predictions.where(F.col("split") == TEST).groupBy("label")
    report = test_by_label.agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    return ScoringResult(predictions, report, training)


def bedroom_imputation(
    cards: DataFrame, saved: SavedModel | None = None
) -> ScoringResult:
    """Estimate every home's bedroom count from its title, type, price and city, without using its rooms text."""
    listings = latest_cards(
        cards, "base_type", "bedrooms", "title", "type_2", "amount", "city"
    )
    title_bedrooms = extract_first_match(F.col("title"), BEDROOMS_IN_TITLE)
    fallback_tokens = build_feature_tokens(
        price=log_bucket(F.col("amount"), per_doubling=2),
        city=F.col("city"),
        type=F.col("base_type"),
        repossessed=is_repossessed(F.col("type_2")),
    )
    examples = listings.where(F.col("base_type").isin(*HOME_TYPES)).select(
        "listing_id",
        assign_split(F.col("bedrooms").between(*BEDROOM_RANGE)),
        "bedrooms",
        F.col("bedrooms").alias("target"),
        # If the title states the bedroom count, use it as the only feature; the others add no information.
        F.when(title_bedrooms.isNull(), fallback_tokens)
        .otherwise(F.array(title_bedrooms))
        .alias("tokens"),
    )
    examples = materialize(examples)
    estimator = LinearEstimator(
        LinearRegression(solver="l-bfgs"), shrinkage=10, buckets=2**16
    )
    model, training = estimator.model_for(examples, saved)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.lit(TYPICAL_BEDROOMS))
    )
    bedrooms = _clamp(F.col("prediction"), *BEDROOM_RANGE)
    return ScoringResult(
        scored.select(
            "listing_id", "split", "bedrooms", bedrooms.alias("predicted_bedrooms")
        ),
        error_report(scored, bedrooms),
        training,
    )


def _get_first_observations(cards: DataFrame) -> DataFrame:
    """Return each listing's earliest priced card and ``was_cut``, which is null if it was observed too briefly."""
    fields = (
        "amount",
        "title",
        "location",
        "type_1",
        "type_2",
        "rooms",
        "link",
        "broker_alt",
    )
    observed_secs = seconds_between(F.min("captured_at"), F.max("captured_at"))
    first_card = F.min_by(F.struct(*fields), F.struct(*CARD_ORDER))
    was_cut = F.when(
        observed_secs >= MIN_OBSERVATION_HOURS * SECONDS_PER_HOUR,
        F.min("amount") < first_card["amount"],
    )
    return (
        sightings(cards, *CARD_ORDER, *fields)
        .where(F.col("amount") > 0)
        .groupBy("listing_id")
        .agg(first_card.alias("first"), was_cut.alias("was_cut"))
        .select("listing_id", "was_cut", "first.*")
    )


def price_cut_risk(cards: DataFrame, saved: SavedModel | None = None) -> ScoringResult:
    """Predict from a listing's first card whether its price will be cut.

    The report is a calibration table of predicted and observed cut rates, in probability bins of width 0.1.
    """
    examples = _get_first_observations(cards).select(
        "listing_id",
        assign_split(F.col("was_cut").isNotNull()),
        "was_cut",
        F.col("was_cut").cast("double").alias("target"),
        build_feature_tokens(
            price=log_bucket(F.col("amount"), per_doubling=2),
            firm=derived_column("firm"),
            city=derived_column("city"),
            type=derived_column("base_type"),
            bedrooms=derived_column("bedrooms"),
            repossessed=is_repossessed(F.col("type_2")),
        ),
    )
    examples = materialize(examples)
    estimator = LinearEstimator(
        LogisticRegression(family="binomial"), shrinkage=20, buckets=2**16
    )
    model, training = estimator.model_for(examples, saved)
    scored = model.transform(examples) if model else examples
    probability = vector_to_array(F.col("probability"))[1] if model else F.lit(0.5)
    predictions = scored.select(
        "listing_id", "split", "was_cut", probability.alias("cut_probability")
    )

    report = (
        predictions.where(F.col("split") == TEST)
        .groupBy(
            (F.floor(10 * F.col("cut_probability")) / 10).alias("probability_from")
        )
        .agg(
            F.count("*").alias("test_rows"),
            F.avg("cut_probability").alias("predicted_share"),
            F.avg(F.col("was_cut").cast("int")).alias("observed_share"),
        )
    )
    return ScoringResult(predictions, report, training)
