"""Job entry points that run the models on a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.models import forecast, listing_models, segments
from lotline.models.training import SavedModel, ScoringResult
from lotline.session import resolve_output_dir
from lotline.sources.tables import read_cards, read_crawls, save_table


def _run_model(
    model_fn: Callable[..., ScoringResult],
    cards: DataFrame,
    output_dir: str | None,
    reuse_model: bool,
) -> DataFrame:
    base_dir = resolve_output_dir(cards.sparkSession, output_dir, "model")
    result = model_fn(cards, SavedModel(f"{base_dir}/model", reuse_model))
    save_table(result.report, f"{base_dir}/report")
    if result.training:
        metric_cols = [
            F.lit(value).alias(name)
            for name, value in result.training._asdict().items()
        ]
        save_table(
            cards.sparkSession.range(1, numPartitions=1).select(*metric_cols),
            f"{base_dir}/training",
        )
    return result.predictions


def asking_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the asking price of every listing, including unpriced ones, from location, type, rooms and title.

    Writes a test set ``report`` and, unless the model is reused, the ``model`` and its ``training`` summary.
    """
    return _run_model(
        listing_models.asking_price_model,
        read_cards(spark, data_dir),
        output_dir,
        reuse_model,
    )


def property_type_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the property type from the other card fields, to impute missing types and detect suspect ones.

    Writes a test set ``report`` and, unless the model is reused, the ``model`` and its ``training`` summary.
    """
    return _run_model(
        listing_models.property_type_model,
        read_cards(spark, data_dir),
        output_dir,
        reuse_model,
    )


def bedroom_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Impute the bedroom count for homes whose rooms text does not include it.

    Writes a test set ``report`` and, unless the model is reused, the ``model`` and its ``training`` summary.
    """
    return _run_model(
        listing_models.bedroom_imputation,
        read_cards(spark, data_dir),
        output_dir,
        reuse_model,
    )


def price_cut_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict from a listing's first observation whether its price will be cut.

    Writes a test set ``report`` and, unless the model is reused, the ``model`` and its ``training`` summary.
    """
    return _run_model(
        listing_models.price_cut_risk,
        read_cards(spark, data_dir),
        output_dir,
        reuse_model,
    )


def neighborhood_segments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cluster neighborhoods into market segments by price level and property mix."""
    return segments.neighborhood_segments(read_cards(spark, data_dir), count)


def new_listing_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks: int = forecast.HORIZON_WEEKS,
    crawls_per_week: float | None = None,
) -> DataFrame:
    """Forecast each city's new listings for the coming weeks, with a 90% prediction interval."""
    cards = read_cards(spark, data_dir)
    crawls = read_crawls(spark, data_dir)
    return forecast.new_listing_forecast(cards, crawls, weeks, crawls_per_week)


def forecast_backtest(
    spark: SparkSession, data_dir: str, weeks: int = forecast.HORIZON_WEEKS
) -> DataFrame:
    """Measure forecast accuracy by backtesting on the most recent weeks of history."""
    return forecast.forecast_backtest(
        read_cards(spark, data_dir), read_crawls(spark, data_dir), weeks
    )
