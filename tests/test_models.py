"""Tests for model quality on held-out listings and for leakage of test labels into training."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lotline.models import forecast, jobs, listing_models, segments
from lotline.models.training import LinearEstimator
from lotline.operators.sightings import with_listing_id
from lotline.schemas import PROPERTY_TYPES
from lotline.sources.tables import read_cards
from tests.support import (
    assert_same_rows,
    at,
    card,
    frame,
    collect_rows,
    write_data_folder,
)


def get_train_test_splits(predictions):
    pdf = predictions.toArrow().to_pandas()
    assert pdf.listing_id.is_unique
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert (
        len(test) >= 300
        and (test.listing_id % 5 == 0).all()
        and (train.listing_id % 5 != 0).all()
    )
    return pdf, train, test


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def test_asking_price_model_beats_mean_baseline_and_saved_model_scores_new_listings(
    spark, sample_dir, tmp_path
):
    pdf, train, test = get_train_test_splits(
        jobs.asking_price_model(spark, sample_dir, str(tmp_path))
    )
    actual = np.log(test.amount.astype(float))
    rmse = root_mean_square(actual - np.log(test.predicted_price))
    baseline_rmse = root_mean_square(actual - np.log(train.amount.astype(float)).mean())
    assert (
        rmse <= 0.7 * baseline_rmse
        and pdf.predicted_price.between(10_000, 20_000_000).all()
    )
    assert tuple(spark.read.parquet(f"{tmp_path}/report").first()) == pytest.approx(
        (len(test), rmse, baseline_rmse)
    )
    summary = spark.read.parquet(f"{tmp_path}/training").first()
    assert summary.converged and summary.train_rows == len(train)

    new_cards = [
        card(1, 1, title="Casa de lujo", price=""),
        card(2, 2, title="Casa para reparar", price=""),
    ]
    new_dir = write_data_folder(tmp_path / "new", listing_cards=new_cards)
    expensive, cheap = sorted(
        jobs.asking_price_model(
            spark, new_dir, str(tmp_path), reuse_model=True
        ).collect()
    )
    assert expensive.predicted_price > 1.5 * cheap.predicted_price


def test_estimator_learns_rare_token_and_reports_non_convergence(spark):
    is_rare = F.col("id") < 50
    tokens = F.array(
        F.when(is_rare, "rare").otherwise("usual"), (F.col("id") % 7).cast("string")
    )
    columns = {
        "split": F.lit("train"),
        "tokens": tokens,
        "target": is_rare.cast("double"),
    }
    train_df = spark.range(200_000).withColumns(columns)
    estimator = LinearEstimator(LogisticRegression(), shrinkage=1, buckets=1024)
    model, summary = estimator.model_for(train_df, None)
    assert (
        summary.converged and model.transform(train_df.limit(1)).first().prediction == 1
    )
    assert estimator._replace(max_steps=1).model_for(train_df, None)[1] == (
        200_000,
        1,
        False,
    )


def test_model_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    parity = F.col("id") % 2
    columns = {
        "split": F.lit("train"),
        "tokens": F.array(parity.cast("string")),
        "target": parity.cast("double"),
    }
    train_df = spark.range(200, numPartitions=1).withColumns(columns)
    model, _ = LinearEstimator(
        LogisticRegression(), shrinkage=1, buckets=1024
    ).model_for(train_df, None)
    assert model.transform(train_df).where("prediction = target").count() == 200


def test_retraining_overwrites_saved_model(spark, awkward_dir, tmp_path):
    def train_and_list_stages() -> set[str]:
        jobs.bedroom_imputation(spark, awkward_dir, str(tmp_path))
        return {path.name for path in (tmp_path / "model" / "stages").iterdir()}

    assert train_and_list_stages().isdisjoint(train_and_list_stages())


def test_property_type_model_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    pdf, _, test = get_train_test_splits(
        jobs.property_type_model(spark, sample_dir, str(tmp_path))
    )
    is_correct = test.label == test.predicted_type
    assert is_correct.mean() >= 0.8 and pdf.predicted_type.isin(PROPERTY_TYPES).all()
    report = {
        row.label: row.accuracy
        for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert report == pytest.approx(is_correct.groupby(test.label).mean().to_dict())


def test_bedroom_imputation_beats_mean_baseline(spark, sample_dir):
    pdf, train, test = get_train_test_splits(jobs.bedroom_imputation(spark, sample_dir))
    baseline_rmse = root_mean_square(test.bedrooms - train.bedrooms.mean())
    assert (
        root_mean_square(test.bedrooms - test.predicted_bedrooms)
        <= 0.85 * baseline_rmse
    )
    assert pdf.predicted_bedrooms.between(1, 20).all()


def test_price_cut_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    pdf, _, test = get_train_test_splits(jobs.price_cut_risk(spark, sample_dir))
    was_cut = test.was_cut.to_numpy(bool)
    risk = test.cut_probability.to_numpy()
    assert np.greater.outer(risk[was_cut], risk[~was_cut]).mean() >= 0.62
    assert (
        abs(risk.mean() - was_cut.mean()) <= 0.1
        and pdf.cut_probability.between(0, 1).all()
    )


def test_price_cut_label_requires_one_week_of_history(spark):
    def make_history(listing_id: int, hours: float, *prices: str) -> list[dict]:
        offsets = np.linspace(0, hours, len(prices))
        return [
            card(n, listing_id, price=price, captured_at=at(hours=offsets[n]))
            for n, price in enumerate(prices)
        ]

    cards = make_history(1, 168, "$9", "$8", "$9") + make_history(
        5, 168, "$9", "$0", "$10"
    )
    cards += make_history(2, 167.9, "$9", "$8") + make_history(3, 0, "$0")
    predictions = listing_models.price_cut_risk(
        frame(spark, "listing_cards", cards)
    ).predictions
    labels = sorted(predictions.drop("cut_probability").collect())
    assert labels == [(1, "train", True), (2, "unlabeled", None), (5, "test", False)]


@pytest.mark.parametrize(
    ("model", "field", "other_value"),
    [
        (listing_models.asking_price_model, "price", "$19,999,999"),
        (listing_models.property_type_model, "type_1", "Comercial"),
        (listing_models.bedroom_imputation, "rooms", "19 Cuartos | 9 Baños"),
    ],
)
def test_held_out_labels_do_not_affect_any_prediction(
    spark, awkward_dir, model, field, other_value
):
    cards_df = with_listing_id(read_cards(spark, awkward_dir))
    is_held_out = F.col(field).isNotNull() & (F.col("listing_id") % 5 == 0)
    modified_df = cards_df.withColumn(
        field, F.when(is_held_out, other_value).otherwise(F.col(field))
    )
    before, after = (
        model(df.drop("listing_id")).predictions for df in (cards_df, modified_df)
    )
    columns = ["listing_id", before.columns[-1]]
    assert_same_rows(after.select(columns), collect_rows(before.select(columns)))


@pytest.mark.parametrize("listing_ids", [[5], [1], [1, 2, 5], [1, 2, 3, 4, 5]])
@pytest.mark.parametrize(
    "model",
    [
        listing_models.asking_price_model,
        listing_models.property_type_model,
        listing_models.bedroom_imputation,
        listing_models.price_cut_risk,
    ],
)
def test_models_predict_with_little_or_no_training_data(spark, model, listing_ids):
    cards = [
        card(10 * n + days, n, captured_at=at(days=days))
        for n in listing_ids
        for days in (0, 9)
    ]
    predictions = model(frame(spark, "listing_cards", cards)).predictions
    assert predictions.dropna(subset=predictions.columns[-1]).count() == len(
        listing_ids
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_price(
    spark, sample_dir
):
    pdf = jobs.neighborhood_segments(spark, sample_dir).toArrow().to_pandas()
    features = pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.45 * (scaled**2).sum().sum()
    log_prices = pdf.groupby("segment").log_median.mean()
    assert (
        list(log_prices.index) == [0, 1, 2, 3, 4]
        and log_prices[0] < log_prices[2] < log_prices[4]
    )


def test_single_neighborhood_gets_features_and_segment(strained_spark):
    listings = [
        ("Solar", "$10"),
        ("Finca", "$20"),
        ("Apt/WalkUp", "$40"),
        ("Casa", "$80"),
        ("Casa", "$0"),
        ("", "$5"),
    ]
    cards = [
        card(n, n, type_1=property_type, price=price)
        for n, (property_type, price) in enumerate(listings)
    ]
    cards += [card(n, n, location="Dos , Loma") for n in (10, 11)]
    [row] = segments.neighborhood_segments(
        frame(strained_spark, "listing_cards", cards)
    ).collect()
    assert row == ("Peñón", "Barrio-Alto", pytest.approx(np.log(30)), 0.5, 0.25, 0)


def make_crawl_history(spark, days_by_search: dict[int, list[int]]):
    """Build card and crawl DataFrames with 500 listings in each search's first crawl and about ten in later ones."""
    rng, cards, crawls = Random(0), [], []
    for search_id, days in days_by_search.items():
        for day in days:
            crawl_id = len(crawls)
            crawls.append(
                {
                    "crawl_id": crawl_id,
                    "search_id": search_id,
                    "started_at": at(days=day),
                }
            )
            for _ in range(500 if day == days[0] else rng.randint(8, 12)):
                cards.append(
                    card(
                        len(cards),
                        len(cards),
                        crawl_id=crawl_id,
                        captured_at=at(days=day),
                    )
                )
    return frame(spark, "listing_cards", cards), frame(spark, "crawls", crawls[1:])


def test_forecast_excludes_backlog_of_late_starting_search(strained_spark):
    tables = make_crawl_history(
        strained_spark, {1: list(range(6, 105, 7)), 2: list(range(76, 105, 7))}
    )
    assert forecast.new_listing_forecast(
        *tables, crawls_per_week=2
    ).first().expected == pytest.approx(20, abs=2)


def test_forecast_flags_backlog_when_history_is_shorter_than_warm_up(spark):
    weeks = forecast.new_listing_forecast(
        *make_crawl_history(spark, {1: [0, 1]})
    ).collect()
    assert [row.includes_backlog for row in weeks] == [True] * 4


def test_forecast_estimates_rate_despite_backlog_outage_and_partial_week(spark):
    days = [
        7 * week + weekday for week in range(15) if week != 11 for weekday in (0, 6)
    ][:-1]
    tables = make_crawl_history(spark, {1: days})

    weeks = forecast.new_listing_forecast(*tables).orderBy("week_start").collect()
    assert [row.week_start for row in weeks] == [
        at().date() + timedelta(weeks=week) for week in range(15, 19)
    ]
    assert all(
        row.expected == pytest.approx(20, abs=1)
        and 10 < row.low < 17
        and 23 < row.high < 32
        for row in weeks
    )
    assert not any(row.includes_backlog for row in weeks)
    doubled = forecast.new_listing_forecast(*tables, crawls_per_week=4).first()
    assert doubled.expected == pytest.approx(2 * weeks[0].expected)


def test_forecast_beats_naive_baseline(spark, sample_dir):
    scores = jobs.forecast_backtest(spark, sample_dir).toArrow().to_pandas()
    assert sorted(scores.weeks_ahead) == [1, 2, 3, 4]
    assert (
        scores.mean_error.mean() < scores.naive_error.mean()
        and scores.coverage.min() >= 0.85
    )
    assert scores.coverage.mean() <= 0.95


def test_varying_crawl_frequency_does_not_widen_prediction_interval(spark):
    days = [
        7 * week + weekday
        for week in range(15)
        for weekday in (range(7) if week % 2 else [6])
    ]
    week = forecast.new_listing_forecast(
        *make_crawl_history(spark, {1: days}), crawls_per_week=4
    ).first()
    assert 28 < week.low < week.expected < week.high < 53
