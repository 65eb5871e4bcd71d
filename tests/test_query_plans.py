"""Check that the physical plans keep the properties the jobs rely on for large tables."""

import re

import pyarrow.parquet as pq
import pytest

from lotline.catalog import get_all_jobs
from lotline.operators.crawls import crawled_pages
from lotline.operators.listings import pages_to_listings
from lotline.operators.skew import join_large, top_n_per_key
from lotline.plans.dashboard import scrape_crawls
from lotline.sources.batch_tables import BatchLog
from lotline.sources.csv_exports import split_exports
from lotline.sources.tables import read_cards, read_table

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_pages_to_listings_uses_one_python_operator_and_no_shuffle(
    spark, sample_dir, plan_of
):
    nodes = steps(
        plan_of(pages_to_listings(read_table(spark, sample_dir, "result_pages")))
    )
    assert [
        node
        for node in nodes
        if node not in ("Scan", "Project", "Filter", "Generate", "ColumnarToRow")
    ] == ["MapInArrow"]


def test_cleaning_and_csv_parsing_run_in_jvm_without_shuffle(
    spark, sample_dir, plan_of
):
    records_df = split_exports(read_table(spark, sample_dir, "csv_exports"))
    for df in (JOBS["clean_listings"](spark, sample_dir), records_df):
        assert set(steps(plan_of(df))) <= {
            "Scan",
            "Project",
            "Filter",
            "Generate",
            "ColumnarToRow",
        }


def test_page_limit_is_pushed_down_and_html_is_not_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(crawled_pages(read_table(spark, sample_dir, "result_pages")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        "LessThanOrEqual(page_no,3)" in plan
        and "headers" not in get_scanned_columns(plan)
    )
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)


def test_pages_from_other_crawls_are_filtered_before_shuffle(
    strained_spark, sample_dir, plan_of
):
    captures_df = read_table(strained_spark, sample_dir, "result_pages")
    plan = plan_of(
        scrape_crawls(captures_df, strained_spark.range(50).toDF("crawl_id"))
    )
    assert not any(
        "html" in columns for columns in re.findall(r"\) Exchange\nInput.*", plan)
    )
    assert (
        "xxhash64(crawl_id"
        in plan[: re.search(r"(?m)^\(\d+\) MapInArrow", plan).start()]
    )


def test_page_last_modified_prunes_html_column(spark, sample_dir, plan_of):
    assert "html" not in get_scanned_columns(
        plan_of(JOBS["page_last_modified"](spark, sample_dir))
    )


def test_latest_card_selection_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["distinct_city_summary"](spark, sample_dir))
    assert "partial_max_by" in plan and "IsNotNull(title)" in plan
    assert not get_scanned_columns(plan) & {
        "broker_alt",
        "type_2",
        "published_at",
        "crawl_id",
    }
    assert not any(
        "title" in columns for columns in re.findall(r"\) Exchange\nInput.*", plan)
    )


@pytest.mark.parametrize(
    "name", ["crawl_order", "price_changes", "republished_listings", "card_freshness"]
)
def test_timeline_jobs_use_single_shuffle(spark, sample_dir, plan_of, name):
    assert steps(plan_of(JOBS[name](spark, sample_dir))).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    nodes = steps(
        plan_of(
            top_n_per_key(read_cards(spark, sample_dir), ["location"], ["card_id"], 3)
        )
    )
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_join_large_does_not_broadcast_despite_small_size_estimates(spark, plan_of):
    assert "BroadcastExchange" not in steps(
        plan_of(join_large(spark.range(3), spark.range(5), ["id"]))
    )


def test_time_range_filter_is_pushed_down_to_log_scan(
    spark, sample_dir, tmp_path, plan_of
):
    cards_df = read_cards(spark, sample_dir)
    log = BatchLog(spark, str(tmp_path), "received_at timestamp")
    log.append(cards_df, 0)
    assert "GreaterThanOrEqual(received_at" in plan_of(
        log.read_around(cards_df, "received_at")
    )
    column = pq.read_metadata(next(tmp_path.glob("*/*.parquet"))).row_group(0).column(0)
    assert column.physical_type == "INT64" and column.statistics.has_min_max
