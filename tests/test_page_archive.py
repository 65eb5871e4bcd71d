"""Tests that archive compaction deduplicates captures and writes files that support data skipping."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotline.operators.ranges import in_ranges, build_range_filter, parse_ranges
from lotline.plans.dashboard import pages_to_city_dashboard
from lotline.plans.loads import compact_page_archive, html_folder_ingest
from lotline.plans.scrape import scrape_to_clean_csv
from lotline.sources import page_archive
from lotline.sources.tables import read_table
from tests.site_pages import make_capture
from tests.support import (
    assert_same_rows,
    at,
    card,
    measured,
    collect_rows,
    read_table_rows,
    write_data_folder,
    write_table,
)

TEST_FILE_BYTES = 600_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 20 crawls of 12 pages in random order, plus their compacted archive. Random padding keeps pages large."""
    base_dir = tmp_path_factory.mktemp("pages")
    rng = Random(0)
    pages = [make_capture(n, n // 12, n % 12 + 1, [card(n, n)]) for n in range(240)]
    pages = [
        page | {"html": f"{page['html']}<!--{rng.randbytes(20_000).hex()}-->"}
        for page in pages
    ]
    crawls = [
        {"crawl_id": n, "search_id": 1, "started_at": at(days=n), "delivers": "pages"}
        for n in range(20)
    ]
    write_data_folder(
        base_dir / "raw", result_pages=rng.sample(pages, len(pages)), crawls=crawls
    )
    write_table(base_dir / "archive" / "crawls.parquet", "crawls", crawls)
    compact_page_archive(
        spark, f"{base_dir}/raw", f"{base_dir}/archive", file_bytes=TEST_FILE_BYTES
    )
    return base_dir


def file_sizes(base_dir) -> list[int]:
    return sorted(
        path.stat().st_size
        for path in base_dir.glob("archive/result_pages.parquet/*/*.parquet")
    )


def test_compacted_files_are_near_target_size(folder):
    assert all(
        0.5 * TEST_FILE_BYTES < size < 1.5 * TEST_FILE_BYTES
        for size in file_sizes(folder)[2:]
    )


@pytest.mark.parametrize(
    ("job", "options", "crawls"),
    [
        (scrape_to_clean_csv, {}, "0-19"),
        (scrape_to_clean_csv, {"crawls": "1-2"}, "1-2"),
        (pages_to_city_dashboard, {}, "19"),
    ],
)
def test_jobs_skip_out_of_range_files_and_return_same_rows(
    spark, folder, job, options, crawls
):
    pages_df = read_table(spark, f"{folder}/archive", "result_pages").where(
        in_ranges("crawl_id", parse_ranges(crawls))
    )
    in_range_sizes = dict(
        pages_df.where("page_no <= 3")
        .select("_metadata.file_path", "_metadata.file_size")
        .collect()
    )
    with measured(spark) as before:
        expected = collect_rows(job(spark, f"{folder}/raw", **options))
    with measured(spark) as after:
        assert_same_rows(job(spark, f"{folder}/archive", **options), expected)
    sizes = file_sizes(folder)
    assert (
        expected
        and before.bytes_read > 0.9 * sum(sizes)
        and after.bytes_read < 0.35 * sum(sizes)
    )
    # For each out-of-range file, a job still reads the footer and one buffer containing the IDs.
    assert after.bytes_read < 1.01 * sum(in_range_sizes.values()) + 100_000 * len(sizes)


def test_ingested_html_supports_data_skipping_without_compaction(
    spark, folder, tmp_path
):
    for page in read_table_rows(f"{folder}/raw", "result_pages")[:120]:
        (
            page_dir := tmp_path
            / f"saved/crawl_id={page['crawl_id']}/page_no={page['page_no']}"
        ).mkdir(parents=True)
        (page_dir / "page.html").write_text(page["html"])
    args = (
        spark,
        f"{tmp_path}/saved",
        "https://mirror.example.org/",
        f"{tmp_path}/archive",
        "utf-8",
    )
    assert html_folder_ingest(*args, file_bytes=TEST_FILE_BYTES).count() == 120
    with measured(spark) as metrics:
        assert collect_rows(scrape_to_clean_csv(spark, f"{tmp_path}/archive"))
    sizes = file_sizes(tmp_path)
    assert metrics.bytes_read < 0.4 * sum(sizes) and max(sizes) < 1.5 * TEST_FILE_BYTES
    with pytest.raises(FileExistsError):
        html_folder_ingest(*args)


def test_compaction_and_recompaction_write_unique_captures_in_contiguous_ranges(
    strained_spark, sample_dir, tmp_path
):
    rows = read_table_rows(sample_dir, "result_pages")
    rows += [
        rows[0] | {"capture_id": -1, "page_no": 0, "html": None, "headers": None},
        *rows[:1] * 80,
    ]
    data_dir = write_data_folder(tmp_path, result_pages=rows)
    captures = {row["capture_id"]: row for row in rows}
    for source, max_pages in ((data_dir, 3), (f"{tmp_path}/out", 1)):
        manifest = compact_page_archive(
            strained_spark, source, f"{tmp_path}/out", max_pages, file_bytes=30_000
        )
        manifest = manifest.orderBy(
            "within_limit", "crawl_id", "page_no", "capture_id"
        ).collect()
        file_nos = [
            file_no
            for (file_no, _), _ in groupby(
                manifest, lambda row: (row.file_no, row.within_limit)
            )
        ]
        assert (
            len(file_nos)
            == len(set(file_nos))
            == len(list(tmp_path.glob("out/result_pages.parquet/*/*.parquet")))
            > 3
        )
        for entry in manifest:
            html, headers = (
                captures[entry.capture_id][name] for name in ("html", "headers")
            )
            assert entry.html_sha256 == (
                None if html is None else sha256(html.encode()).hexdigest()
            )
            assert entry.header_count == (None if headers is None else len(headers))
            assert entry.within_limit == (1 <= entry.page_no <= max_pages)
    archive_df = read_table(strained_spark, f"{tmp_path}/out", "result_pages")
    assert_same_rows(
        archive_df,
        collect_rows(read_table(strained_spark, data_dir, "result_pages").distinct()),
    )


def test_large_file_is_sorted_in_parallel_and_covers_one_contiguous_range(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_archive, "SORT_BYTES", 300_000, raising=False)
    with measured(spark) as metrics:
        manifest = compact_page_archive(
            spark,
            f"{folder}/raw",
            str(tmp_path),
            file_bytes=sum(file_sizes(folder)) // 2,
        )
    manifest = manifest.orderBy(
        "within_limit", "crawl_id", "page_no", "capture_id"
    ).collect()
    file_nos = [file_no for file_no, _ in groupby(row.file_no for row in manifest)]
    assert metrics.most_shuffle_readers > 30
    assert (
        len(file_nos)
        == len(set(file_nos))
        == len(list(tmp_path.glob("result_pages.parquet/*/*.parquet")))
        == 3
    )
    assert sorted(row.capture_id for row in manifest) == list(range(240))


def test_ingested_file_has_small_row_groups_and_splits_across_tasks(spark, tmp_path):
    # Synthetic pages of random hex digits, enough to fill one file of about 24 MB.
    pages = [f"<!--{Random(n).randbytes(10_000).hex()}-->" for n in range(1_200)]
    for crawl_id, html in enumerate(pages):
        (page_dir := tmp_path / f"saved/crawl_id={crawl_id}/page_no=1").mkdir(
            parents=True
        )
        (page_dir / "page.html").write_text(html)
    manifest = html_folder_ingest(
        spark, f"{tmp_path}/saved", "https://mirror.example.org/", f"{tmp_path}/archive"
    )
    checksums = [row.html_sha256 for row in manifest.orderBy("crawl_id").collect()]
    assert checksums == [sha256(html.encode()).hexdigest() for html in pages]

    (metadata,) = map(
        pq.read_metadata, tmp_path.glob("archive/result_pages.parquet/*/*.parquet")
    )
    assert (
        max(
            metadata.row_group(n).total_byte_size
            for n in range(metadata.num_row_groups)
        )
        < 6 << 20
    )
    partitions_df = (
        read_table(spark, f"{tmp_path}/archive", "result_pages")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partitions_df.count() > 1


def test_range_filter_covers_all_ids_and_excludes_widest_gaps(spark):
    ids = spark.createDataFrame([[n] for n in (-9, -7, 3, 4, 5, 7, 40, None)], "id int")
    all_ids = spark.range(-50, 50)
    filtered_df = all_ids.where(build_range_filter(ids, "id", max_ranges=3))
    assert (
        filtered_df.collect()
        == all_ids.where(in_ranges("id", parse_ranges("-9--7, 3-7,40"))).collect()
    )
    assert (
        filtered_df.count() == 9
        and all_ids.where(build_range_filter(ids.limit(0), "id")).isEmpty()
    )
