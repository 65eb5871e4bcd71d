"""Tests that all jobs handle empty tables and can be run from the command line."""

from pathlib import Path

import pytest

import lotline
from lotline import cli
from lotline.catalog import JOB_MODULES, get_all_jobs
from tests.site_pages import make_capture
from tests.support import card, write_data_folder, write_table

FILE_JOBS = {
    "large_csv_ingest",
    "mixed_encoding_scrape",
    *(name for name in get_all_jobs() if "_folder_" in name),
}
TABLE_JOBS = {
    name: job for name, job in get_all_jobs().items() if name not in FILE_JOBS
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(TABLE_JOBS[name](spark, empty_dir).collect()) == (
        8 if name == "card_field_profile" else 0
    )


def test_catalog_includes_all_job_modules():
    package_dir = Path(lotline.__file__).parent
    module_paths = [
        *package_dir.glob("plans/[a-z]*.py"),
        *package_dir.glob("*/jobs.py"),
    ]
    assert {f"{path.parent.name}.{path.stem}" for path in module_paths} == set(
        JOB_MODULES
    )


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_cli_passes_options_to_job(spark, tmp_path):
    pages = [make_capture(n, 1, n, [card(n, broker_alt="Otro Sol")]) for n in (1, 2)]
    data_dir = write_data_folder(tmp_path / "data", result_pages=pages)
    output_dir = tmp_path / "out"
    cli.main(
        [
            "scrape_to_clean_csv",
            f"--input={data_dir}",
            f"--output={output_dir}",
            "--max-pages=1",
            "--site-name=Otro",
        ]
    )
    assert [
        (row.page_no, row.Broker)
        for row in spark.read.parquet(f"{output_dir}/result").collect()
    ] == [(1, "Sol")]
    assert list((output_dir / "listings_csv").glob("*.csv"))


def test_city_summary_accepts_single_csv_file(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        'Price,City\n"$1,000",Loma\n,Loma\nLlame,Loma\n$5,\n'
    )
    command = [
        "csv_folder_city_summary",
        f"--input={tmp_path}/listings.csv",
        f"--output={tmp_path}",
        "--format=csv",
    ]
    cli.main(command)
    [report_path] = (tmp_path / "result").glob("*.csv")
    assert (
        report_path.read_text() == "City,properties_sold,average_price\nLoma,3,1000.0\n"
    )
    with pytest.raises(SystemExit, match="'Llame'"):
        cli.main([*command, "--strict"])


def test_cli_accepts_field_definitions(spark, tmp_path, capsys):
    data_dir = write_data_folder(
        tmp_path,
        pages=[{"page_id": 1, "url": "http://h/", "html": "<a href=x>hola</a>"}],
    )
    cli.main(
        [
            "extract_page_fields",
            "--input",
            data_dir,
            "--field=word=html/body/a",
            "--field=to=html/body/a@href",
        ]
    )
    assert "|hola|http://h/x|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("validate_prices --strict --input={}", "'Llame'"),
        ("city_summary --input={}/elsewhere", "listing_cards"),
    ],
)
def test_cli_exits_with_error_message_on_invalid_input(
    spark, tmp_path, command, message
):
    data_dir = write_data_folder(tmp_path, listing_cards=[card(1, price="Llame")])
    with pytest.raises(SystemExit, match=message):
        cli.main(command.format(data_dir).split())


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("comparable_listings --count=0", "invalid positive_number"),
        ("price_cut_risk --reuse-model", "its --output"),
    ],
)
def test_cli_rejects_invalid_options(capsys, command, message):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--input=anywhere"])
    assert message in capsys.readouterr().err


def test_follow_command_streams_from_landing_directory(spark, tmp_path):
    write_table(
        tmp_path / "landing" / "listing_cards.parquet" / "a.parquet",
        "listing_cards",
        [card(1)],
    )
    cli.main(
        [
            "follow",
            "city_summary",
            f"--input={tmp_path}/landing",
            f"--output={tmp_path}/out",
        ]
    )
    assert (
        cli.STREAM_JOBS["city_summary"](spark, f"{tmp_path}/out")
        .result()
        .first()
        .properties_sold
        == 1
    )
