"""Test parallel CSV reading against Python's csv module. The malformed files are synthetic."""

import csv
import io
from random import Random

import pytest

from lotline import cli
from lotline.operators import skew
from lotline.plans import dashboard, loads
from lotline.schemas import LISTING_COLUMNS
from lotline.session import session_setting
from lotline.sources.csv_folders import read_listings_csv
from lotline.sources.csv_records import read_csv_files
from lotline.sources.folders import InvalidInputError
from tests.support import measured


def with_split_size(spark, split_bytes: int):
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def reference_csv_rows(text: str) -> list[list[str | None]]:
    return [
        [value or None for value in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ][1:]


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_limit"), [(10**6, 100), (701, 100), (3001, 0)]
)
def test_parsing_random_text_matches_python_csv_regardless_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_NARROW_ROWS", broadcast_limit)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        " ",
        "\\",
        "ñ",
        '\n"' + "x,y\n" * 9,
    ]
    texts = {
        name: "Title,Link\n" + "".join(Random(name).choices(tokens, k=2500)) + 'a"\n"a'
        for name in "ab"
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    with with_split_size(spark, split_bytes), session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"
    ):
        records_df = read_csv_files(spark, str(tmp_path)).records
    actual = {
        (row.file[-1], row.row_no): row.misfit is None and [row.Title, row.Link]
        for row in records_df.collect()
    }
    reference_rows = {
        (name, row_no): row
        for name, text in texts.items()
        for row_no, row in enumerate(reference_csv_rows(text))
    }
    assert actual == {key: len(row) == 2 and row for key, row in reference_rows.items()}


def test_properly_quoted_special_characters_round_trip_for_any_column_count(
    spark, tmp_path
):
    rng, characters, expected = Random(0), '"""\\\\,, \t#\'\0\x01\r\ufeff\uffffa', {}
    for num_columns in (2, 5, 120):
        rows = [
            ["".join(rng.choices(characters, k=rng.randrange(4))) for _ in range(2)]
            for _ in range(3000)
        ]
        with open(tmp_path / f"{num_columns:03d}", "w", newline="") as file:
            csv.writer(file).writerows(
                [*row, *[""] * (num_columns - 2)] for row in [["Title", "Link"], *rows]
            )
        expected |= {
            (num_columns, row_no): [value or None for value in row]
            for row_no, row in enumerate(rows)
        }
    records = (
        read_csv_files(spark, str(tmp_path)).records.where("misfit IS NULL").collect()
    )
    assert {
        (int(row.file[-3:]), row.row_no): [row.Title, row.Link] for row in records
    } == expected


def test_single_file_is_read_in_parallel_and_preserves_row_order(spark, tmp_path):
    embedded_csv = 'Loma,"$1,000",2,Casa\n' * 150
    titles = [
        " a ",
        "NA",
        "null",
        'say "hi"',
        "back\\",
        "a\rb",
        "a\r\n\r\nb\r",
        embedded_csv,
        "x,y\n" * 900,
        None,
        "ñ😀",
    ]
    rows = [["Loma", f"${i},000", i, title] for i, title in enumerate(titles * 2)]
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["City", "Price", "Bedrooms", "Title"], *rows, rows[0]]
        )
    with with_split_size(spark, 1500), measured(spark) as metrics:
        listings_df = loads.large_csv_ingest(
            spark, f"{tmp_path}/big.csv", f"{tmp_path}/out"
        )
    assert metrics.first_stage_tasks > 8 and listings_df.columns == [
        "row_no",
        *LISTING_COLUMNS,
    ]
    actual = (
        listings_df.select("row_no", "City", "Price", "Bedrooms", "Title")
        .orderBy("row_no")
        .collect()
    )
    assert actual == [(row_no, *row) for row_no, row in enumerate([*rows, rows[0]])]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    rng = Random(0)
    text = (
        "Price,City\n"
        + "".join(f'"${rng.getrandbits(300)}",Loma\n' for _ in range(20_000))
        + '1,"a\nb"\n'
    )
    (tmp_path / "big.csv").write_text(text)
    with measured(spark) as metrics:
        assert read_listings_csv(spark, str(tmp_path)).toArrow().num_rows == 20_001
    assert metrics.bytes_shuffled < len(text) / 100


def test_malformed_records_leave_no_row_number_gaps_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    def ingest(text: str) -> tuple[list, list]:
        (tmp_path / "a.csv").write_text(text)
        listings_df = loads.large_csv_ingest(
            spark, f"{tmp_path}/a.csv", f"{tmp_path}/out"
        ).select("row_no", "City")
        return sorted(listings_df.collect()), sorted(
            spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
        )

    listings, quarantined = ingest(
        '\n"odd\nname",Price,City\n,$1,Loma\nshort\n\n,$2,Río\n,"$3\n",Río,wide\n,$4,Mar'
    )
    assert listings == [(0, "Loma"), (1, "Río"), (2, "Mar")] and quarantined == [
        (2, "short"),
        (4, ',"$3\n",Río,wide'),
    ]
    assert ingest("Price,City\n") == ([], [])


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("Title,Price\nCasa,$1\n", "lacks City"),
        ("Price,City\r$1,Loma\r", "carriage return"),
        ("", "with a header"),
    ],
)
def test_rejects_invalid_file_by_name(spark, tmp_path, text, message):
    (tmp_path / "odd.csv").write_bytes(text.encode())
    with pytest.raises(SystemExit, match=f"odd.csv: .*{message}"):
        cli.main(
            [
                "large_csv_ingest",
                f"--input={tmp_path}/odd.csv",
                f"--output={tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_unclosed_quote_raises_instead_of_loading_file_in_one_task(spark, tmp_path):
    (tmp_path / "open.csv").write_text(
        'Price,City\n$1,Loma\n$2,"Loma\n' + "$3,Loma\n" * 1000
    )
    with with_split_size(spark, 1000), pytest.raises(
        InvalidInputError, match="open.csv: a quote in record 2 "
    ):
        read_csv_files(spark, str(tmp_path), max_record_bytes=3000)


def test_file_with_unrecognized_header_is_not_silently_dropped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("Price,City\n$4,Loma\n")
    (tmp_path / "in" / "lower.csv").write_text(
        "title,price,city\nCasa,$1,Loma\nCasa,$2,Loma\n"
    )
    assert dashboard.csv_folder_city_summary(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect() == [("Loma", 1, 4)]
    [rejected] = spark.read.parquet(f"{tmp_path}/out/refused_files").collect()
    assert rejected.file.endswith("lower.csv") and rejected[2:] == (
        2,
        "its header lacks Price and City",
    )
    with pytest.raises(
        InvalidInputError, match="lower.csv: its header names no listing column"
    ):
        read_listings_csv(spark, f"{tmp_path}/in")
