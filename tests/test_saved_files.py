"""Test CSV and JSON input against Python's standard library parsers. The corrupted files are synthetic."""

import csv
import io
import json
import re
from random import Random

import pytest
from pyspark.errors import AnalysisException

from lotline.plans import dashboard, loads
from lotline.quality.jobs import export_audit
from lotline.schemas import COUNT_COLUMNS, LISTING_COLUMNS, LISTING_SCHEMA, RAW_COLUMNS
from lotline.sources import csv_folders
from lotline.sources.csv_exports import (
    filter_well_formed_records,
    read_export_files,
    split_exports,
)
from lotline.sources.json_records import parse_records, read_records
from lotline.sources.tables import save_table
from tests.plain_rules import (
    amount,
    reference_city_report,
    reference_cleaned_listing,
    select_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    read_table_rows,
    write_data_folder,
)

CLEANED_FILE = 'Title,Price,City,Bedrooms\n" a, ""b""\nc ","$1,000",NA,3\nx\\,,NA,tres\n,$5,,\nshort\na,b,c,d,e\n'
INDEXED_FILE = ',City,Bedrooms,Neighborhood\r\n0, Peñón\xa0,, \r\n1,"two\r\nlines",99999999999,\r\n'
EDGE_CASE_FILES = [
    CLEANED_FILE,
    CLEANED_FILE,
    INDEXED_FILE,
    '"City","Price"\nLoma,$7\n\nLoma,Llame',
    "City,Price\nLoma,$9\nLoma,Llame,too wide\n",
    'Title,Link\n5" pipe,""\n"cut, off',
    'Title,Link\n"' + '"",' * 30_000 + '",long\n',
    "Title,Price\n",
    "",
    None,
]
EDGE_CASE_LINES = [
    "{}",
    ' {"Title": " a\\n\\"b\\" \\u00f1", "Type": null, "title": "no", "Debug": {"Price": "no"}}\n',
    '{"Price": 1200, "Rooms": true, "Link": ["a",1], "Location": "a , b", "Broker": ""}',
    '{"Title": "first", "Title": "second"}',
    '{"Title": "a"} trailing',
    '{"Title": "a"}{"Title": "b"}',
    '{"Title": "a"}, {"Title": "b"}',
    '{"Title": "a"}]',
    '{"Title": "a"}, {"_end_of_line": ""}',
    '{"Title": "a"}, {"_end_of_line": ""}]',
    '{"Title": "a"},',
    '{"Title": "a", "Debug": [{}',
    '{"Title": "a",}',
    '{"Title": "cut',
    "{'Title': 'a'}",
    '[{"Title": "a"}]',
    *["[]", "null", "7", '"text"', '""', "", " ", None],
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    exports = [
        {"export_id": n, "content": content}
        for n, content in enumerate(EDGE_CASE_FILES)
    ]
    records = [
        {"record_id": n, "crawl_id": 1, "payload": line}
        for n, line in enumerate(EDGE_CASE_LINES)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("files"),
        csv_exports=exports,
        card_records=records + records[:2],
    )


def reference_csv_records(exports: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return (well-formed, malformed) records, split by whether their field count matches the header."""
    well_formed, malformed = [], []
    for export in exports:
        header, *records = [
            row
            for row in csv.reader(io.StringIO(export["content"] or "", newline=""))
            if row
        ] or [[]]
        for record_no, record in enumerate(records, 1):
            layout = (
                "indexed"
                if header[0] == ""
                else "cleaned" if "City" in header else "raw"
            )
            row = {
                "export_id": export["export_id"],
                "layout": layout,
                "record_no": record_no,
            }
            row |= {
                name: dict(zip(header, record)).get(name) or None
                for name in LISTING_COLUMNS
            }
            for name in COUNT_COLUMNS:
                row[name] = (
                    int(row[name])
                    if row[name] and row[name].isdigit() and len(row[name]) < 10
                    else None
                )
            (well_formed if len(record) == len(header) else malformed).append(row)
    return well_formed, malformed


def filter_by_layout(layout: str, records: list[dict]) -> list[dict]:
    return [row for row in records if row["layout"] == layout]


def assert_quarantined(spark, output_dir, malformed: list[dict]) -> None:
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").drop("record"),
        select_columns(malformed, "export_id", "record_no"),
    )


def test_append_csv_exports(spark, data_dir, tmp_path):
    well_formed, malformed = reference_csv_records(
        read_table_rows(data_dir, "csv_exports")
    )
    expected = select_columns(well_formed, "export_id", "layout", *LISTING_COLUMNS)
    assert_same_rows(loads.append_csv_exports(spark, data_dir, str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/listings").count() == len(expected)
    assert_quarantined(spark, tmp_path, malformed)


def test_legacy_csv_conform(spark, data_dir, tmp_path):
    well_formed, malformed = reference_csv_records(
        read_table_rows(data_dir, "csv_exports")
    )
    expected = [
        row
        | {name: row[name] or 0 for name in COUNT_COLUMNS}
        | {name: row[name] and row[name].strip() for name in ("Neighborhood", "City")}
        for row in filter_by_layout("indexed", well_formed)
    ]
    result_df = loads.legacy_csv_conform(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, select_columns(expected, "export_id", *LISTING_COLUMNS))
    assert csv_folders.read_saved_listings(
        spark, f"{tmp_path}/listings_csv"
    ).count() == len(expected)
    assert_quarantined(spark, tmp_path, filter_by_layout("indexed", malformed))


def test_city_dashboard_from_csv(strained_spark, data_dir, tmp_path):
    well_formed, malformed = reference_csv_records(
        read_table_rows(data_dir, "csv_exports")
    )
    records = filter_by_layout("cleaned", well_formed)
    rejected_ids = {
        row["export_id"]
        for row in records
        if row["Price"] and amount(row["Price"]) is None
    }
    report = collect_rows(
        dashboard.city_dashboard_from_csv(strained_spark, data_dir, str(tmp_path))
    )
    assert_same_rows(
        report,
        reference_city_report(
            row for row in records if row["export_id"] not in rejected_ids
        ),
    )
    assert report == sorted(report, key=lambda row: row["City"])
    assert {
        row.export_id
        for row in strained_spark.read.parquet(f"{tmp_path}/refused_files").collect()
    } == rejected_ids
    assert_quarantined(strained_spark, tmp_path, filter_by_layout("cleaned", malformed))


def test_export_audit(strained_spark, data_dir):
    exports = read_table_rows(data_dir, "csv_exports")
    expected = []
    for export in exports:
        well_formed, malformed = reference_csv_records([export])
        original_id = min(
            other["export_id"]
            for other in exports
            if other["content"] == export["content"]
        )
        layout = next((row["layout"] for row in well_formed + malformed), None)
        expected.append(
            {
                "export_id": export["export_id"],
                "crawl_id": export["crawl_id"],
                "layout": layout,
                "records": len(well_formed),
                "misfit_records": len(malformed),
                "invalid_prices": sum(
                    bool(row["Price"]) and amount(row["Price"]) is None
                    for row in well_formed
                ),
                "copy_of": (
                    original_id
                    if layout and original_id != export["export_id"]
                    else None
                ),
            }
        )
    assert_same_rows(export_audit(strained_spark, data_dir), expected)


def test_csv_parsing_matches_python_reader_on_random_input(spark):
    rng = Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "$1", "ñ"]
    exports = [
        {"export_id": n, "content": "Title,Link\n" + "".join(rng.choices(tokens, k=14))}
        for n in range(2000)
    ]
    records_df = filter_well_formed_records(
        split_exports(frame(spark, "csv_exports", exports))
    )
    columns = ("export_id", "Title", "Link")
    assert_same_rows(
        records_df.select(*columns),
        select_columns(reference_csv_records(exports)[0], *columns),
    )


def reference_json_listing(line: str | None) -> dict | None:
    try:
        record = json.loads(line or "")
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    values = {name: record.get(name) for name in RAW_COLUMNS}
    return {
        name: (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )
        for name, value in values.items()
    }


def test_clean_records_to_csv(spark, data_dir, tmp_path):
    records = read_table_rows(data_dir, "card_records")
    expected = [
        row | reference_cleaned_listing(raw)
        for row in records
        if (raw := reference_json_listing(row["payload"]))
    ]
    result_df = loads.clean_records_to_csv(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, select_columns(expected, "record_id", "crawl_id", *LISTING_COLUMNS)
    )
    assert csv_folders.read_saved_listings(
        spark, f"{tmp_path}/listings_csv"
    ).count() == len(expected)
    malformed = [
        row for row in records if reference_json_listing(row["payload"]) is None
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), malformed)


@pytest.mark.parametrize(
    "reader", [csv_folders.read_saved_listings, csv_folders.read_listings_csv]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, reader):
    texts = [" a ", " ", '"', '""', 'a,"b"', "a\nb", "a\r\nb", "a\rb", "\n"]
    texts += ["\\", '\\"', "#1", "NA", "null", "ñ" * 99_999]
    listings = [
        {name: 3 if name in COUNT_COLUMNS else text for name in LISTING_COLUMNS}
        for text in texts
    ]
    listings.append(dict.fromkeys(LISTING_COLUMNS))
    csv_folders.write_listings_csv(
        frame(spark, f"card_id bigint, {LISTING_SCHEMA}", listings), f"{tmp_path}/saved"
    )
    assert_same_rows(reader(spark, f"{tmp_path}/saved"), listings)


def test_file_readers_resolve_columns_by_name(spark, tmp_path):
    (tmp_path / "new.csv").write_bytes(CLEANED_FILE.encode("utf-8-sig"))
    (tmp_path / "old.csv").write_bytes(INDEXED_FILE.encode())
    (tmp_path / "lines.json").write_text('{"Price": "$1"}\nnot JSON\n')

    records_df = filter_well_formed_records(
        split_exports(read_export_files(spark, str(tmp_path)))
    )
    assert dict(records_df.groupBy("layout").count().collect()) == {
        "cleaned": 3,
        "indexed": 2,
    }
    assert records_df.where("Title IS NOT NULL").count() == 2
    first_row = csv_folders.read_legacy_csv(spark, str(tmp_path / "old.csv")).first()
    assert (
        first_row.Title,
        first_row.Bedrooms,
        first_row.Neighborhood,
        first_row.City,
    ) == (None, 0, "", "Peñón")
    assert collect_rows(read_records(spark, str(tmp_path / "lines.json"))) == [
        dict.fromkeys(RAW_COLUMNS) | {"Price": "$1"}
    ]


def test_csv_folder_city_summary_uses_per_file_headers(strained_spark, tmp_path):
    files = {
        "a.csv": "\ufeffTitle,Price,City\nCasa,$10,Loma\nCasa,$1,000,Loma\nCasa,$5\nCity,,Loma\n",
        "b [copy].csv": 'City,Price,Title\r\nLoma,$30,"two\r\nlines"\r\nRío,Llame,Casa\r\n',
        "old/c.csv": ",Title,Rooms,Price,City\n0,Casa,,$7,Río\n",
        "raw.csv": "Title,Price,Link\nCasa,$99,Loma\n",
        "no header.csv": "Casa,$99,Loma\nTitle,Price,City\n",
        "empty.csv": "",
    }
    (tmp_path / "in" / "old").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    report_df = dashboard.csv_folder_city_summary(
        strained_spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert report_df.collect() == [("Loma", 3, 20), ("Río", 2, 7)]
    quarantined = strained_spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(row.file[-5:], row.record) for row in quarantined} == {
        ("a.csv", "Casa,$1,000,Loma"),
        ("a.csv", "Casa,$5"),
    }


def test_jsonl_folder_ingest_loads_valid_lines_and_quarantines_malformed_lines_verbatim(
    spark, tmp_path
):
    lines = [line.strip("\n") for line in EDGE_CASE_LINES if line is not None] * 2
    (tmp_path / "in" / "crawl_id=7").mkdir(parents=True)
    (tmp_path / "in" / "crawl_id=7" / "a.jsonl").write_text("\n".join([*lines, " \t"]))
    default_row = {"crawl_id": 7, "status": "unreadable", **dict.fromkeys(RAW_COLUMNS)}
    expected = [
        default_row
        | (
            {"status": "ok", "bad_line": None, **raw}
            if (raw := reference_json_listing(line))
            else {"bad_line": line}
        )
        for line in lines
        if line.strip()
    ]
    for _ in range(2):
        assert_same_rows(
            loads.jsonl_folder_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
            expected,
        )
    well_formed, malformed = (
        [row for row in expected if row["status"] == status]
        for status in ("ok", "unreadable")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/raw_listings"),
        select_columns(well_formed, "crawl_id", *RAW_COLUMNS),
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").where(
        "endswith(file, '/a.jsonl')"
    )
    assert_same_rows(
        quarantine_df.drop("file"), select_columns(malformed, "crawl_id", "bad_line")
    )


def test_json_number_literals_are_preserved(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        '{"Price": 12345678.90, "Rooms":1e2, "Title": "1.0E7", "Debug": {"Price": 1.50}}'
    )
    assert read_records(spark, str(tmp_path)).first()[:3] == (
        "1.0E7",
        "1e2",
        "12345678.90",
    )


def test_parse_records_extracts_only_top_level_values_and_decodes_only_strings(
    spark, capsys
):
    expected_prices = {
        '{"Price":"1.50","x":{"Price":1.5}}': "1.50",
        '{"x":[{"Price":2.5}],"Price":2.50,"y":{"Price":2.500}}': "2.50",
        '{"x":{"Price":1}}': None,
        r'{"Title":"\\\",\"Price\":9,{[","Price":1e400}': "1e400",
        '{"Price":-0}': "-0",
        '{"Price":123456789012345678901234567890.10}': "123456789012345678901234567890.10",
        r'{ "Price" : {"v": 12345678.90, "w": [ -0, "a ,\u00f1", {} ]} }': r'{"v":12345678.90,"w":[-0,"a ,\u00f1",{}]}',
        r'{"\u0050rice":1.10,"price":2}': "1.10",
        '{"Price":1.0,"Price":"last"}': "last",
        '{"Price":"first","Price":1.0E+2}': "1.0E+2",
        '{"Price":1.0,"Price":null}': None,
        '{"Price":[],"Rooms":false}': "[]",
        '{"Price":[' + "0.10," * 20_000 + "0]}": "[" + "0.10," * 20_000 + "0]",
    }
    parsed_df = parse_records(
        frame(spark, "payload string", [{"payload": line} for line in expected_prices])
    )
    assert (
        dict(parsed_df.where("is_readable").select("payload", "Price").collect())
        == expected_prices
    )
    parsed_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_parse_records_preserves_literals_in_random_json_objects(spark):
    rng = Random(0)

    def generate_value(depth: int) -> str:
        kind = rng.randrange(3) if depth else 0
        if kind == 0:
            return rng.choice(
                [
                    "1.50",
                    "-0.0",
                    "2E3",
                    "true",
                    "null",
                    '"1.5"',
                    r'"}\",\\"',
                    '""',
                    '"Price"',
                ]
            )
        return (
            "[" + ",".join(generate_value(depth - 1) for _ in range(kind)) + "]"
            if kind == 1
            else serialize_object(generate_members(depth - 1))
        )

    def generate_members(depth: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["Price", "Title", "x"]), generate_value(depth))
            for _ in range(rng.randrange(4))
        ]

    def serialize_object(pairs: list[tuple[str, str]]) -> str:
        return "{" + ",".join(f'"{key}":{literal}' for key, literal in pairs) + "}"

    expected = []
    for pairs in (generate_members(3) for _ in range(1000)):
        literals = {name: dict(pairs).get(name, "null") for name in ("Price", "Title")}
        values = {
            name: json.loads(literal) if literal[0] in '"n' else literal
            for name, literal in literals.items()
        }
        expected.append({"payload": serialize_object(pairs), **values})
    assert_same_rows(
        parse_records(frame(spark, "payload string", expected)).select(*expected[0]),
        expected,
    )


@pytest.mark.parametrize("write", [csv_folders.write_csv, save_table])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    (tmp_path / "empty").mkdir()
    for name in ("new", "new", "stopped", "empty"):
        write(spark.range(1), str(tmp_path / name))

    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_ingest_never_overwrites_crawl_table(spark, tmp_path):
    (tmp_path / "crawl_id=7").mkdir()
    (tmp_path / "crawl_id=7" / "a.csv").write_text(CLEANED_FILE)
    assert loads.csv_folder_ingest(spark, str(tmp_path), str(tmp_path)).first()[:2] == (
        7,
        "a.csv",
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loads.csv_folder_ingest(spark, str(tmp_path), str(tmp_path))
    assert loads.append_csv_exports(spark, str(tmp_path)).count() == 3
