"""Tests for parsing and numbering raw lines, using synthetic valid and malformed input."""

import gzip

from shoptide.session import fallback_settings
from shoptide.sources.access_log import parse_requests
from shoptide.sources.csv_lines import parse_lines
from shoptide.sources.feeds import BEHAVIOR, ORDER
from shoptide.sources.landing import (
    export_lines,
    read_exported_lines,
    read_landed_lines,
)
from tests.support import MIDNIGHT, assert_rows


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_csv_parser_reports_first_applicable_rejection_reason(spark):
    expected = {
        "1,2,3,pv,4": (None, None),
        "+1,-002,2147483647,,00000000000000000000004,extra\r": (None, None),
        "": ("empty_line", None),
        "\r": ("empty_line", None),
        "x,2,3,pv": ("too_few_fields", None),
        ",x,3,pv,4": ("bad_number", 0),
        "1, 2,3,pv,4": ("bad_number", 1),
        "1,2,2147483648,pv,4": ("bad_number", 2),
        "1,2,3,pv,４": ("bad_number", 4),
        "1,2,3,pv,4\r\r": ("bad_number", 4),
    }
    parsed_df = parse_lines(make_lines_df(spark, expected), BEHAVIOR).select(
        "line", "reason", "bad_field"
    )
    assert_rows(parsed_df, [(line, *error) for line, error in expected.items()])


def test_only_empty_payment_id_becomes_null(spark):
    parsed_df = parse_lines(make_lines_df(spark, [",,,5", ' o,"pay", ,6']), ORDER)
    assert_rows(
        parsed_df.select(*ORDER.fields), [("", "", None, 5), (" o", '"pay"', " ", 6)]
    )


def test_request_timestamps_parse_as_utc_or_null_if_invalid(spark):
    expected = {
        "03/03/2025:16:00:00": MIDNIGHT,
        "29/02/2024:00:00:00": 1_709_164_800,
        "29/02/2025:00:00:00": None,
        "03/03/2025:24:00:00": None,
        "03/03/2025:16:00:60": None,
        "3/03/2025:16:00:00": None,
        "03/03/2025:16:00:00.5": None,
    }
    lines = {f"::1 - - {time} +0800 GET /": ts for time, ts in expected.items()}
    assert_rows(
        parse_requests(make_lines_df(spark, lines)).select("line", "ts"), lines.items()
    )


def test_page_views_exclude_only_urls_ending_in_asset_suffix(spark):
    expected = {
        "/a.css": False,
        "/x.jpg": False,
        "/a.css?x": True,
        "/x.PNG": True,
        "": True,
    }
    lines = [
        f"::1 - - 03/03/2025:16:00:00 +0000 GET {url} HTTP/1.1 200" for url in expected
    ]
    parsed_df = parse_requests(make_lines_df(spark, lines))
    assert_rows(parsed_df.select("url", "is_page_view"), expected.items())


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    landing_dir = tmp_path / "in box+1"
    (landing_dir / "day 1").mkdir(parents=True)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 301)]
    (landing_dir / "day 1" / "big%20.csv").write_text("\n".join(lines))
    (landing_dir / "small.csv.gz").write_bytes(gzip.compress(b"a\rb\r\nc\n"))
    with fallback_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        result_df = read_landed_lines(spark, str(landing_dir))
    expected = [
        ("day 1/big%20.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(
        result_df, [*expected, ("small.csv.gz", 1, "a\rb\r"), ("small.csv.gz", 2, "c")]
    )


def test_archived_lines_round_trip_through_export(spark):
    file_names = [
        "feed/a b+c%41.csv",
        "007",
        "_hidden",
        "脏=1",
        "a,b",
        "d/" * 150,
        "a.csv._COPYING_",
    ]
    rows = [
        (name, line_no, f"{line_no},é\r")
        for name in file_names
        for line_no in range(1, 40)
    ]
    rows += [("marked.csv", 1, "\ufeff1"), ("gappy.csv", 1, ""), ("gappy.csv", 9, ",")]
    archive_df = spark.createDataFrame(
        rows[::-1], "file_name string, line_no bigint, line string"
    )
    assert_rows(read_exported_lines(spark, export_lines(archive_df)), rows)
