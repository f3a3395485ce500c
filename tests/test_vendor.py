"""Test vendor file parsing on synthetic downloads, many of them deliberately malformed."""

from datetime import date

import pytest

from pricestrata.schemas import DOWNLOADS_SCHEMA
from pricestrata.sources import vendor
from pricestrata.sources.scratch import create_local_df
from tests.building import collect_column, make_date

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
VALID_LINE = "2020-01-02,1,2,3,4,5,6"
EXPECTED_BAR = (make_date(2), 1, 2, 3, 4, 5, 6, "A")


def make_downloads_df(spark, *bodies):
    return create_local_df(
        spark,
        [(file_id, "A", None, body) for file_id, body in enumerate(bodies)],
        DOWNLOADS_SCHEMA,
    )


def parse_and_collect_column(spark, lines, column_name):
    files = vendor.inspect_files(make_downloads_df(spark, "\n".join([HEADER, *lines])))
    return collect_column(vendor.parse_lines(files), column_name, order="line_no")


def test_columns_are_resolved_by_header_per_file(spark):
    header = "Volume,Note,Adj Close,Close,Low,High,Open,Date"
    reordered_body = f"\r\n\n{header}\r\n\r\n6,x,5,4,3,2,1,2020-01-02\r\n"
    files = make_downloads_df(spark, f"{HEADER}\n{VALID_LINE}", reordered_body)
    assert vendor.read_bars(files, None, make_date(1), None).collect() == [
        EXPECTED_BAR,
        EXPECTED_BAR,
    ]
    assert collect_column(
        vendor.parse_lines(vendor.inspect_files(files)), "line_no", "file_id"
    ) == [2, 5]


def test_start_date_is_inclusive_and_end_date_is_exclusive(spark):
    body = "\n".join(
        [HEADER, *(f"{make_date(day)},1,1,1,1,1,1" for day in range(1, 5))]
    )
    bars = vendor.read_bars(
        make_downloads_df(spark, body), None, make_date(2), make_date(4)
    )
    assert collect_column(bars, "date") == [make_date(2), make_date(3)]


def test_missing_values_are_parsed_as_null(spark):
    files = make_downloads_df(spark, f"{HEADER}\n2020-01-02,,null,NaN,-4,0,NaN")
    bars = vendor.read_bars(files, None, make_date(1), None)
    assert bars.collect() == [(make_date(2), None, None, None, -4, 0, None, "A")]


def test_volumes_round_half_to_even_without_precision_loss(spark):
    expected_volumes = {
        "2.5": 2,
        "3.50": 4,
        "-2.5": -2,
        "-3.5": -4,
        "-0.6": -1,
        "10.0": 10,
        "2.05": 2,
        "2.500000000000000000000001": 3,
        "999999999999999.5": 10**15,
    }
    lines = [f"2020-01-02,1,1,1,1,1,{text}" for text in expected_volumes]
    assert parse_and_collect_column(spark, lines, "volume") == list(
        expected_volumes.values()
    )


def test_malformed_line_reports_first_matching_reason(spark):
    invalid_dates = [
        "",
        "2021-02-29",
        "2020-1-2",
        "2020-01-02 ",
        "2020-01-02T00",
        "0000-01-01",
        "Date",
    ]
    invalid_numbers = [
        "1e3",
        "+1",
        ".5",
        "5.",
        " 1",
        "1\r\r",
        "nan",
        "Infinity",
        "1d",
        "1" * 16,
        "٣",
    ]
    expected_reasons = {
        "x,1,2,3,4,5": "cell_count",
        f"{VALID_LINE},": "cell_count",
        " ": "cell_count",
        **{f"{text},x,1,1,1,1,1": "bad_date" for text in invalid_dates},
        **{f"2020-01-02,1,1,1,1,1,{text}": "bad_number" for text in invalid_numbers},
        "2020-02-29,1,1,1,1,1,1": None,
    }
    assert parse_and_collect_column(spark, expected_reasons, "reason") == list(
        expected_reasons.values()
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (None, ("empty", None, 0, 0, 0, 0)),
        ("\r\n\n", ("empty", None, 0, 0, 0, 0)),
        (
            "date,Open,High,Low,Close,Volume\n1",
            ("bad_header", "Date,Adj Close", 1, 0, 0, 0),
        ),
        (f"{HEADER},Close\n{VALID_LINE},7", ("bad_header", "", 1, 0, 0, 0)),
        (HEADER, ("loaded", "", 0, 0, 0, 0)),
        (
            f"{HEADER}\n{VALID_LINE}\n{HEADER}\n1999-01-01,,,,,,\n{VALID_LINE}\n",
            ("loaded", "", 4, 1, 1, 2),
        ),
    ],
)
def test_audit_reports_file_status_and_line_counts(spark, body, expected):
    files = vendor.inspect_files(make_downloads_df(spark, body))
    [audit] = vendor.audit_files(files, make_date(1), None).collect()
    assert audit[2:] == expected


def test_parses_very_long_lines_and_many_consecutive_blank_lines(spark):
    long_header_body = f"{'x' * 200_000},{HEADER}\n,{VALID_LINE}"
    files = make_downloads_df(
        spark, long_header_body, "\r\n\n" * 70_000 + f"{HEADER}\n{VALID_LINE}"
    )
    assert vendor.read_bars(files, None, make_date(1), None).collect() == [
        EXPECTED_BAR,
        EXPECTED_BAR,
    ]


def test_ticker_filter_requires_exact_match_and_ignores_duplicates(spark):
    files = make_downloads_df(spark, f"{HEADER}\n{VALID_LINE}")
    for tickers, expected_bars in ((["a", "A "], []), (["A", "A"], [EXPECTED_BAR])):
        tickers_df = create_local_df(spark, zip(tickers), "ticker string")
        assert (
            vendor.read_bars(files, tickers_df, make_date(1), None).collect()
            == expected_bars
        )


def test_ticker_is_read_from_partition_directory_as_string(spark, tmp_path):
    for ticker in ("007", "A"):
        (tmp_path / f"ticker={ticker}").mkdir()
        (tmp_path / f"ticker={ticker}" / "bars.csv").write_text(
            f"{HEADER}\n{VALID_LINE}\n"
        )
    bars = vendor.read_bars(
        vendor.read_landed_files(spark, str(tmp_path)), None, date.min, None
    )
    assert sorted(bars.collect()) == [(*EXPECTED_BAR[:-1], "007"), EXPECTED_BAR]
