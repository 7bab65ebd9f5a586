"""Test column expressions against plain Python reference implementations and expected values."""

import csv
import re
import unicodedata
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from legwork.functions.dates import (
    DATE_GRAINS,
    explode_date_range,
    hour_start,
    parse_day,
)
from legwork.functions.fields import parse_id, split_fields, unquote
from legwork.functions.names import name_key
from legwork.plans.legs import filter_dated_legs
from tests.odd_tables import NAMES, EDGE_CASE_DATES, EDGE_CASE_NAMES
from tests.support import create_df, collect_sorted_rows, create_session

pytestmark = pytest.mark.side_by_side


def applied(spark, column_fn, values):
    return dict(
        create_df(spark, "text string", zip(values))
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def parse_strict_csv_fields(line):
    """Parse ``line`` with ``csv.reader``, returning None if no quoted or unquoted form of the fields round-trips to it."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    return (
        fields
        if any(
            ",".join(serialized_fields) == line
            for serialized_fields in product(*quoting_variants)
        )
        else None
    )


def test_split_fields_follows_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a",', repeat=length)
    ]
    fields_by_line = applied(
        spark, lambda line: F.transform(split_fields(line), unquote), lines
    )
    assert fields_by_line == {line: parse_strict_csv_fields(line) for line in lines}


def test_split_fields_handles_very_long_line(spark):
    line = '"' + 'x""' * 200_000 + '"' + ",y" * 200_000
    assert list(
        applied(spark, lambda text: F.size(split_fields(text)), [line]).values()
    ) == [200_001]


def test_parse_id_accepts_only_1_to_18_ascii_digits(spark):
    valid = {"0": 0, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["", "1" * 19, "+1", "-1", " 1", "1\n", "1.0", "1e3", "١", None]
    assert applied(spark, parse_id, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_date_parsing_accepts_only_valid_year_month_day_dates(spark):
    valid = {
        "2017-1-5": date(2017, 1, 5),
        "2016-02-29": date(2016, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        *EDGE_CASE_DATES,
        "2017-2-29",
        "2017-13-1",
        "2017-1",
        "2017-1-5T",
        "2017-001-5",
        "17-1-5",
        "+2017-1-5",
    ]
    assert applied(spark, parse_day, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
    legs_df = create_df(spark, "flight_date string", zip([*valid, *invalid]))
    assert collect_sorted_rows(filter_dated_legs(legs_df, required=[])) == sorted(
        zip(valid.values())
    )


def test_date_grains_map_date_to_expected_buckets(spark):
    buckets = [
        bucket_fn(F.lit(date(2017, 1, 5))).cast("string")
        for bucket_fn in DATE_GRAINS.values()
    ]
    expected = ("2017", "2017-Q1", "2017-01", "2017-01-02", "2017-01-05", "05", "4")
    assert collect_sorted_rows(spark.range(1).select(*buckets)) == [expected]


def test_reversed_date_range_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            spark.range(1).select(
                explode_date_range(date(2017, 1, 2), date(2017, 1, 1))
            )
        )
        == []
    )


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    session = create_session(spark, {"spark.sql.session.timeZone": "Europe/Berlin"})
    hour_df = session.range(1).select(
        hour_start(F.expr("TIMESTAMP_NTZ '2017-03-26 02:30:15'"))
    )
    assert collect_sorted_rows(hour_df) == [(datetime(2017, 3, 26, 2),)]


def test_name_key_normalizes_unicode_case_and_whitespace(spark):
    def normalize_name(name):
        return name and re.sub(
            r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" ")

    names = [*NAMES, *EDGE_CASE_NAMES]
    assert applied(spark, name_key, names) == {
        name: normalize_name(name) for name in names
    }
