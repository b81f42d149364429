"""Tests for reading CSV files and round-tripping table exports."""

from datetime import UTC, datetime

import pytest
from shoptrail.schema import PAGE_HITS, PURCHASE_TIME
from shoptrail.sources.csv_tables import CsvStore
from tests import builders
from tests.awkward import EDGE_CASE_PAGES
from tests.comparison import to_sorted_tuples

EXPORT_TIMESTAMP = datetime(2024, 4, 15, 0, 30, 0, 250_000, UTC)


def test_export_round_trips_special_characters(spark, tmp_path):
    pages = [
        *EDGE_CASE_PAGES,
        " ",
        '"',
        '""',
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\ta",
        "\ufeffa",
        "\\N",
    ]
    df = builders.make_df(
        spark, PAGE_HITS, [(page, 1, 1, EXPORT_TIMESTAMP) for page in pages]
    )
    csv_store = CsvStore(spark, str(tmp_path))
    csv_store.replace(PAGE_HITS, df)
    assert to_sorted_tuples(csv_store.read(PAGE_HITS)) == to_sorted_tuples(df)


def test_export_overwrites_output_and_writes_header_per_file(spark, tmp_path):
    csv_store = CsvStore(spark, str(tmp_path))
    csv_store.replace(
        PURCHASE_TIME,
        builders.make_df(spark, PURCHASE_TIME, [("old", 1.0, EXPORT_TIMESTAMP)]),
    )
    df = builders.make_df(
        spark,
        PURCHASE_TIME,
        [("U1", -50.0, EXPORT_TIMESTAMP), ("U2", 53.67, EXPORT_TIMESTAMP)],
    )
    csv_store.replace(PURCHASE_TIME, df)

    file_contents = sorted(
        file.read_text() for file in (tmp_path / PURCHASE_TIME.name).glob("part-*")
    )
    assert file_contents == [
        f"user_id,purchace_time_per_user,created_on\n{values},2024-04-15T00:30:00.250Z\n"
        for values in ("U1,-50.0", "U2,53.67")
    ]
