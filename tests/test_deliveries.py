"""Tests for duplicate file detection in the archive."""

from shoptrail.quality.deliveries import find_duplicate_files
from shoptrail.schema import VIEWS
from tests import builders
from tests.comparison import to_sorted_tuples


def test_duplicate_detection_ignores_headers_and_blank_lines(spark):
    files = {
        "first": ["user,session", "a", "b", "b"],
        "other header": ["USER,SESSION", "a", "b", "b"],
        "blank lines": ["", "user,session", "a", "  ", "b", "b", ""],
        "fewer repeats": ["user,session", "a", "b"],
        "other repeats": ["user,session", "a", "c", "c"],
        "no data": ["user,session", ""],
        "no data again": ["user,session", ""],
    }
    archive_rows = [
        (file_name, line_number, line, builders.at(arrival_index))
        for arrival_index, (file_name, lines) in enumerate(files.items())
        for line_number, line in enumerate(lines, start=1)
    ]
    assert to_sorted_tuples(
        find_duplicate_files(builders.make_df(spark, VIEWS.archive, archive_rows))
    ) == [
        ("blank lines", "first", 3),
        ("other header", "first", 3),
    ]
