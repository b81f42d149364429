"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from shoptrail.catalog import named_queries
from shoptrail.cli import main
from shoptrail.schema import PAGE_HITS, VIEWS
from shoptrail.sources.csv_tables import CsvStore
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.reports import page_popularity
from tests import builders
from tests.builders import EXAMPLE_TRANS, EXAMPLE_VIEWS, LOADED_AT
from tests.comparison import to_sorted_tuples

LOAD_TIMESTAMP = LOADED_AT.isoformat()
TOP_PAGE_ROW = ("Page1", 3, 1)


def run(command, *args, **options):
    main([command, *args, *[f"--{name}={value}" for name, value in options.items()]])


@pytest.fixture
def files(tmp_path):
    paths = {log: tmp_path / log / "due_date=2024-05-01" for log in ("views", "trans")}
    builders.write_csv(paths["views"] / "a.csv", EXAMPLE_VIEWS)
    builders.write_csv(paths["trans"] / "a.csv", EXAMPLE_TRANS)
    return paths


def test_ingest_process_and_export(spark, tmp_path, store, files):
    run("ingest", **files, staging=store.root, rejects=store.root)
    run("process", staging=store.root, results=store.root, stamp=LOAD_TIMESTAMP)
    run("export", staging=store.root, out=tmp_path / "csv", stamp=LOAD_TIMESTAMP)
    exported_df = CsvStore(spark, str(tmp_path / "csv")).read(PAGE_HITS)
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(store.read(PAGE_HITS))
    assert to_sorted_tuples(exported_df)[0] == (*TOP_PAGE_ROW, LOADED_AT)


def test_catch_up(store, files):
    landing_dirs = {log: path.parent for log, path in files.items()}
    run("catch-up", **landing_dirs, warehouse=store.root, results=store.root, retries=0)
    assert to_sorted_tuples(store.read(PAGE_HITS))[0][:3] == TOP_PAGE_ROW


def test_reload_rejects_and_erase_users(spark, tmp_path, store, files):
    builders.write_csv(files["views"] / "b.csv", ["U9,S9,7.5,Page9"])
    builders.views(spark).write.parquet(str(tmp_path / "users"))
    run("ingest", **files, staging=store.root, rejects=store.root)
    run("mend", warehouse=store.root, stamp=LOAD_TIMESTAMP)
    run("erase", warehouse=store.root, users=tmp_path / "users")
    assert to_sorted_tuples(store.read(VIEWS.staging)) == [
        ("U9", "S9", 7, "Page9", LOADED_AT)
    ]


def test_watch(store, files):
    run("watch", **files, warehouse=store.root)
    assert store.read(VIEWS.staging).count() == len(EXAMPLE_VIEWS)


def test_stream(spark, folder):
    feed = Feed(VIEWS, folder / VIEWS.feed.name)
    feed.deliver(
        builders.make_df(
            spark, VIEWS.feed, [(*row, LOADED_AT) for row in EXAMPLE_VIEWS]
        )
    )
    run("stream", "page-popularity", feeds=folder.path, out=(folder / "job").path)
    assert (
        to_sorted_tuples(page_popularity(feed, folder / "job").result())[0]
        == TOP_PAGE_ROW
    )


def test_query(spark, tmp_path, small_shop):
    run("query", "purchase_funnel", data=small_shop, out=tmp_path / "funnel")
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 4


def test_list_prints_one_line_per_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
