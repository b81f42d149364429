"""Tests that erasure deletes all of a user's rows and loses no other data if interrupted."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shoptrail.plans.erasure import erase_users
from shoptrail.schema import VIEWS
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore
from tests import builders
from tests.builders import EXAMPLE_VIEWS, LOADED_AT
from tests.comparison import to_sorted_tuples
from tests.failures import InjectedFailure


@pytest.fixture
def first_user(spark):
    return builders.views(spark).filter("user_id = 'U1'")


def users_on_disk(store):
    tables = [
        pq.ParquetFile(file).read() for file in Path(store.root).rglob("part-*.parquet")
    ]
    return {
        user_id
        for table in tables
        if "user_id" in table.column_names
        for user_id in table["user_id"].to_pylist()
    }


def test_retry_recovers_from_failure_that_truncates_staging(
    spark, store, first_user, monkeypatch
):
    store.append(VIEWS.staging, builders.views(spark))
    store.for_load("later").append(VIEWS.staging, builders.views(spark))
    original_replace_with = Folder.replace_with

    def fail_on_staging_overwrite(folder, df):
        if folder.is_same(store.folder(VIEWS.staging.name)):
            original_replace_with(folder, df.limit(0))
            raise InjectedFailure
        return original_replace_with(folder, df)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Folder, "replace_with", fail_on_staging_overwrite)
        erase_users(store, first_user)
    for _ in range(2):
        erase_users(store, first_user)
        assert to_sorted_tuples(store.read(VIEWS.staging)) == to_sorted_tuples(
            builders.views(spark, 2 * EXAMPLE_VIEWS[6:])
        )


def test_rewriting_single_file_table_preserves_sibling_files(
    spark, tmp_path, first_user
):
    rows_by_table = {VIEWS.staging.name: [(*row, LOADED_AT) for row in EXAMPLE_VIEWS]}
    store = ParquetStore(spark, builders.write_data_dir(tmp_path, rows_by_table))
    erase_users(store, first_user)
    assert store.read(VIEWS.staging).count() == 6
    assert (tmp_path / "view_feed.parquet").is_file()
