"""Tests for batch job output, including reruns and interrupted runs.

The invalid input lines are synthetic.
"""

from datetime import timedelta

import pytest
from shoptrail.plans import maintenance, queries
from shoptrail.plans.mending import reload_rejects
from shoptrail.schema import RESULT_TABLES, VIEWS
from shoptrail.sources import tables
from shoptrail.sources.csv_tables import CsvStore
from shoptrail.sources.parquet import ParquetStore
from tests import builders
from tests.builders import EXAMPLE_VIEWS, LOADED_AT
from tests.comparison import to_sorted_tuples
from tests.failures import with_task_failure

NEXT_LOADED_AT = LOADED_AT + timedelta(days=1)
NO_DELAY = timedelta(0)


def results(store):
    return {table.name: to_sorted_tuples(store.read(table)) for table in RESULT_TABLES}


@pytest.mark.parametrize("kind", [ParquetStore, CsvStore])
def test_task_failure_during_overwrite_preserves_existing_rows(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    existing_df = builders.views(spark, EXAMPLE_VIEWS[:5])
    store.replace(VIEWS.staging, existing_df)
    with pytest.raises(Exception, match="planted outage"):
        store.replace(VIEWS.staging, with_task_failure(builders.views(spark)))
    assert to_sorted_tuples(store.read(VIEWS.staging)) == to_sorted_tuples(existing_df)
    store.replace(VIEWS.staging, builders.views(spark))
    assert to_sorted_tuples(store.read(VIEWS.staging)) == to_sorted_tuples(
        builders.views(spark)
    )


def test_partition_by_day_overwrites_target_and_caps_rows_per_file(
    spark, store, small_shop, awkward_shop
):
    maintenance.partition_by_day(ParquetStore(spark, small_shop), VIEWS, store)
    source = ParquetStore(spark, awkward_shop)
    maintenance.partition_by_day(source, VIEWS, store, max_rows_per_file=40)

    partitioned_df = store.read(VIEWS.staging)
    assert to_sorted_tuples(partitioned_df) == to_sorted_tuples(
        source.read(VIEWS.staging)
    )
    assert (
        max(
            row_count
            for _, row_count in partitioned_df.groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        == 40
    )


@pytest.mark.parametrize(
    "job", [maintenance.partition_by_day, maintenance.remove_retried_loads]
)
def test_rejects_in_place_staging_rewrite(spark, store, job):
    store.append(VIEWS.staging, builders.views(spark))
    with pytest.raises(ValueError, match="in place"):
        job(store, VIEWS, ParquetStore(spark, f"file://{store.root}/./"))
    assert store.read(VIEWS.staging).count() == len(EXAMPLE_VIEWS)
