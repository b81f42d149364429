"""Erase user data from a warehouse for privacy requests and retention policies."""

import json
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptrail import settings
from shoptrail.functions.time import timestamp_literal
from shoptrail.incremental.results import RUNNING_TOTALS
from shoptrail.operators.joins import lookup
from shoptrail.operators.rows import union_by_name
from shoptrail.parallel import run_in_parallel
from shoptrail.plans.publish import overview, process
from shoptrail.schema import LOGS, PURCHASE_TIME, CREATED_ON_COLUMN
from shoptrail.scratch import materialize
from shoptrail.sources.files import Folder
from shoptrail.sources.parquet import ParquetStore

_USER_KEY = ["user_id"]
_TARGET_PATH_MARKER = "_belongs_in"
_COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


def find_inactive_users(
    views: DataFrame, trans: DataFrame, since: datetime
) -> DataFrame:
    """Return the ``user_id`` of each user with no rows staged at or after ``since``."""
    staged = union_by_name(
        df.select(*_USER_KEY, CREATED_ON_COLUMN) for df in (views, trans)
    )
    last_staged = staged.groupBy(_USER_KEY).agg(
        F.max(CREATED_ON_COLUMN).alias("latest")
    )
    return last_staged.filter(col("latest") < timestamp_literal(since)).select(
        _USER_KEY
    )


def _read_user_ids(folder: Folder) -> DataFrame:
    return folder.spark.read.schema("user_id string").parquet(
        folder.path, recursiveFileLookup=True
    )


def _find_affected_partitions(table: Folder, users: DataFrame) -> list[str]:
    """Return the outermost directories that directly hold the users' rows; "" is the table root."""
    if not table.exists():
        return []
    user_files = (
        _read_user_ids(table).select(*_USER_KEY, "_metadata.file_path").distinct()
    )
    # Collects only one row per file to the driver.
    affected_files = (
        user_files.join(users, _USER_KEY, "semi")
        .select("file_path")
        .distinct()
        .collect()
    )
    partitions = {
        table.relative(unquote(path)).rpartition("/")[0] for (path,) in affected_files
    }
    return sorted(
        partition
        for partition in partitions
        if not any(
            partition[:i] in partitions
            for i, char in enumerate(partition)
            if i == 0 or char == "/"
        )
    )


def _recover_from_journal(table: Folder, journal: Folder) -> list[str]:
    """Restore the partition an interrupted erasure was rewriting; return ``[path]`` or ``[]``."""
    if not (journal / _TARGET_PATH_MARKER).exists():
        return []
    marker = json.loads(journal.read_text(_TARGET_PATH_MARKER))
    if _read_user_ids(journal).count() == marker["rows"]:
        (table / marker["part"]).replace_with(journal.spark.read.parquet(journal.path))
    return [marker["part"]]


def _rewrite_partition(
    table: Folder, partition: str, journal: Folder, users: DataFrame
) -> None:
    """Rewrite a partition without ``users``, first saving the retained rows to the journal."""
    reader = table.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    df = reader.parquet((table / partition).path)
    retained = journal.replace_with(
        lookup(df, users, _USER_KEY, "anti").select(df.columns)
    )
    journal.write_text(
        _TARGET_PATH_MARKER, json.dumps({"part": partition, "rows": retained.count()})
    )
    (table / partition).replace_with(retained)
    journal.delete()


def erase_users(
    warehouse: ParquetStore, users: DataFrame, created_on: datetime | None = None
) -> None:
    """Delete the rows of ``users``, a DataFrame of ``user_id``, and republish the four results.

    This covers the staging and time-to-purchase tables, their replaced versions and the running
    totals. Only affected partitions are rewritten. Raw input (delivered files, feeds and rejects)
    is not modified. No other job may write to the warehouse until the erasure has finished; if it
    is interrupted, rerun it.
    """
    users = materialize(users.select(_USER_KEY).distinct())
    warehouse.ensure(*[log.staging for log in LOGS])
    staging = [warehouse.folder(log.staging.name) for log in LOGS]
    purchase_times = warehouse.folder(PURCHASE_TIME.name)
    totals = warehouse.folder(RUNNING_TOTALS)
    derived = [
        purchase_times,
        totals,
        *(table.replaced_versions for table in (purchase_times, *staging)),
    ]

    def erase_from_table(table: Folder) -> None:
        journal = table.parent / f"{table.name}.erasing"
        for partition in _recover_from_journal(table, journal):
            _rewrite_partition(table, partition, journal, users)
        for partition in _find_affected_partitions(table, users):
            _rewrite_partition(table, partition, journal, users)

    # Retained rows are written twice, so compress them with zstd unless a codec is configured.
    spark = warehouse.spark
    with settings.overridden(
        spark, {_COMPRESSION_CODEC_KEY: spark.conf.get(_COMPRESSION_CODEC_KEY, "zstd")}
    ):
        # Erase staging last so a user list derived from it can be rebuilt after an interruption.
        for tables in (derived, staging):
            run_in_parallel(spark, erase_from_table, tables)
    process(warehouse, warehouse, created_on)


def stored_measures(warehouse: ParquetStore) -> DataFrame:
    """Return the four result tables and each user's staged row counts in one DataFrame.

    The columns are ``table_name, subject, measure, rank``.
    """
    staged_counts = (
        warehouse.read(log.staging)
        .groupBy(
            lit(log.staging.name).alias("table_name"), col("user_id").alias("subject")
        )
        .agg(count("*").cast("double").alias("measure"))
        for log in LOGS
    )
    published = (
        overview(warehouse)
        .withColumnRenamed("result_table", "table_name")
        .drop(CREATED_ON_COLUMN)
    )
    return union_by_name([published, *staged_counts])
