"""Incremental queries over a data directory: the history is batch 0, followed by the feeds.

Results are stored in ``target``, which defaults to a new scratch folder. Reruns with the same
``target`` are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.time import now
from shoptrail.incremental.batches import arrival_periods, merge_batches
from shoptrail.operators.rows import union_by_name
from shoptrail.parallel import run_in_parallel
from shoptrail.schema import TRANS, VIEWS, EventLog
from shoptrail.sessions.events import union_events
from shoptrail.sources import tables
from shoptrail.sources.parquet import ParquetStore

HISTORY_BATCH = 0
