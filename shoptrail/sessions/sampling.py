"""Session-level sampling, which keeps sessions intact so that joins and reports remain valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shoptrail.schema import SESSION_KEY, EventLog
from shoptrail.sources.parquet import ParquetStore

SAMPLE_FRACTION = 0.1

_HASH_BUCKETS = 2**32


def sample_sessions(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the sessions, with the schema unchanged.

    Sessions are selected by hashing the session key, so the sample is consistent across both logs
    and across runs. For a given seed, a smaller sample is a subset of every larger one.
    """
    bucket = pmod(xxhash64(lit(seed), *SESSION_KEY), lit(_HASH_BUCKETS))
    return df.filter(bucket < fraction * _HASH_BUCKETS)


def write_sample(
    source: ParquetStore,
    log: EventLog,
    target: ParquetStore,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Overwrite a log's staging table in ``target`` with a sample from ``source`` and return it."""
    target.replace(
        log.staging,
        sample_sessions(source.read_for_copy(log.staging, target), fraction),
    )
    return target.read(log.staging)
