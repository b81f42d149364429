"""Spark session setup for the CLI. The library itself works with any session it is given."""

from pyspark.sql import SparkSession

# Applied only to keys not already set by the cluster or at submit time.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_or_create_session(app_name: str = "shoptrail") -> SparkSession:
    """Return the active session, or create one and apply ``DEFAULTS`` to any unset keys."""
    if active := SparkSession.getActiveSession():
        return active
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
