"""Traffic rollups over the URL path hierarchy, from product pages to the site root."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_count,
    sequence,
    split,
    substring_index,
    trim,
    when,
)

from shoptrail.functions.numbers import sum_columns
from shoptrail.operators.rows import union_by_name
from shoptrail.reports.purchases import transactions_per_page
from shoptrail.schema import SESSION_KEY

_MEASURES = (
    "distinct_pages",
    "page_count",
    "session_count",
    "user_count",
    "trans_per_page",
)

# Spark has no built-in Unicode normalization, but it ships with the ICU library.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_page_path(page: Column) -> Column:
    """Return the canonical path: ``/c/café`` for `` /C//Café/?page=2``, "" for the root."""
    path = lower(trim(substring_index(page, "?", 1)))
    nfc_path = reflect(lit(_NORMALIZER), lit("compose"), path, lit(False))
    path = when(octet_length(page) == length(page), path).otherwise(nfc_path)
    return array_join(array_prepend(array_remove(split(path, "/"), ""), ""), "/")


def _explode_sections(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``section`` containing its page, with its ``depth``."""
    depths = sequence(lit(0), regexp_count("address", lit("/")))
    section = expr("substring_index(address, '/', depth + 1)")
    return (
        df.withColumn("address", normalize_page_path(col("page")))
        .withColumn("depth", explode(depths))
        .withColumn("section", when(col("depth") == 0, "/").otherwise(section))
        .drop("page", "address")
    )


def site_section_rollup(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Count pages, views, sessions, users and attributed transactions by ``section`` and ``depth``.

    Session and user counts are exact at every depth. They are aggregated in stages from the finest
    grain, so even the root section, which contains every view, is distributed across all tasks.
    """
    section_key = "section", "depth"
    user_metrics = (
        _explode_sections(views.select(*SESSION_KEY, "page"))
        .groupBy(*section_key, *SESSION_KEY)
        .count()
        .groupBy(*section_key, "user_id")
        .agg(F.sum("count").alias("page_count"), count("*").alias("session_count"))
        .withColumn("user_count", lit(1))
    )
    pages = views.select("page").distinct().withColumn("distinct_pages", lit(1))
    page_metrics = _explode_sections(
        union_by_name([pages, transactions_per_page(views, trans)])
    )
    return (
        union_by_name([user_metrics, page_metrics])
        .groupBy(*section_key)
        .agg(*sum_columns(*_MEASURES))
        .fillna(0)
    )
