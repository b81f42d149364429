"""From raw documents to training batches: filter by quality, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shoptrail import scratch
from shoptrail.llm import corpus_queries, pii
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.session import get_or_create_session
from shoptrail.sources.files import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Drops null and blank texts. Scores depend only on the text, so duplicates get the same result.
    """
    model = corpus_queries.quality_model(spark, docs, sf_dir)
    return docs.filter(model.score() >= corpus_queries.QUALITY_THRESHOLD)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster.

    Texts without words never match. Ids are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` where the text changed. Keeps all rows."""
    redacted = pii.redact_pii()
    n_chars = when(redacted.eqNullSafe(col("text")), col("n_chars")).otherwise(
        length(redacted)
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into length-bucketed batches. A null text yields a single end token."""
    return corpus_queries.build_training_batches(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed batches.

    Each stage writes Parquet to ``<target>/<name>`` for the next stage to read. ``target`` defaults
    to a new scratch folder. Stages already completed there by an earlier run are skipped.
    """
    output_dir = Folder(
        spark, target or scratch.create_scratch_folder(spark, "pipeline")
    )
    docs = corpus_queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.is_complete():
            stage_dir.swap_in(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, then clean up its scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="receives one Parquet folder per stage"
    )
    args = parser.parse_args(argv)
    with scratch.cleaned_up():
        run(get_or_create_session("corpus pipeline"), args.data, args.out)


if __name__ == "__main__":
    main()
