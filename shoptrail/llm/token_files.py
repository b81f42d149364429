"""ORC storage for a tokenised corpus, with stripe-level reads and lookup by document id."""

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.llm.blocks import select_id_and_text
from shoptrail.llm.tables import bucket_by_id_range, exclusive_prefix_sums
from shoptrail.llm.token_ids import encode_documents

SCHEMA = "doc_id long, n_tokens long, token_ids array<int>, shard int, ordinal long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Stripes control read parallelism; row groups control data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the Spark ORC writer options for this layout."""
        return {
            # Format 0.12 writes integers with ORC's run-length encoding v2.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_group, 1000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
            "compression": "zstd",
        }


@dataclass(frozen=True)
class TokenFiles:
    """A directory of ORC files with one ``SCHEMA`` row per document.

    Each file is one ``shard``, a range of ids. Shard numbers, file names and row ``ordinal`` values
    all increase with ``doc_id``, so stripe and row group min/max statistics cover a narrow range.
    """

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: Path,
        end_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Encode each text in full, append ``end_id`` and write the files to a new directory.

        A null or empty text yields only ``end_id``. Duplicate rows and ids are kept and ordered by
        text, and null ids sort first. Empty input produces files with no rows.
        """
        docs = select_id_and_text(docs)
        shard, shard_count = bucket_by_id_range(docs)
        sorted_df = docs.repartitionById(shard_count, shard).sortWithinPartitions(
            "doc_id", "text"
        )
        encoded_df = encode_documents(sorted_df, tokenizer_path, end_id).withColumns(
            {"shard": spark_partition_id(), "ordinal": monotonically_increasing_id()}
        )
        encoded_df.write.options(**layout.options()).orc(self.path)

    def read(self) -> DataFrame:
        """Read all rows. Spark splits large files across tasks at stripe boundaries."""
        return self.spark.read.schema(SCHEMA).orc(self.path)

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read the rows for ``doc_ids``. Statistics and Bloom filters skip other row groups."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def index(self, **derived_cols: Column) -> DataFrame:
        """Return ``doc_id, start, n_tokens``, locating each document in the global token stream.

        ``derived_cols`` are computed from the stored columns before any shuffle. If none are
        given, the token ids are not read at all.
        """
        tokens_df = self.read()
        # Safe to broadcast: one row per file.
        shard_offsets = broadcast(
            exclusive_prefix_sums(tokens_df, [], "shard", col("n_tokens"))
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("shard").orderBy("ordinal")
        )
        start = col("before") + running_total - col("n_tokens")
        metadata_df = (
            tokens_df.withColumns(derived_cols)
            .drop("token_ids")
            .join(shard_offsets, "shard")
        )
        return metadata_df.select(
            "doc_id", start.alias("start"), "n_tokens", *derived_cols
        )
