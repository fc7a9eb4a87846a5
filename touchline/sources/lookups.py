"""Static lookup tables for repeated access by key, such as from streaming micro-batches.

A lookup table is written once, partitioned by a hash bucket of its key. The bucket count grows
with the table while bucket size stays roughly constant, so looking up a few keys reads about the
same amount of data regardless of table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from touchline.functions.skew import materialise_distinct_keys
from touchline.sources.folders import get_current_version_path, get_next_version_path

ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class BucketedLookup:
    """A stored lookup table, partitioned by a ``bucket`` column derived from the hash of ``key``."""

    rows: DataFrame
    key: list[str]
    n_buckets: int

    def matching(self, probes: DataFrame) -> DataFrame:
        """Return the lookup rows whose key appears in ``probes`` (a left semi join). Null keys never match.

        If the probe keys are small enough to broadcast, only their buckets are scanned.
        """
        probe_keys = probes.select(
            *(F.col(name).cast(self.rows.schema[name].dataType) for name in self.key)
        )
        probe_keys = materialise_distinct_keys(
            probe_keys.withColumn(
                "bucket", _compute_bucket_id(self.key, self.n_buckets)
            ),
            [*self.key, "bucket"],
        )
        # Dynamic partition pruning applies only if the other side of the join has a filter.
        probe_keys = probe_keys.filter(F.col("bucket") < self.n_buckets)
        return self.rows.join(probe_keys, probe_keys.columns, "left_semi").select(
            *self.rows.drop("bucket").columns
        )


def get_or_create_lookup(
    df: DataFrame, key: Sequence[str], table_dir: str
) -> BucketedLookup:
    """Load the lookup table in ``table_dir``, creating it from ``df`` if no complete version exists.

    ``df`` should have at most a few rows per key. Later calls reuse the first snapshot without evaluating ``df``.
    """
    spark = df.sparkSession
    if get_current_version_path(spark, table_dir) is None:
        n_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), 1)
        # Repartitioning and bucketing use the same hash, so each task writes one file.
        bucketed_df = df.repartition(n_buckets, *key).withColumn(
            "bucket", _compute_bucket_id(key, n_buckets)
        )
        bucketed_df.write.parquet(
            f"{get_next_version_path(spark, table_dir)}-buckets{n_buckets}",
            partitionBy="bucket",
        )

    version_path = get_current_version_path(spark, table_dir)
    lookup_df = spark.read.schema(
        StructType([*df.schema, StructField("bucket", IntegerType())])
    ).parquet(version_path)
    return BucketedLookup(
        lookup_df, list(key), int(version_path.rpartition("-buckets")[2])
    )


def _compute_bucket_id(key: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.hash(*key), F.lit(n_buckets))
