"""Skew joins that salt only hot keys, for when the other side is too wide or too large to replicate for every key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.llm.frames import materialize
from troyline.runtime import get_shuffle_partitions

# Salted keys are hash-partitioned, so several small splits per partition balance better than one large split.
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes and salt counts of the keys whose rows exceed one split, with one salt per split.

    A split is a fixed fraction of all rows, so there are fewer hot keys than splits regardless of data volume.
    This bounds the broadcast size.
    """

    salts: DataFrame

    @classmethod
    def of(cls, counts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a DataFrame with the row ``count`` for each distinct value of ``keys``."""
        num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
        num_salts = F.ceil(
            F.col("count") / counts.agg(F.sum("count")).scalar() * num_splits
        )
        hot_keys = counts.select(
            F.xxhash64(*keys).alias("_hash"), num_salts.alias("_salts")
        ).filter(F.col("_salts") > 1)
        return cls(
            materialize(hot_keys.groupBy("_hash").agg(F.max("_salts").alias("_salts")))
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on ``keys``, salting the hot keys in ``rows`` by a hash of the ``salt_by`` column.

        Matching rows of ``other`` are replicated once per salt. The join keys must have the same data types as when
        they were counted.
        """
        num_salts = F.coalesce("_salts", F.lit(1))
        salted = self._salted(rows, keys, F.pmod(F.xxhash64(salt_by), num_salts))
        replicated = self._salted(
            other, keys, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hash", F.xxhash64(*keys)).join(
            F.broadcast(self.salts), "_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")
