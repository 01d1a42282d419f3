"""Stable shard assignment with jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troyline.functions.binding import let
from troyline.llm.frames import nest_row, row_key, unnest_row, with_rank

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. The probability that any of the 2^64 keys needs this many is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a zero-based shard. When a shard is added, a key either stays or moves to the new shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"can't deal keys into {num_shards} shards")
    # Store the generator state as a decimal, because bigint overflow raises an error in ANSI mode.
    modulus = F.lit(str(2**64)).cast("decimal(20, 0)")

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        def advance_state(random: Column) -> Column:
            upper_bits = F.call_function("div", random, F.lit(2**33))
            return make_state(
                random,
                state["target"],
                F.floor((state["target"] + 1) * (2.0**31 / (upper_bits + 1))),
            )

        next_random = F.pmod(state["random"] * _LCG_MULTIPLIER + 1, modulus).cast(
            "decimal(20, 0)"
        )
        return F.when(
            state["target"] < num_shards, let(next_random, advance_state)
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial_state = make_state(F.pmod(key.cast("decimal(20, 0)"), modulus), zero, zero)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))), initial_state, jump
    )["shard"].cast("int")


def shard_of(doc_id: Column, num_shards: int) -> Column:
    """Return the shard for an id of any integer type. Null is hashed like any other id."""
    return jump_hash(F.xxhash64(doc_id.cast("bigint")), num_shards)


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` derived from ``doc_id``, and a ``slot`` giving the zero-based row number within that shard.

    Slot order is pseudorandom and depends only on the rows' ids and texts. Rows with the same id, including null,
    share a shard, and every row gets its own slot, including duplicates. Null, empty and long texts get no special
    handling. The two columns overwrite any of the same name, and empty input returns no rows.
    """
    keyed = nest_row(
        docs,
        shard_of(F.col("doc_id"), num_shards).alias("shard"),
        row_key().alias("key"),
    )
    return unnest_row(
        with_rank(keyed, "shard", ["key"]), shard=F.col("shard"), slot=F.col("rank")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard, with a sorted range of slots per file."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
