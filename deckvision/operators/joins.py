"""Skew-resistant left joins, and a Bloom filter that drops unmatched rows before the join's
shuffle."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from deckvision.runtime import localize_if_small

# Only the most frequent keys are salted. Any key beyond this limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1024
ROWS_PER_SALT = 128
MAX_SALTS = 8192

# The Bloom filter is a table of indexed 64-bit words, so this caps the broadcast values at 32 MiB.
MAX_FILTER_WORDS = 2**21
KEYS_PER_WORD = 4
MAX_BITS_PER_KEY = 5


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal keys of different types hash differently, so both sides cast to the same type first.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def bloom_prefilter(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``right_df`` to the keys in ``left_df``, plus false positives, without shuffling it.

    Each key sets several bits in one word of a broadcast, blocked Bloom filter (Putze et al. 2007).
    The false positive rate is under 1% for up to 8 million left rows. Beyond that the filter size
    is capped and the rate rises, to about 50% at 100 million rows.
    """
    n_rows = max(left_df.count(), 1)
    key_hash = _key_hash(left_df, keys)
    n_words = min(math.ceil(n_rows / KEYS_PER_WORD), MAX_FILTER_WORDS)
    n_bits = min(math.ceil(math.log(2) * 64 * n_words / n_rows), MAX_BITS_PER_KEY)
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(n_bits)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )
    word_index = shiftrightunsigned(key_hash, 6 * n_bits) % n_words
    bloom_df = left_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return right_df.join(broadcast(bloom_df), might_contain, "left_semi")


def salt_join_inputs(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides, to be used as an extra join key.

    Left rows with a hot key are spread across salts, and right rows are replicated once per salt.
    """
    key_hash = _key_hash(left_df, keys).alias("_digest")
    counts_df = left_df.groupBy(key_hash).count().filter(f"count > {ROWS_PER_SALT}")
    hot_keys_df = counts_df.orderBy(desc("count"), "_digest").limit(MAX_HOT_KEYS)
    salts_df = hot_keys_df.selectExpr(
        "_digest", f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            broadcast(salts_df), "_digest", "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_digest, _salts)", f"{salt_expr} AS _salt"
        )

    return (
        add_salt(left_df, "pmod(xxhash64(*), coalesce(_salts, 1))"),
        add_salt(right_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join with hot keys salted. ``right_df`` may be any size but needs few rows per key."""
    left_df, right_df = salt_join_inputs(left_df, right_df, keys)
    return left_df.join(right_df, [*keys, "_salt"], "left").drop("_salt")


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df`` by broadcast if a size check allows, else with ``salted_join``."""
    right_df = localize_if_small(lookup_df)
    if right_df.isLocal():
        return df.join(broadcast(right_df), list(keys), "left")
    return salted_join(df, right_df, keys)
