"""A scalable split-block Bloom filter, stored as a table so it isn't limited to one machine.

Each key sets eight bits in one 256-bit block, and each block is a row. Inserts are a bitwise OR
aggregation and lookups are a join. The filter grows in levels: level n has 2^n blocks and accepts
keys until the total key count reaches 2^n * `KEYS_PER_BLOCK`. No capacity is needed up front,
and the number of blocks probed per lookup is logarithmic in the key count.
"""

import operator
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from threatsift.operators.merge import merge, stored
from threatsift.sources.tables import TransactionId, Table

# A full level has a false positive rate of about 1 in 300; most levels end up half full or less.
KEYS_PER_BLOCK = 16

KEY_COLUMNS = ("level", "block")
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")

# Broadcast levels of up to 2^17 blocks (about 6 MB). Higher levels have enough blocks to
# avoid skew in a shuffle join.
_MAX_BROADCAST_LEVEL = 17


class BloomFilter:
    """A table-backed Bloom filter. `table` must be keyed on `KEY_COLUMNS`."""

    def __init__(self, table: Table):
        self._table = table
        self._keys_by_level = Counter()
        if table.exists():
            self._keys_by_level.update(
                dict(table.read().groupBy("level").sum("keys").collect())
            )

    def screen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add `maybe_seen`, which is true for all previously added keys and a few false positives."""
        result_df = df.withColumn("maybe_seen", lit(False))
        if not self._keys_by_level:
            return result_df
        all_blocks_df = self._table.read()
        bit_checks = [
            col(word).bitwiseAND(mask) == mask
            for word, mask in _bit_masks(key_col).items()
        ]
        all_bits_set = coalesce(reduce(operator.and_, bit_checks), lit(False))
        for level in self._keys_by_level:
            blocks_df = all_blocks_df.filter(col("level") == level).select(
                "block", *_WORD_COLUMNS
            )
            if level <= _MAX_BROADCAST_LEVEL:
                blocks_df = broadcast(blocks_df)
            result_df = result_df.join(
                blocks_df, _block_index(key_col, level) == col("block"), "left"
            ).select(
                *df.columns, (col("maybe_seen") | all_bits_set).alias("maybe_seen")
            )
        return result_df

    def add(
        self,
        df: DataFrame,
        key_col: str,
        num_keys: int,
        txn_id: TransactionId | None = None,
    ) -> None:
        """Add the keys in `key_col` to the filter. `num_keys` is their distinct count."""
        level = (
            max(self._keys_by_level.total() + num_keys - 1, 0) // KEYS_PER_BLOCK
        ).bit_length()
        blocks_df = (
            df.groupBy(_block_index(key_col, level).alias("block"))
            .agg(
                count("*").alias("keys"),
                *[
                    bit_or(mask).alias(word)
                    for word, mask in _bit_masks(key_col).items()
                ],
            )
            .withColumn("level", lit(level))
        )
        if level in self._keys_by_level:
            updates = {
                word: stored(word).bitwiseOR(col(word)) for word in _WORD_COLUMNS
            }
            updates["keys"] = stored("keys") + col("keys")
            rows_written = merge(self._table, blocks_df, updates, txn_id)
        else:
            rows_written = self._table.append(blocks_df, txn_id)
        if rows_written:
            self._keys_by_level[level] += num_keys


def _block_index(key_col: str, level: int) -> Column:
    return pmod(xxhash64(key_col, lit(level)), lit(2**level))


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return a two-bit mask per 64-bit word. Each bit position uses six bits of the key's hash."""

    def bit_sql(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64(`{key_col}`), {6 * index}) & 63))"
        )

    return {
        word: expr(f"{bit_sql(2 * i)} | {bit_sql(2 * i + 1)}")
        for i, word in enumerate(_WORD_COLUMNS)
    }
