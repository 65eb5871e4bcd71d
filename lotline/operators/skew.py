"""Aggregations and joins for data with skewed keys.

A sponsored ad appears in half of all crawls and one neighborhood accounts for a tenth of all pages, so no
step may shuffle all rows of a key to one task. Aggregations are safe because Spark partially aggregates before
the shuffle. Joins and ordered operations are not, and use ``HotKeys`` to handle the most frequent keys separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_ROWS_CONFIG_KEY = "spark.lotline.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000
# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_FILTER_BYTES = 1 << 22
# With a dozen numeric columns, this many rows keep a broadcast table under 100 MB.
MAX_NARROW_ROWS = 500_000


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot in this session."""
    return int(df.sparkSession.conf.get(HOT_ROWS_CONFIG_KEY, str(DEFAULT_HOT_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, stored as at most ``MAX_HOT_KEYS`` 64-bit hashes.

    Marking a key as hot only affects how its rows are partitioned, never the result. Hash collisions
    and undetected hot keys therefore do not affect correctness.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        row_cost: int = 1,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key. Skip the scan if ``row_count`` is too low for any key to be hot.

        ``row_cost`` is the processing cost of a row relative to a typical one, e.g. higher for rows with a full page.
        """
        threshold = get_hot_key_threshold(df) // row_cost
        if row_count is not None and row_count <= threshold:
            return cls(tuple(keys))
        key_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
            F.count("*").alias("size")
        )
        top_keys = (
            key_counts.where(F.col("size") > threshold)
            .orderBy(F.desc("size"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(keys), tuple(row.hash for row in top_keys.collect()))

    def contains(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        if not self.hashes:
            return F.lit(False)
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular and hot-key rows. The second result is ``None`` if there are no hot keys."""
        if not self.hashes:
            return df, None
        return df.where(~self.contains()), df.where(self.contains())

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        is_large: bool = False,
    ) -> DataFrame:
        """Join ``df`` to a lookup table of any size that has one row per key.

        Hot-key rows are not shuffled: their matching lookup rows, one per hot key, are
        broadcast. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        If ``is_large`` is set, the remaining rows are joined with ``join_large``.
        """
        regular_df, hot_df = self.split_join(df, lookup_df, how, is_large)
        return regular_df if hot_df is None else regular_df.unionByName(hot_df)

    def split_join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, is_large: bool = False
    ) -> tuple[DataFrame, DataFrame | None]:
        """Like ``join``, but return the regular and hot-key results separately, as ``split`` does."""
        keys = list(self.keys)
        regular_df, hot_df = self.split(df)
        if hot_df is not None:
            # Align the key types, because equal numbers of different types hash differently.
            cast_lookup_df = lookup_df.withColumns(
                {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
            )
            _, hot_lookup_df = self.split(cast_lookup_df)
            hot_df = hot_df.join(F.broadcast(hot_lookup_df), keys, how)
        return (
            join_large(regular_df, lookup_df, keys, how)
            if is_large
            else regular_df.join(lookup_df, keys, how)
        ), hot_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect hot keys and run ``HotKeys.join``. Scans ``df`` more than once, so materialize expensive inputs."""
    return HotKeys.find(df, keys, row_count).join(df, lookup_df, how)


def join_large_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for a lookup table that grows with the data. Only its hot-key rows reach the driver."""
    return HotKeys.find(df, keys, row_count).join(df, lookup_df, how, is_large=True)


def join_small_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a small lookup table without counting ``df``. Fall back to ``join_lookup`` if it is too large."""
    if lookup_df.count() <= MAX_HOT_KEYS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, how)


def join_large(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow with the data and have no hot keys. Neither side is ever broadcast."""
    return left_df.join(right_df.hint("merge"), list(keys), how)


def join_narrow(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count a narrow numeric lookup table, then broadcast join it up to ``MAX_NARROW_ROWS``, else ``join_large``."""
    if lookup_df.count() <= MAX_NARROW_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_large(df, lookup_df, keys, how)


def join_salted(
    df: DataFrame,
    right_df: DataFrame,
    hot: HotKeys,
    salt_by: Column,
    how: str = "inner",
    drop_copies: bool = False,
) -> DataFrame:
    """Run a salted join, for when ``right_df`` is too large to broadcast even for a few keys.

    Hot-key rows are salted by the hash of ``salt_by``, with as many salts as shuffle partitions, and their matches
    are replicated for each salt. ``drop_copies`` deduplicates ``right_df`` by join key in the same shuffle.
    """
    keys = list(hot.keys)
    if hot.hashes:
        num_salts = F.when(
            hot.contains(),
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ).otherwise(1)
        df = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
        right_df = right_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append("_salt")
    return join_large(
        df, right_df.dropDuplicates(keys) if drop_copies else right_df, keys, how
    ).drop("_salt")


def build_bloom_filter(keys_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches rows against ``keys_df`` on the columns of the same name.

    The bitmap is capped at ``MAX_FILTER_BYTES`` regardless of the number of keys. Rejected rows are never
    shuffled. False positives are possible, so an exact join must follow.
    """
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    byte_index = F.shiftrightunsigned(key_hash, 3)
    bit_index = F.pmod(key_hash, F.lit(8)).cast("int")
    bit_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), bit_index))
    byte_masks = keys_df.groupBy(byte_index % MAX_FILTER_BYTES).agg(bit_mask).toArrow()
    bitmap = np.zeros(
        min(MAX_FILTER_BYTES, 16 << byte_masks.num_rows.bit_length()), np.uint8
    )
    np.bitwise_or.at(
        bitmap,
        byte_masks[0].to_numpy() % len(bitmap),
        byte_masks[1].to_numpy().astype(np.uint8),
    )
    bitmap_byte = F.substr(
        F.lit(bitmap.tobytes()), (byte_index % len(bitmap) + 1).cast("int"), F.lit(1)
    )
    return F.getbit(F.conv(F.hex(bitmap_byte), 16, 10).cast("int"), bit_index) == 1


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row per key by ``order``. Each task shuffles one row per key."""
    latest_row = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key by ``order``. Each task shuffles one row per key."""
    earliest_row = F.min_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(earliest_row.alias("row")).select(*keys, "row.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with a 1-based ``position`` column.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``count`` rows per key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= count)
