"""Split the pairwise comparisons within a bucket of any size into tiles that each fit one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from evenkeel.functions.columns import sum_or_zero
from evenkeel.settings import IntSetting, get_shuffle_partitions
from evenkeel.workspace import ScratchSpace

# Approximate maximum number of members along one side of a tile.
TILE_SIZE = IntSetting("spark.evenkeel.llm.tileSide", 1024)

# Below this size, the cost of replicating members to more tiles outweighs the added parallelism.
_MIN_TILE_SIZE = 64

TILE_KEY = ("bucket", "tile_row", "tile_column")


def in_tiles(
    members: DataFrame,
    count: int,
    key: str,
    is_column: Column,
    weight: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replicate each member of a ``bucket`` to the tiles that need it.

    A bucket is a comparison matrix with a row for each member and a column for each member where
    ``is_column`` is true. Every cell belongs to exactly one tile, identified by ``TILE_KEY``, and
    the ``as_row`` and ``as_column`` flags give each replica's role in that tile. A small bucket
    forms a single tile and is not replicated. A large member counts as ``weight`` members. Tile
    size is also capped at the total member ``count`` divided by the number of shuffle partitions,
    so higher parallelism produces smaller tiles.
    """
    spark = members.sparkSession
    tile_size = min(
        TILE_SIZE.of(spark), max(count // get_shuffle_partitions(spark), _MIN_TILE_SIZE)
    )
    block_counts_df = members.groupBy("bucket").agg(
        ceil(F.sum(weight) / tile_size).alias("row_blocks"),
        ceil(sum_or_zero(weight, is_column) / tile_size).alias("column_blocks"),
    )
    joined_df = (
        members.join(
            scratch.store(block_counts_df.where(col("row_blocks") > 1)),
            "bucket",
            "left",
        )
        .fillna({"row_blocks": 1, "column_blocks": 1})
        .where(col("column_blocks") > 0)
    )

    row_block = pmod(xxhash64(key), "row_blocks")
    column_block = when(is_column, pmod(xxhash64(key), "column_blocks"))
    row_tiles = transform(
        _indexes("column_blocks"), lambda column: _tile_struct(row_block, column)
    )
    column_tiles = transform(
        _indexes("row_blocks"), lambda row: _tile_struct(row, column_block)
    )
    tiles = when(is_column, array_union(row_tiles, column_tiles)).otherwise(row_tiles)
    role_flags = {
        "as_row": col("tile_row") == row_block,
        "as_column": col("tile_column").eqNullSafe(column_block),
    }
    replicated_df = joined_df.select("*", inline(tiles)).withColumns(role_flags)
    return replicated_df.drop("row_blocks", "column_blocks")


def _indexes(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _tile_struct(row: Column, column: Column) -> Column:
    return struct(row.alias("tile_row"), column.alias("tile_column"))
