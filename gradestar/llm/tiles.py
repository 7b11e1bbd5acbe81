"""Split the cells of a similarity join into tiles of bounded size, and search each tile for similar pairs.

A tile is keyed by ``cell``, ``query_block`` and ``block``. Each set in a tile is a query (``asks``), a match
candidate (``listed``), or both.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.llm.arrays import utf8_bytes
from gradestar.llm.batches import ddl_to_arrow_schema
from gradestar.llm.divide_skip import InvertedIndex
from gradestar.operators.joins import skew_safe_join

_LINK_SCHEMA = "high bigint, low bigint, overlap bigint"

# Random blocks in an oversized cell only need to connect a dense cluster, so a fraction of the block size is enough.
_RANDOM_BLOCKS_PER_BLOCK = 4


@dataclass(frozen=True)
class BlockSize:
    """Target mean block size for splitting oversized cells, in sets or shingles, whichever limit is reached first."""

    sets: int = 128
    shingles: int = 2**19

    def load(self) -> Column:
        """Return the fraction of a block's capacity used by a set of size ``n_shingles``."""
        return F.least(
            F.lit(1.0),
            F.greatest(F.lit(1 / self.sets), F.col("n_shingles") / self.shingles),
        )


def build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build self-join tiles. Each set in an oversized cell goes to up to two tiles, so that the tiles overlap."""
    num_blocks = F.when(
        F.col("blocks") > 1, F.col("blocks") * _RANDOM_BLOCKS_PER_BLOCK
    ).otherwise(1)
    block = F.explode(
        F.array_distinct(
            F.array(_random_block(0, num_blocks), _random_block(1, num_blocks))
        )
    )
    return _build_tile_rows(members, F.lit(-1), block, asks=True, listed=True)


def build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare ``outside`` sets with every block of their cell. ``members`` is read multiple times."""
    loads = {
        "blocks": F.col("load"),
        "query_blocks": F.when(F.col("outside"), F.col("load")),
    }
    cells = members.groupBy("cell").agg(
        *(F.ceil(F.sum(load)).alias(name) for name, load in loads.items())
    )
    members = skew_safe_join(
        members.drop("blocks"),
        cells.filter("query_blocks > 0"),
        ["cell"],
        "inner",
        salt_by=["node"],
    )
    num_blocks, num_query_blocks = map(F.col, loads)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    queries = _build_tile_rows(
        members.filter("outside"),
        _random_block(2, num_query_blocks),
        explode_range(num_blocks),
        True,
        listed=False,
    )
    return queries.unionByName(
        _build_tile_rows(
            members,
            explode_range(num_query_blocks),
            _random_block(0, num_blocks),
            False,
            listed=True,
        )
    )


def search_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, every_link: bool = False
) -> DataFrame:
    """Return the edges (``high``, ``low``, ``overlap``) that merge two components, or all edges if ``every_link``."""
    arrow_schema = ddl_to_arrow_schema(_LINK_SCHEMA)

    def search_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(_find_tile_links(tile, threshold, every_link).T), schema=arrow_schema
        )

    tiles_with_shingles = tiles.join(
        sets.select("node", "shingles").hint("merge"), "node"
    )
    return tiles_with_shingles.groupBy("cell", "query_block", "block").applyInArrow(
        search_tile, _LINK_SCHEMA
    )


def _random_block(seed: int, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "node", F.lit(seed)), num_blocks)


def _build_tile_rows(
    members: DataFrame, query_block: Column, block: Column, asks: bool, listed: bool
) -> DataFrame:
    roles = F.lit(asks).alias("asks"), F.lit(listed).alias("listed")
    return members.select(
        "cell",
        query_block.alias("query_block"),
        block.alias("block"),
        "node",
        "component",
        *roles
    )


def _find_tile_links(
    tile: pa.Table, threshold: Fraction, every_link: bool
) -> np.ndarray:
    tile = tile.sort_by([("listed", "descending"), ("node", "ascending")])
    data, offsets = utf8_bytes(tile["shingles"].combine_chunks())
    index = InvertedIndex(data.view(np.uint64), offsets // 8)
    nodes = tile["node"].to_pylist()
    components = tile["component"].to_numpy().copy()
    num_candidates = int(tile["listed"].to_numpy().sum())

    edges = []
    for query in np.flatnonzero(tile["asks"].to_numpy()).tolist():
        matches, overlaps = index.similar(
            query,
            threshold,
            components[: min(query, num_candidates)] != components[query],
        )
        for match, overlap in zip(matches.tolist(), overlaps.tolist()):
            if components[match] != components[query]:
                edges.append(
                    (
                        max(nodes[query], nodes[match]),
                        min(nodes[query], nodes[match]),
                        overlap,
                    )
                )
                if not every_link:
                    components[components == components[query]] = components[match]
    return np.array(edges, np.int64).reshape(-1, 3)
