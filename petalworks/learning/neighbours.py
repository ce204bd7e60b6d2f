"""Exact nearest-neighbour search for low-dimensional data, without a cross join.

The space is partitioned into tiles with similar numbers of candidates. A sample of the candidates
in a query's own tile (the landmarks) gives an upper bound on the distance to its nearest neighbour,
and the query is routed only to the tiles within that radius. Each tile is searched by a task, and
the closest match per query is kept.

The tile count and sample size both scale with the number of candidates, so the number of tiles
searched per query does not grow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from petalworks.learning.tiling import LEAF_POINTS, NeighbourMatches, PointIndex, Tiling
from petalworks.runtime import register_pickle_by_value, shuffle_partitions, stage

register_pickle_by_value(__name__)

_TILES_PER_PARTITION, _SAMPLES_PER_TILE = 2, 512
_QUERY_BLOCK_SIZE = 8_192
_TILE = "_tile"
_PART = "_part"
_RADIUS = "_radius"


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    columns: Sequence[str],
    query_id: str,
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Return the closest candidate row (as struct `neighbour`) and its `distance` per `query_id`.

    `columns` must hold finite doubles on both sides, and candidates must be distinct. Ties resolve
    to the row that sorts first. `candidates_df` is read several times, so stage it if it is
    expensive to compute. A task gets at most about `rows_per_task` rows from each side.
    """
    spark = queries_df.sparkSession
    queries_df = queries_df.select(query_id, *columns)
    output_schema = queries_df.select(query_id).schema.add(
        "neighbour", candidates_df.schema
    )
    output_schema = output_schema.add("distance", "double")
    if candidates_df.isEmpty():
        return spark.createDataFrame([], output_schema)
    tiling, routed_df = route_queries(queries_df, candidates_df, columns, rows_per_task)
    search = partial(_search_tile, query_id, columns, candidates_df.columns)
    cogrouped = _cogroup_by_tile(
        routed_df, _assign_tiles(candidates_df, tiling, columns), rows_per_task
    )
    matches_df = cogrouped.applyInArrow(search, output_schema)
    nearest_df = matches_df.groupBy(query_id).agg(
        F.min(F.struct("distance", "neighbour")).alias("_best")
    )
    return nearest_df.select(query_id, "_best.neighbour", "_best.distance")


def route_queries(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    columns: Sequence[str],
    rows_per_task: int,
    levels_at_once: int = 10,
) -> tuple[Tiling, DataFrame]:
    """Return the tiling and a copy of each query for every tile that may contain its neighbour.

    The tree grows by `levels_at_once` levels per pass. Each existing tile is split in its own
    task, so only the splits are collected to the driver: one per `rows_per_task` candidates.
    """
    num_candidates = candidates_df.count()
    target_parallelism = _TILES_PER_PARTITION * shuffle_partitions(
        queries_df.sparkSession
    )
    num_tiles = min(
        max(target_parallelism, num_candidates // rows_per_task + 1),
        num_candidates // LEAF_POINTS + 1,
    )
    depth = (num_tiles - 1).bit_length()
    sample_modulus = max(num_candidates // (_SAMPLES_PER_TILE * 2**depth), 1)
    landmarks = candidates_df.select(*columns).where(
        F.pmod(F.xxhash64(*columns), F.lit(sample_modulus)) == 0
    )
    tiling = Tiling.whole_space()
    while tiling.depth < depth:
        tiling = _deepen_tiling(
            tiling, landmarks, min(levels_at_once, depth - tiling.depth)
        )

    tiled_queries_df = stage(_assign_tiles(queries_df, tiling, columns))
    with_radii_df = _cogroup_by_tile(
        tiled_queries_df, _assign_tiles(landmarks, tiling, columns), rows_per_task
    ).applyInArrow(
        partial(_with_search_radii, columns),
        queries_df.withColumn(_RADIUS, F.lit(0.0)).schema.toNullable(),
    )
    return tiling, stage(_assign_tiles(with_radii_df, tiling, columns))


def _assign_tiles(df: DataFrame, tiling: Tiling, columns: Sequence[str]) -> DataFrame:
    """Add each row's tile ID. A row with a search radius is replicated to every tile within it."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_radii = _RADIUS in batch.schema.names
            radii = batch[_RADIUS].to_numpy() if has_radii else np.zeros(len(batch))
            row_indices, tile_ids = tiling.reach(_to_matrix(batch, columns), radii)
            yield batch.take(row_indices).append_column(
                _TILE, pa.array(tile_ids, pa.int32())
            )

    return df.mapInArrow(
        assign_batches, df.withColumn(_TILE, F.lit(0)).schema.toNullable()
    )


def _cogroup_by_tile(
    queries_df: DataFrame, points_df: DataFrame, rows_per_task: int
) -> PandasCogroupedOps:
    """Cogroup by tile, salting the queries of skewed tiles and replicating their points per salt.

    Fewer than one tile per `rows_per_task` queries can be skewed, which bounds the broadcast size.
    """
    salt_counts_df = queries_df.groupBy(_TILE).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_parts")
    )
    skewed_tiles_df = F.broadcast(salt_counts_df.where("_parts > 1"))
    num_salts = F.coalesce("_parts", F.lit(1))
    query_salt = F.pmod(F.xxhash64(*queries_df.columns), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    left_df, right_df = (
        df.join(skewed_tiles_df, _TILE, "left").select(*df.columns, salt.alias(_PART))
        for df, salt in ((queries_df, query_salt), (points_df, F.explode(all_salts)))
    )
    return left_df.groupBy(_TILE, _PART).cogroup(right_df.groupBy(_TILE, _PART))


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns])


def _deepen_tiling(tiling: Tiling, landmarks: DataFrame, levels: int) -> Tiling:
    columns = landmarks.columns

    def split_tile(tile_points: pa.Table) -> pa.Table:
        subtree = Tiling.fit(_to_matrix(tile_points, columns), levels)
        return pa.table(
            {
                _TILE: tile_points[_TILE][:1],
                "axes": [subtree.axes],
                "cuts": [subtree.cuts],
            }
        )

    by_tile = _assign_tiles(landmarks, tiling, columns).groupBy(_TILE)
    subtrees_df = by_tile.applyInArrow(
        split_tile, f"{_TILE} int, axes array<long>, cuts array<double>"
    )
    return tiling.deepened(levels, subtrees_df.collect())


def _with_search_radii(
    columns: Sequence[str], asking: pa.Table, landmarks: pa.Table
) -> pa.Table:
    """Add a search radius to each query in `asking`, based on the landmarks in its tile.

    Every tile has a landmark, since a split is only made between two of them.
    """
    radii = np.zeros(0)
    if asking.num_rows:
        radii = PointIndex(_to_matrix(landmarks, columns)).radii(
            _to_matrix(asking, columns)
        )
    return asking.drop_columns([_TILE, _PART]).append_column(_RADIUS, pa.array(radii))


def _search_tile(
    query_id: str,
    columns: Sequence[str],
    kept: Sequence[str],
    asking: pa.Table,
    offered: pa.Table,
) -> pa.Table:
    def search_blocks() -> Iterator[NeighbourMatches]:
        index = PointIndex(_to_matrix(offered, columns))
        for start in range(0, asking.num_rows, _QUERY_BLOCK_SIZE):
            block = asking.slice(start, _QUERY_BLOCK_SIZE)
            matches = index.nearest(
                _to_matrix(block, columns), block[_RADIUS].to_numpy()
            )
            yield matches._replace(query=start + matches.query)

    matches = NeighbourMatches.join(
        search_blocks() if asking.num_rows and offered.num_rows else iter(())
    )
    return pa.table(
        {
            query_id: asking[query_id].take(matches.query),
            "neighbour": offered.select(kept).take(matches.point).to_struct_array(),
            "distance": matches.distance,
        }
    )
