"""Cluster similar sets within groups of any size, without enumerating all pairs.

Each group is hash-partitioned into small blocks, and its most central member (the pivot) is replicated to
every block. One task finds the connected components of a block. This fully resolves small groups, as well as
large groups of near-duplicates, whose members all connect to the pivot. Unmatched members, which don't, are
compared with the whole group in tiles. Tasks emit at most one edge per member, yet all similar members end up
connected.

Tiling costs O(unmatched * members), so a *skewed* group with many unmatched members, such as documents
generated from one template, is first split by prefix filtering or, if a later step verifies the matches,
linked as a whole.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmart.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_weight,
    is_run_start,
    segment_sum,
)
from reachmart.llm.frames import map_batches, text_chunks
from reachmart.operators.components import connected_components
from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table

# Converts payloads to sets. Returns the size of each set and their distinct 64-bit elements, concatenated.
ToSets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BLOCK_BYTES = 2**17
_MAX_BLOCKS_PER_TILE_SIDE = 16
_MAX_UNMATCHED_BLOCKS = 4 * _MAX_BLOCKS_PER_TILE_SIDE
_BYTES_PER_BATCH = 2**20

# Rows in a tile are sorted by role. Pivots and probes are compared with every other row; targets are not
# compared with each other.
_PIVOT, _PROBE, _TARGET = range(3)


@dataclass(frozen=True)
class SetLinker:
    """Link sets whose Jaccard similarity is at least ``threshold``. ``payloads`` maps ``id`` to ``payload``.

    Methods take a materialized ``members`` DataFrame with the columns ``group``, ``id``, ``bytes`` (the payload
    size) and ``centrality``.
    """

    payloads: DataFrame
    to_sets: ToSets
    threshold: float
    block_bytes: int = BLOCK_BYTES

    def link_exactly(self, members: DataFrame) -> DataFrame:
        """Return edges ``a, b`` that connect all similar pairs in a group and nothing else. Groups must be disjoint."""
        edges, skewed_members = self._link(
            members, F.col("stray_blocks") > _MAX_UNMATCHED_BLOCKS
        )
        if skewed_members is None:
            return edges
        return edges.union(
            self._link(
                self._split_by_rare_elements(skewed_members.drop("pivot")), F.lit(False)
            )[0]
        )

    def link_generously(self, members: DataFrame) -> DataFrame:
        """Return edges ``a, b`` that connect all similar pairs in a group, and all members of a skewed group."""
        edges, skewed_members = self._link(
            members, F.col("stray_blocks") > _MAX_UNMATCHED_BLOCKS
        )
        return (
            edges
            if skewed_members is None
            else edges.union(skewed_members.select("pivot", "id"))
        )

    def _link(
        self, members: DataFrame, is_skewed: Column
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the edges, which are complete except in skewed groups, and the members of those groups or None."""
        pivot = F.max(F.struct("centrality", "id"))["id"].alias("pivot")
        group_sizes = members.groupBy("group").agg(
            _num_buckets(self.block_bytes).alias("blocks"), pivot
        )
        large_groups = materialize_as_table(group_sizes.where(F.col("blocks") > 1))

        is_pivot = F.col("id") == F.col("pivot")
        block_ids = F.when(is_pivot, _all_bucket_ids("blocks")).otherwise(
            F.array(F.zeroifnull(_hash_bucket_id("blocks")))
        )
        member_payloads = join_lookup(members, large_groups, ["group"], "left").join(
            self.payloads, "id"
        )
        blocks = member_payloads.withColumns(
            {
                "tile": F.explode(block_ids),
                "role": F.when(is_pivot, _PIVOT).otherwise(_PROBE),
            }
        )
        roots = materialize_as_table(_find_roots(blocks, self.to_sets, self.threshold))

        unmatched = join_lookup(roots, large_groups, ["group"]).where(
            F.col("root") != F.col("pivot")
        )
        unmatched = materialize_as_table(
            members.join(unmatched, ["group", "id"], "left_semi")
        )
        unresolved_groups = (
            unmatched.groupBy("group")
            .agg(_num_buckets(self.block_bytes).alias("stray_blocks"))
            .join(large_groups, "group")
        )
        unresolved_groups = materialize_as_table(unresolved_groups)
        skewed_members = None
        needs_tiles, has_skewed_groups = unresolved_groups.agg(
            F.bool_or(~is_skewed), F.bool_or(is_skewed)
        ).first()
        if needs_tiles:
            tiles = _build_tiles(
                unmatched, members, unresolved_groups.where(~is_skewed), self.payloads
            )
            roots = roots.unionByName(_find_roots(tiles, self.to_sets, self.threshold))
        if has_skewed_groups:
            skewed_members = join_lookup(
                members,
                unresolved_groups.where(is_skewed).select("group", "pivot"),
                ["group"],
            )
        return (
            roots.where(F.col("id") != F.col("root"))
            .select("root", "id")
            .toDF("a", "b"),
            skewed_members,
        )

    def _split_by_rare_elements(self, members: DataFrame) -> DataFrame:
        """Split groups by prefix filtering (Xiao et al., 2008), without separating any similar pair.

        With elements ordered rarest first, the first element that two similar sets share lies in a short prefix
        of each, and in an even shorter prefix of the smaller set. Members that share no prefix element with
        another member are dropped.
        """
        elements = _explode_set_elements(
            members.select("id").join(self.payloads, "id"), self.to_sets
        )
        element_counts = materialize_as_table(
            elements.groupBy("element").count().where(F.col("count") > 1)
        )
        # Upper bound on an overlap that starts at this element: the number of elements in the set at least as frequent.
        max_overlap = F.row_number().over(
            Window.partitionBy("id", "size").orderBy(F.desc("count"), "element")
        )
        prefixes = join_lookup(elements, element_counts, ["element"]).withColumn(
            "room", max_overlap
        )
        prefixes = materialize_as_table(
            prefixes.where(F.col("room") / F.col("size") >= self.threshold)
        )

        in_indexing_prefix = (
            F.col("room") / (2 * F.col("size") - F.least("room", "size"))
            >= self.threshold
        )
        representatives = materialize_as_table(
            prefixes.where(in_indexing_prefix)
            .groupBy("element")
            .agg(F.min("id").alias("a"))
        )
        groups = connected_components(
            join_lookup(prefixes, representatives, ["element"]).withColumnRenamed(
                "id", "b"
            )
        )
        return materialize_as_table(
            members.drop("group").join(groups.toDF("id", "group"), "id")
        )


def _num_buckets(bucket_bytes: int) -> Column:
    """Return an aggregate expression for the number of buckets to split a group's rows into."""
    return F.least(F.ceil(F.sum("bytes") / bucket_bytes), F.ceil(F.count("*") / 2))


def _hash_bucket_id(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "id"), F.col(num_buckets_col))


def _all_bucket_ids(num_buckets_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_buckets_col) - 1)


def _build_tiles(
    unmatched: DataFrame, members: DataFrame, groups: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Build a grid of tiles for each of ``groups``, with unmatched members as rows and all members as columns.

    Tiles are roughly square, so comparing a few unmatched members with their group is spread over many small tasks.
    """
    blocks_per_side = F.least("stray_blocks", F.lit(_MAX_BLOCKS_PER_TILE_SIDE))
    grid_shape = (
        F.ceil(F.col(blocks_col) / blocks_per_side)
        for blocks_col in ("stray_blocks", "blocks")
    )
    grids = groups.select("group", *grid_shape).toDF("group", "rows", "columns")
    probes_and_targets = unmatched.withColumn("role", F.lit(_PROBE)).unionByName(
        members.withColumn("role", F.lit(_TARGET))
    )
    row_tile_ids = F.transform(
        _all_bucket_ids("columns"),
        lambda column: _hash_bucket_id("rows") * F.col("columns") + column,
    )
    column_tile_ids = F.transform(
        _all_bucket_ids("rows"),
        lambda row: row * F.col("columns") + _hash_bucket_id("columns"),
    )
    tile_ids = F.when(F.col("role") == _PROBE, row_tile_ids).otherwise(column_tile_ids)
    return (
        join_lookup(probes_and_targets, grids, ["group"])
        .join(payloads, "id")
        .withColumn("tile", F.explode(tile_ids))
    )


def _explode_set_elements(payloads: DataFrame, to_sets: ToSets) -> DataFrame:
    """Return one row per ``element`` of each ``id``'s set, along with the set's ``size``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["payload"])
        ):
            sizes, elements = to_sets(rows["payload"])
            columns = [
                rows["id"].take(lengths_to_segment_ids(sizes)),
                np.repeat(sizes, sizes),
                elements.view(np.int64),
            ]
            yield pa.record_batch(columns, names=["id", "size", "element"])

    id_type = payloads.schema["id"].dataType.simpleString()
    return map_batches(
        payloads, explode_batches, f"id {id_type}, size long, element long"
    )


def _find_roots(tiles: DataFrame, to_sets: ToSets, threshold: float) -> DataFrame:
    """Return the ``root`` of every row in every tile: the id of the first row in its connected component."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_sizes in _rebatch_by_tile(batches):
            is_probe = rows["role"].to_numpy() != _TARGET
            roots = find_connected_sets(
                *to_sets(rows["payload"]),
                lengths_to_segment_ids(tile_sizes),
                is_probe,
                threshold,
            )
            yield rows.select(["group", "id"]).append_column(
                "root", rows["id"].take(roots)
            )

    rows = tiles.select("group", "tile", "role", "id", "payload")
    sorted_rows = rows.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "role", "id"
    )
    return map_batches(
        sorted_rows,
        assign_roots,
        rows.select("group", "id", F.col("id").alias("root")).schema,
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its row count per tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            is_run_start(groups) | is_run_start(rows["tile"].to_numpy())
        )
        tile_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(rows["payload"]).to_numpy())[starts]
        )
        for tile_slice in slices_by_weight(tile_bytes, _BYTES_PER_BATCH):
            yield rows[starts[tile_slice.start] : starts[tile_slice.stop]], np.diff(
                starts
            )[tile_slice]
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, np.array([len(rows)])


def find_connected_sets(
    sizes: np.ndarray,
    elements: np.ndarray,
    tile_ids: np.ndarray,
    is_probe: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return, for each set, the index of the first set in its tile that is transitively linked to it by similarity.

    A pair is considered only if ``is_probe`` is true for either set. All tiles are processed together, one probe
    per tile per step. A probe skips sets already in its component, so a tile of near-duplicates takes linear time.
    """
    elements, unique_elements = pd.factorize(
        elements + np.repeat(mix64(tile_ids), sizes)
    )
    is_shared = (np.bincount(elements) > 1)[elements]
    elements = elements[is_shared]
    shared_counts = segment_sum(is_shared, sizes, np.int64)
    starts = lengths_to_offsets(shared_counts)[:-1]

    labels = np.arange(len(sizes))
    last_seen_step = np.zeros(len(unique_elements), np.int32)
    # Prune sets that share too few elements with the rest of their tile to reach the threshold.
    pending = np.flatnonzero(shared_counts / np.maximum(sizes, 1) >= threshold)
    step = 0
    while len(pending):
        step += 1
        is_first_in_tile = is_run_start(tile_ids[pending])
        tile_probes = pending[is_first_in_tile][np.cumsum(is_first_in_tile) - 1]
        needs_comparison = is_probe[tile_probes] & (
            labels[pending] != labels[tile_probes]
        )
        candidates = pending[needs_comparison]
        candidate_probes = tile_probes[needs_comparison]
        probes = candidate_probes[is_run_start(candidate_probes)]
        pending = pending[~is_first_in_tile & np.isin(tile_probes, probes)]

        last_seen_step[
            elements[expand_ranges(starts[probes], shared_counts[probes])]
        ] = step
        in_probe = (
            last_seen_step[
                elements[expand_ranges(starts[candidates], shared_counts[candidates])]
            ]
            == step
        )
        overlap = segment_sum(in_probe, shared_counts[candidates], np.int64)
        is_similar = (
            overlap / (sizes[candidates] + sizes[candidate_probes] - overlap)
            >= threshold
        )
        if is_similar.any():
            label_map = np.arange(len(sizes))
            label_map[labels[candidates[is_similar]]] = labels[
                candidate_probes[is_similar]
            ]
            labels = label_map[labels]

    _, first_indices, components = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return first_indices[components]
