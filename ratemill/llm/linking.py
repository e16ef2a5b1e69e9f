"""Similarity matching within groups, using bounded-size tiles to avoid materializing all pairs in a group."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import Ragged, run_start_mask, ragged_arange, run_offsets
from ratemill.llm.documents import join_checkpointed, checkpoint_and_clean_shuffle
from ratemill.llm.tasks import rebatch_by_group

# Returns a match mask for pairs of row indices, (pivots, others). Each call has one pivot per tile.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from the rows' payloads and tile indices.
TestMaker = Callable[[Ragged, np.ndarray], PairPredicate]
# Takes rows of `group`, `node` and `weight`. Drops only rows with no match in their group, and adds `centrality`.
CandidateFilter = Callable[[DataFrame], DataFrame]

_CHUNK_BYTES = 1 << 20
# The first pass replicates only hubs, so smaller blocks add parallelism at no cost. The second replicates all rows.
_FIRST_PASS_SPLIT = 8


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_test: TestMaker,
    block_weight: int,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as all matching pairs within groups.

    `members` has columns `group`, `node`, `weight` and `centrality`; `payloads` has each node's `payload`. Groups are
    split into blocks of at most about `block_weight`, and a task compares the rows of a *tile*: one or two blocks.
    Each tile emits at most one row per member.

    A small group fits in one tile. In a larger group, every member is first compared with the *hub*, the member with
    the highest centrality. Members that match the hub are already connected, so a group of near-duplicates takes
    linear time. Only the remaining *unmatched* members are compared with all others, in as many tiles as needed. If
    they exceed one block, the group is first pruned by `candidate_filter`, when given, and reprocessed with a new hub.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") * _FIRST_PASS_SPLIT / block_weight).alias("blocks"),
        F.max_by("node", "centrality").alias("hub"),
    )
    multi_member_groups = group_stats.where(F.col("size") > 1).drop("size")
    members = checkpoint_and_clean_shuffle(
        join_checkpointed(
            members.select("group", "node", "weight"), multi_member_groups, "group"
        )
    )
    edges = _compare(_assign_initial_tiles(members), payloads, make_test)
    large_group_members = members.where(F.col("blocks") > 1)
    if large_group_members.isEmpty():
        return edges.drop("group")

    unresolved = _find_unresolved_members(large_group_members, edges, block_weight)
    edges = edges.drop("group")
    is_oversized = F.col("loose_blocks") > 1
    if candidate_filter and not unresolved.where(is_oversized).isEmpty():
        candidates = candidate_filter(
            unresolved.where(is_oversized).select("group", "node", "weight")
        )
        edges = edges.unionByName(
            find_spanning_edges(
                checkpoint_and_clean_shuffle(candidates),
                payloads,
                make_test,
                block_weight,
            )
        )
        unresolved = unresolved.where(~is_oversized)
    return edges.unionByName(
        _compare(_assign_remaining_tiles(unresolved), payloads, make_test).drop("group")
    )


def _block_id(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile, and replicate each hub to all tiles of its group."""
    is_hub = F.col("node") == F.col("hub")
    block_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block_id("blocks"))
    )
    assignments = members.withColumn("block", F.explode(block_ids))
    is_pivot = is_hub | (F.col("blocks") == 1)
    return assignments.select(
        "group",
        "node",
        F.xxhash64("group", "block").alias("tile"),
        is_pivot.alias("pivot"),
    )


def _find_unresolved_members(
    members: DataFrame, edges: DataFrame, block_weight: int
) -> DataFrame:
    """Return all members of groups that still have unmatched members, which are flagged as `loose`.

    `loose_blocks` and `linked_blocks` count the blocks needed for a group's unmatched members and for the rest.
    """
    matched = edges.select("group", "node").distinct().withColumn("linked", F.lit(True))
    members = checkpoint_and_clean_shuffle(
        members.drop("blocks").join(matched, ["group", "node"], "left")
    )
    is_unmatched = F.col("linked").isNull() & (F.col("node") != F.col("hub"))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unmatched, F.col("weight"))) / block_weight).alias(
            "loose_blocks"
        ),
        F.ceil(F.sum(F.when(~is_unmatched, F.col("weight"))) / block_weight).alias(
            "linked_blocks"
        ),
    )
    return checkpoint_and_clean_shuffle(
        join_checkpointed(
            members.withColumn("loose", is_unmatched),
            block_counts.where(F.col("loose_blocks") > 0),
            "group",
        )
    )


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign unmatched members to the lowest block ids, and pair each of those blocks with every later block."""
    is_unmatched = F.col("loose")
    own_block = F.when(is_unmatched, _block_id("loose_blocks")).otherwise(
        F.col("loose_blocks") + _block_id("linked_blocks")
    )
    num_partners = F.col("loose_blocks") + F.when(
        is_unmatched, F.col("linked_blocks")
    ).otherwise(0)
    assignments = members.select(
        "group",
        "node",
        own_block.alias("own"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("to"),
    )
    tile_id = F.xxhash64("group", F.least("own", "to"), F.greatest("own", "to"))
    is_pivot = F.col("own") < F.col("to")
    return assignments.where(F.col("own") != F.col("to")).select(
        "group", "node", tile_id.alias("tile"), is_pivot.alias("pivot")
    )


def _compare(seats: DataFrame, payloads: DataFrame, make_test: TestMaker) -> DataFrame:
    tiles = (
        seats.join(payloads, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("pivot"), "node")
    )
    return checkpoint_and_clean_shuffle(
        tiles.mapInArrow(
            partial(_link_tiles, make_test=make_test),
            "group long, node long, root long",
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], make_test: TestMaker
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", "payload", _CHUNK_BYTES):
        is_pivot = batch["pivot"].to_numpy(zero_copy_only=False)
        tiles = Ragged(is_pivot, run_offsets(run_start_mask(batch["tile"].to_numpy())))
        labels = _label_components(
            tiles, make_test(Ragged.from_arrow(batch["payload"]), tiles.owners())
        )
        nodes = batch["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, labels, nodes)
        edges = pa.record_batch(
            [batch["group"], nodes, min_nodes[labels]], ["group", "node", "root"]
        )
        yield edges.filter(np.bincount(labels)[labels] > 1)


def _label_components(tiles: Ragged, is_similar: PairPredicate) -> np.ndarray:
    """Label rows by connected component. Each iteration processes one pivot per tile, vectorized across tiles.

    A pivot is compared with the later rows of its tile that are not yet in its component.
    """
    labels = np.arange(len(tiles.values))
    pivot_counts = tiles.sums()
    for pivot_offset in range(pivot_counts.max()):
        active_tiles = np.flatnonzero(pivot_counts > pivot_offset)
        pivots = tiles.starts[active_tiles] + pivot_offset
        later_rows = ragged_arange(
            pivots + 1, tiles.offsets[active_tiles + 1] - pivots - 1
        )
        pivots = np.repeat(pivots, later_rows.lengths)
        others = later_rows.values
        is_disconnected = labels[pivots] != labels[others]
        if not is_disconnected.any():
            break
        pivots = pivots[is_disconnected]
        others = others[is_disconnected]
        matches = is_similar(pivots, others)
        label_map = np.arange(len(labels))
        label_map[labels[others[matches]]] = labels[pivots[matches]]
        labels = label_map[labels]
    return labels
