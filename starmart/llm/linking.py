"""Link similar members within groups of any size, without enumerating all pairs.

Each task compares the members of a bounded block and emits one edge per member, to a member of the
same connected component. Larger groups are hash-partitioned into blocks, with a few leaders
replicated to every block, which connects a group of near-duplicates in linear time. Only unmatched
members, those left outside the group's largest component, are then compared with all the others,
in bounded tiles, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.ragged import RaggedArray, run_offsets
from starmart.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    coalesce_batches,
    rebatch_by_key,
)
from starmart.operators.skew import salted_join
from starmart.sources.scratch import materialize

# Takes a tile's payloads and returns a function from a member's index to a mask of linked members.
Comparison = Callable[[RaggedArray], Callable[[int], np.ndarray]]

BLOCK_MEMBERS = 128
LEADERS = 16
BLOCKS_PER_TILE_SIDE = 4


def compute_group_sizes(members: DataFrame) -> DataFrame:
    """Materialize the ``size`` and number of ``blocks`` of each ``group`` with multiple members.

    ``members`` has ``group``, ``node`` and ``weight``, the fraction of a block the node occupies.
    """
    weight = greatest("weight", lit(1 / BLOCK_MEMBERS))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), ceil(F.sum(weight)).alias("blocks")
    )
    return materialize(sizes.filter("size > 1"), "group-sizes")


def link_within_groups(
    members: DataFrame, sizes: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return edges with the same connected components as the full graph of within-group links.

    ``sizes`` is the result of :func:`compute_group_sizes` on ``members``. ``payloads`` has ``node``
    and a string or binary ``payload``.
    """
    members = salted_join(members.drop("weight"), sizes, ["group"], "node")

    node_hash = xxhash64("group", "node")
    n_blocks = col("blocks")
    is_leader = pmod(xxhash64(node_hash), col("size")) < LEADERS
    block_ids = when(is_leader, _index_range(n_blocks)).otherwise(
        array(pmod(node_hash, n_blocks))
    )
    block_members = members.join(payloads, "node").withColumns(
        {"root": col("node"), "leads": is_leader, "tile": explode(block_ids)}
    )
    components = materialize(_connect_in_tiles(block_members, compare), "parts")

    edges = components.select("node", "root")
    tile_members = _build_unmatched_tiles(components)
    if tile_members is not None:
        tile_members = tile_members.join(payloads, "node").withColumn(
            "tile", explode("tiles")
        )
        edges = edges.unionByName(
            _connect_in_tiles(tile_members, compare).select("node", "root")
        )
    return materialize(edges.filter("node != root").distinct(), "links")


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _build_unmatched_tiles(components: DataFrame) -> DataFrame | None:
    """Assign ``tiles`` so that each unmatched member shares a tile with every member of its group.

    Return None if there are no unmatched members.
    """
    members = (
        components.filter("blocks > 1")
        .groupBy("group", "blocks", "node")
        .agg(F.min("root"))
    )
    members = members.toDF("group", "blocks", "node", "root")
    n_sides = col("blocks") / BLOCKS_PER_TILE_SIDE
    main_fraction = F.max("count") / F.sum("count")
    split_groups = (
        members.groupBy("group", "blocks", "root")
        .count()
        .groupBy("group", "blocks")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            ceil(n_sides * main_fraction).alias("main_sides"),
            ceil(n_sides * (1 - main_fraction)).alias("stray_sides"),
        )
    )
    split_groups = materialize(
        split_groups.filter("stray_sides > 0").drop("blocks"), "split-groups"
    )
    if split_groups.isEmpty():
        return None

    node_hash = xxhash64("node", "group")
    in_main = col("root") == col("main")
    n_unmatched = col("stray_sides")
    n_main = col("main_sides")
    side = when(in_main, n_unmatched + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_unmatched)
    )
    paired_sides = _index_range(
        when(in_main, n_unmatched).otherwise(n_unmatched + n_main)
    )
    tiles = transform(
        paired_sides,
        lambda other: greatest(side, other) * n_unmatched + least(side, other),
    )
    members = salted_join(members, split_groups, ["group"], "node")
    return members.withColumns({"tiles": tiles, "leads": in_main})


def _connect_in_tiles(members: DataFrame, compare: Comparison) -> DataFrame:
    """Set each member's ``root`` to the first member of its connected component within the tile.

    Members that already share a ``root`` are known to be connected and aren't compared.
    """

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            rebatch_by_key(batches, "group", "tile"), SLICE_BYTES
        ):
            payloads, known_roots = (
                RaggedArray.of_bytes(batch["payload"]),
                batch["root"].to_numpy(),
            )
            tile_offsets = run_offsets(
                batch["group"].to_numpy(), batch["tile"].to_numpy()
            )
            root_indices = [
                start
                + _find_component_roots(
                    known_roots[start:end], compare(payloads.rows(start, end))
                )
                for start, end in pairwise(tile_offsets.tolist())
            ]
            roots = batch["node"].take(np.concatenate(root_indices))
            yield batch.select(["group", "blocks", "node"]).append_column("root", roots)

    sorted_members = members.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", desc("leads"), "node"
    )
    return map_batches(
        sorted_members.select("group", "tile", "blocks", "node", "root", "payload"),
        assign_roots,
        "group bigint, blocks bigint, node bigint, root bigint",
    )


def _find_component_roots(
    known_roots: np.ndarray, get_link_mask: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return, for each member, the index of the first member of its connected component.

    Members are compared with all others one at a time, stopping once the pending members all belong
    to one component, since a link between two of them could not merge any components.
    """
    _, first_indices, inverse = np.unique(
        known_roots, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    pending = np.ones(len(known_roots), bool)
    while (
        unmatched := pending & (roots != np.bincount(roots[pending]).argmax())
    ).any():
        member = unmatched.argmax()
        pending[member] = False
        to_merge = np.zeros(len(roots), bool)
        to_merge[roots[get_link_mask(member)]] = to_merge[roots[member]] = True
        roots[to_merge[roots]] = to_merge.argmax()
    return roots
