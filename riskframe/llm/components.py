"""Connected components over an edge list or over matching pairs within candidate groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskframe.llm.frames import join_groups, map_batches, map_groups
from riskframe.llm.kernels.links import (
    LINKS_SCHEMA,
    TILE_KEYS,
    LinkPredicate,
    as_stars,
    spanning_links,
)
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE, join_with_hot_keys
from riskframe.sources.storage import checkpointed

LINKS_PER_TASK = 250_000
ANCHORS = 16


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given (``id``, ``other``) links, return each non-root ``id`` with its component's minimum id as ``other``.

    Links are hash-partitioned by their larger endpoint into partitions of bounded size, and each is reduced
    to star graphs. Pointer jumping then halves the paths that span partitions. Both steps repeat until
    only stars remain.
    """
    links = checkpointed(
        map_batches(links.select("id", "other"), as_stars, LINKS_SCHEMA)
    )
    while True:
        num_partitions = -(-links.count() // links_per_task)
        if not num_partitions:
            return links
        partitioned = derive(links, {"part": f"pmod(xxhash64(id), {num_partitions})"})
        stars = checkpointed(
            map_groups(partitioned, ["part"], [], as_stars, LINKS_SCHEMA)
        )
        if num_partitions == 1:
            return stars
        parents = checkpointed(
            aggregate(stars, ["id"], {"target": "min(other)", "rival": "max(other)"})
        )
        compressed = join_with_hot_keys(
            stars, parents.selectExpr("id AS other", "target"), ["other"]
        )
        compressed = project(
            compressed,
            {"other": "coalesce(target, other)", "moved": "target IS NOT NULL"},
            ["id"],
        )
        compressed = checkpointed(
            aggregate(compressed, ["id", "other"], {"moved": "bool_or(moved)"})
        )
        links = compressed.drop("moved")
        if (
            compressed.filter("moved").isEmpty()
            and parents.filter("rival > target").isEmpty()
        ):
            return links


def connect_candidates(
    members: DataFrame, items: DataFrame, key: Sequence[str], predicate: LinkPredicate
) -> DataFrame:
    """Find the ``connected_components`` of same-group pairs that match ``predicate``, without materialising all pairs.

    ``members`` has ``group``, the ``key`` columns (``id`` first), and ``load``, the fraction of one
    task's block that the member occupies. ``items`` has the key and the columns the predicate reads.

    Large groups are split into blocks, with the same few anchor members replicated to each, so a large cluster
    of similar members is connected in linear time. Only members left outside their group's largest component
    are then compared with all others, block by block. Neither group size nor matches per member are capped.
    """
    group_aggs = {
        GROUP_SIZE: "count(*)",
        "blocks": "least(ceil(sum(load)), count(*))",
        "first_id": "min(id)",
    }
    groups = checkpointed(
        aggregate(members, ["group"], group_aggs).filter(f"{GROUP_SIZE} > 1")
    )
    members = checkpointed(join_groups(members.drop("load"), groups, ["group"]))

    def find_links(tiles: DataFrame) -> DataFrame:
        rows = tiles.select(*TILE_KEYS, "block", "label", *key).join(items, list(key))
        # Without the checkpoint, each task would need a second Python worker for the next step.
        return checkpointed(
            map_groups(
                rows,
                TILE_KEYS,
                ["block", "id"],
                partial(spanning_links, predicate),
                LINKS_SCHEMA,
            )
        )

    is_anchor = f"id = first_id OR pmod(xxhash64(id, 1), {GROUP_SIZE}) < least({ANCHORS}, {GROUP_SIZE} DIV blocks)"
    blocks_expr = f"if({is_anchor}, sequence(0, blocks - 1), array(pmod(xxhash64({', '.join(key)}), blocks)))"
    block_members = derive(members, {"block": f"explode({blocks_expr})", "label": "id"})
    components = connected_components(
        find_links(derive(block_members, {"low": "block", "high": "block"}))
    )
    if groups.filter("blocks > 1").isEmpty():
        return components
    cross_component_tiles = _build_cross_component_tiles(
        members.filter("blocks > 1"), components, key
    )
    return connected_components(
        find_links(cross_component_tiles).unionByName(components)
    )


def replicate_to_tiles(rows: DataFrame, num_blocks: str) -> DataFrame:
    """Replicate each row to the (``low``, ``high``) tiles pairing its ``block`` with the first ``num_blocks`` blocks."""
    replicated = derive(rows, {"partner": f"explode(sequence(0, {num_blocks} - 1))"})
    return derive(
        replicated, {"low": "least(block, partner)", "high": "greatest(block, partner)"}
    ).drop("partner")


def _build_cross_component_tiles(
    members: DataFrame, components: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build tiles that pair members outside a group's largest component with each other and with its members."""
    labelled = members.join(components, "id", "left")
    labelled = checkpointed(
        project(labelled, {"label": "coalesce(other, id)"}, ["group", "blocks", *key])
    )
    group_stats = aggregate(
        aggregate(labelled, ["group", "blocks", "label"], {"members": "count(*)"}),
        ["group"],
        {
            GROUP_SIZE: "sum(members)",
            "core": "max_by(label, members)",
            "core_blocks": "ceil(max(blocks) * max(members) / sum(members))",
            "stray_blocks": "ceil(max(blocks) * (sum(members) - max(members)) / sum(members))",
        },
    )
    rows = join_groups(
        labelled, checkpointed(group_stats.filter("stray_blocks > 0")), ["group"]
    )
    key_hash = f"xxhash64({', '.join(key)})"
    block_expr = f"if(label = core, stray_blocks + pmod({key_hash}, core_blocks), pmod({key_hash}, stray_blocks))"
    return replicate_to_tiles(
        derive(rows, {"block": block_expr}),
        "stray_blocks + if(label = core, 0, core_blocks)",
    )
