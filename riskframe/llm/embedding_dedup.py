"""Group near-duplicate embeddings by cosine similarity, using spherical cap filters to generate candidates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from riskframe.llm.components import replicate_to_tiles, connected_components
from riskframe.llm.frames import join_groups, map_batches, map_groups
from riskframe.llm.kernels.caps import (
    FILTER_TILE_KEYS,
    PASSED_SCHEMA,
    VERIFIED_SCHEMA,
    CapFilters,
    verify_tiles,
)
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE
from riskframe.sources.storage import checkpointed

BLOCK_VECTORS = 512

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(x) < double('inf'), FALSE)) AND exists(embedding, x -> x != 0)"
_CONTENT_KEYS = ["space", "digest_high", "digest_low"]


def similar_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    label: str = "label",
    miss_rate: float = 1e-4,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 42,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Two rows are linked if they match on the ``label`` expression and the double-precision cosine similarity of
    their ``embedding`` is at least ``min_cosine``. Exact duplicates are merged first. Vectors sharing a filter are
    candidates, and every link is verified within that filter. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and closer pairs far less often. Filters with many vectors are compared in blocks.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows link to
    each other, and rows with the same id belong to the same component.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    is_valid = f"vec_id IS NOT NULL AND ({label}) IS NOT NULL AND {_IS_VALID_EMBEDDING}"
    vector_columns = {
        "id": "bigint(vec_id)",
        "vector": "embedding",
        "space": f"if({is_valid}, xxhash64({label}, size(embedding)), NULL)",
        "digest_high": "xxhash64(embedding)",
        "digest_low": "xxhash64(1, embedding)",
    }
    rows = project(embeddings, vector_columns, ["vec_id"])
    dedup_aggs = {
        "first_id": "min(id)",
        "vector": "any_value(vector)",
        GROUP_SIZE: "count(*)",
    }
    vectors = aggregate(rows.filter("space IS NOT NULL"), _CONTENT_KEYS, dedup_aggs)
    vectors = checkpointed(derive(vectors, {"node": "monotonically_increasing_id()"}))

    space_stats = aggregate(
        vectors, ["space"], {"vectors": "count(*)", "dimension": "max(size(vector))"}
    )
    max_vectors, dimension = space_stats.selectExpr(
        "coalesce(max(vectors), 0)", "coalesce(max(dimension), 0)"
    ).first()
    filters = CapFilters.design(max_vectors, dimension, min_cosine, miss_rate, seed)
    tiles = _build_filter_tiles(vectors, filters, block_vectors)
    verified = checkpointed(
        map_groups(
            tiles,
            FILTER_TILE_KEYS,
            ["block", "id"],
            partial(verify_tiles, min_cosine),
            VERIFIED_SCHEMA,
        )
    )

    link_counts = vectors.drop("vector").join(
        aggregate(verified, ["node"], {"links": "sum(links)"}), "node", "left"
    )
    link_counts = checkpointed(link_counts.filter(f"links > 0 OR {GROUP_SIZE} > 1"))
    rows = join_groups(rows.drop("vector"), link_counts, _CONTENT_KEYS, "left")
    duplicate_links = rows.filter("id > first_id").selectExpr("id", "first_id AS other")
    components = connected_components(
        verified.select("id", "other").unionByName(duplicate_links)
    )
    output_columns = {
        "n_links": f"coalesce(links, 0) + coalesce({GROUP_SIZE} - 1, 0)",
        "component_id": "coalesce(other, id)",
        "kept": "other IS NULL",
    }
    return project(rows.join(components, "id", "left"), output_columns, ["vec_id"])


def _build_filter_tiles(
    vectors: DataFrame, filters: CapFilters, block_vectors: int
) -> DataFrame:
    """Build comparison tiles per filter. Most filters match one vector and are skipped to avoid shuffling it."""
    filter_matches = checkpointed(
        map_batches(
            vectors.select("node", "space", "vector"), filters.passed, PASSED_SCHEMA
        )
    )
    shared_filters = aggregate(
        filter_matches, ["space", "filter"], {GROUP_SIZE: "count(*)"}
    ).filter(f"{GROUP_SIZE} > 1")
    memberships = join_groups(
        filter_matches, checkpointed(shared_filters), ["space", "filter"]
    )
    filter_list_expr = (
        f"collect_list(struct(filter, ceil({GROUP_SIZE} / {block_vectors}) AS blocks))"
    )
    candidates = aggregate(memberships, ["node"], {"meetings": filter_list_expr}).join(
        vectors, "node"
    )
    candidate_columns = {
        "id": "first_id",
        "copies": GROUP_SIZE,
        "filters": "meetings.filter",
    }
    assignments = project(
        candidates, candidate_columns, ["node", "space", "vector", "meetings"]
    )
    assignments = assignments.selectExpr("* EXCEPT (meetings)", "inline(meetings)")
    return replicate_to_tiles(
        derive(assignments, {"block": "pmod(xxhash64(node), blocks)"}), "blocks"
    )
