"""Select the highest-scoring root-to-leaf paths in reply trees using iterative self-joins.

Messages have ``conv_id`` (identifying the tree), ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Each join doubles the distance to a message's known ancestor (pointer jumping), so depth d takes log d joins.
The self-joins use only ids and scores; texts are joined to the selected paths at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.sql import over
from riskframe.llm.frames import join_groups
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate, group_size
from riskframe.operators.joins import GROUP_SIZE
from riskframe.sources.storage import checkpointed

_NODE_KEYS = ["tree", "node"]


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert rows with a ``turn`` into messages, each replying to the previous row in its conversation.

    All rows are kept, including duplicates. Null turns sort last, and ties are broken by role and text.
    Only rows that tie on turn and role are sorted by text, so building the chain needs no other texts.
    """
    passthrough_columns = ["conv_id", "role", "text"]
    keyed = project(
        turns, {"slot": "xxhash64(conv_id, turn, role)"}, [*passthrough_columns, "turn"]
    )
    ties = checkpointed(
        group_size(keyed, ["slot"], GROUP_SIZE).filter(f"{GROUP_SIZE} > 1")
    )
    with_tiebreaker = derive(
        join_groups(keyed, ties, ["slot"], "left"),
        {"tied_text": f"if({GROUP_SIZE} > 1, text, NULL)"},
    )
    row_number_expr = f"row_number() {over(['conv_id'], ['turn NULLS LAST', 'role NULLS LAST', 'tied_text'])}"
    numbered = project(
        with_tiebreaker, {"message_id": row_number_expr}, passthrough_columns
    )
    return derive(
        numbered, {"parent_id": "nullif(message_id - 1, 0)", "score": "double(NULL)"}
    )


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``max_branches`` paths, or on all paths if it is ``None``.

    Returns ``conv_id``, ``branch`` (the path's 1-based rank), ``branch_score``, ``position`` (0 at the
    root), ``message_id``, ``role`` and ``text``. A path's score is the mean of its messages' scores,
    ignoring null and NaN. Unscored paths rank last; ties go to the longer path, then to the
    smaller leaf id.

    A message whose parent is null or missing is a root. Messages that have no id, or that never reach a
    root because of a cycle, are dropped. Rows that share an id are deduplicated, keeping the highest score.
    Null is treated as a regular ``conv_id``.
    """
    node_columns = {
        "tree": "xxhash64(conv_id)",
        "node": "message_id",
        "score": "nanvl(double(score), NULL)",
    }
    messages = project(
        messages.filter("message_id IS NOT NULL"),
        node_columns,
        ["conv_id", "parent_id", "role", "text"],
    )
    nodes = aggregate(messages, _NODE_KEYS, {"best": "max(struct(score, parent_id))"})
    initial_state = {
        "ancestor": "best.parent_id",
        "length": "1L",
        "total": "coalesce(best.score, 0)",
        "scored": "bigint(best.score IS NOT NULL)",
    }
    nodes = checkpointed(project(nodes, initial_state, _NODE_KEYS))
    resolved, ancestor_tables = _build_ancestor_tables(nodes)

    # An anti join would be pushed down into every branch of the union of resolved nodes.
    parents = nodes.selectExpr(
        "tree", "ancestor AS node", "TRUE AS has_reply"
    ).distinct()
    leaves = resolved.join(parents, _NODE_KEYS, "left").filter("has_reply IS NULL")
    leaves = derive(leaves, {"branch_score": "try_divide(total, scored)"})
    rank_expr = f"row_number() {over(['tree'], ['branch_score DESC NULLS LAST', 'length DESC', 'node'])}"
    ranked = project(
        leaves,
        {"branch": rank_expr, "position": "length - 1"},
        [*_NODE_KEYS, "branch_score"],
    )
    path_nodes = _expand_paths(
        ranked if max_branches is None else ranked.filter(f"branch <= {max_branches}"),
        ancestor_tables,
    )

    contents = aggregate(
        messages,
        _NODE_KEYS,
        {"best": "max(struct(score, parent_id, role, text, conv_id))"},
    )
    return path_nodes.join(contents, _NODE_KEYS).selectExpr(
        "best.conv_id",
        "branch",
        "branch_score",
        "position",
        "node AS message_id",
        "best.role",
        "best.text",
    )


def _build_ancestor_tables(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the nodes that reach a root, with their path totals, and a table of 2^k-th ancestors for each k >= 0."""
    resolved = nodes.filter("ancestor IS NULL")
    pending = nodes.filter("ancestor IS NOT NULL")
    ancestor_tables, previous_count = [], None
    while (pending_count := pending.count()) not in (0, previous_count):
        ancestor_tables.append(pending.select(*_NODE_KEYS, "ancestor"))
        ancestors = project(
            resolved.unionByName(pending),
            {"ancestor": "node", "up": "struct(*)"},
            ["tree"],
        )
        sum_exprs = {
            name: f"{name} + coalesce(up.{name}, 0)"
            for name in ("length", "total", "scored")
        }
        joined = pending.join(ancestors, ["tree", "ancestor"], "left")
        updated = checkpointed(
            project(joined, {"ancestor": "up.ancestor", **sum_exprs}, _NODE_KEYS)
        )
        resolved = resolved.unionByName(updated.filter("ancestor IS NULL"))
        pending = updated.filter("ancestor IS NOT NULL")
        previous_count = pending_count
    return resolved, ancestor_tables


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, taking the longest jumps first so that every ancestor is visited once."""
    path_nodes = leaves
    for power, ancestors in reversed(list(enumerate(ancestor_tables))):
        node_and_ancestor = f"inline(array(struct(node, position), struct(ancestor AS node, position - {2**power} AS position)))"
        path_nodes = path_nodes.join(ancestors, _NODE_KEYS, "left").selectExpr(
            "tree", "branch", "branch_score", node_and_ancestor
        )
        path_nodes = path_nodes.filter("position >= 0")
    return path_nodes
