"""Format conversations as ChatML with a loss mask over assistant messages, and parse them back.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. In message text,
``<|`` is escaped as ``<\\|``, and already escaped sequences get one more backslash. This prevents
control token injection, leaves all other characters unchanged, and is reversible.
Roles are percent-encoded, which leaves plain names unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.sql import CUMULATIVE_FRAME, alias_expressions, literal, over
from riskframe.llm.frames import let_binding
from riskframe.llm.reply_trees import select_best_paths
from riskframe.operators.columns import derive, project

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_PATH_KEYS = ["conv_id", "branch"]
# The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
_UTF32_BOM = "X'0000FEFF'"


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    trained_role: str = "assistant",
    train_on_end: bool = False,
) -> DataFrame:
    """Format one conversation per path from ``select_best_paths``, which handles malformed trees and ties.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and ``loss_spans``. Each span holds
    the 0-based ``start`` and the ``length``, in code points, of one ``trained_role`` message. With
    ``train_on_end`` it includes the end-of-turn token. A null role or text is treated as an empty string.
    """
    header_expr = (
        rf"concat({literal(TURN_START)}, url_encode(coalesce(role, '')), '\n')"
    )
    turns = derive(
        select_best_paths(messages, max_branches),
        {"head": header_expr, "body": escape_control_tokens("coalesce(text, '')")},
    )
    turns = derive(
        turns, {"width": f"length(head) + length(body) + {len(TURN_END) + 1}"}
    )
    start_expr = f"sum(width) {over(_PATH_KEYS, ['position'], CUMULATIVE_FRAME)} - width + length(head)"
    length_expr = f"bigint(length(body) + {len(TURN_END) * train_on_end})"
    turns = derive(
        derive(turns, {"start": start_expr}),
        {
            "turn": rf"concat(head, body, {literal(TURN_END)}, '\n')",
            "span": f"if(role = {literal(trained_role)}, struct(start, {length_expr} AS length), NULL)",
        },
    )
    conversation_aggs = {
        "branch_score": "max(branch_score)",
        "formatted": "array_join(sort_array(collect_list(struct(position, turn))).turn, '')",
        "loss_spans": "sort_array(collect_list(span))",
    }
    return turns.groupBy(*_PATH_KEYS).agg(
        *map(expr, alias_expressions(conversation_aggs))
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add unescaped ``turns`` and ``trained_texts`` columns, parsed only from ``formatted`` and ``loss_spans``."""
    turn_end_pattern = literal(rf"\Q{TURN_END}\E\n")
    raw_turns = f"filter(split(formatted, {turn_end_pattern}), block -> block != '')"
    role_text_pairs = rf"transform({raw_turns}, block -> split(substr(block, {len(TURN_START) + 1}), '\n', 2))"
    turn_expr = f"struct(url_decode(half[0]) AS role, {unescape_control_tokens('half[1]')} AS text)"
    parsed_columns = {
        "turns": f"transform({role_text_pairs}, half -> {turn_expr})",
        "trained_texts": f"transform({_extract_spans('formatted', 'loss_spans')}, masked -> {unescape_control_tokens('masked')})",
    }
    return project(
        conversations,
        parsed_columns,
        [name for name in conversations.columns if name.lower() not in parsed_columns],
    )


def escape_control_tokens(text: str) -> str:
    """Build an expression that escapes all control tokens in the text."""
    return f"regexp_replace({text}, {literal(r'<(?=\\*+\|)')}, {literal(r'<\\')})"


def unescape_control_tokens(text: str) -> str:
    """Build an expression that reverses ``escape_control_tokens``."""
    return f"regexp_replace({text}, {literal(r'<\\(?=\\*+\|)')}, '<')"


def _extract_spans(text: str, spans: str) -> str:
    """Extract the substring for each span. Uses UTF-32 because UTF-8 needs a scan from the start for every span."""
    substring_expr = f"decode(concat({_UTF32_BOM}, substr(wide, int(4 * span.start + 1), int(4 * span.length))), 'UTF-32')"
    return let_binding(
        "wide",
        f"encode({text}, 'UTF-32')",
        f"transform({spans}, span -> {substring_expr})",
    )
