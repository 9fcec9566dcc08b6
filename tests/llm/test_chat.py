"""Test reply trees against a reference traversal and round-trip the chat template. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.chat import (
    TURN_END,
    TURN_START,
    format_reply_trees,
    parse_conversations,
)
from riskframe.llm.reply_trees import select_best_paths, chain_turns
from tests.llm.support import assert_same_rows, run_corpus_sql, write_corpus
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

MESSAGES_SCHEMA = "conv_id long, message_id string, parent_id string, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_paths(messages):
    children = defaultdict(list)
    paths = defaultdict(list)
    for conv_id, node, parent, _, _, score in messages:
        children[conv_id, parent].append((node, score))
    stack = [
        (conv_id, [root])
        for (conv_id, parent), roots in children.items()
        if parent is None
        for root in roots
    ]
    while stack:
        conv_id, path = stack.pop()
        stack += [(conv_id, [*path, child]) for child in children[conv_id, path[-1][0]]]
        if not children[conv_id, path[-1][0]]:
            scores = [score for _, score in path if score is not None]
            sort_key = (
                not scores,
                -sum(scores) / max(len(scores), 1),
                -len(path),
                path[-1][0],
            )
            paths[conv_id].append((sort_key, [node for node, _ in path]))
    return {
        conv_id: [path for _, path in sorted(candidates)]
        for conv_id, candidates in paths.items()
    }


def collect_paths(messages, branches):
    paths_by_conv = defaultdict(lambda: defaultdict(list))
    paths_df = select_best_paths(create_df(MESSAGES_SCHEMA, messages), branches).select(
        "conv_id", "branch", "position", "message_id"
    )
    for conv_id, branch, position, node in collect_sorted_rows(paths_df):
        assert position == len(paths_by_conv[conv_id][branch])
        paths_by_conv[conv_id][branch].append(node)
    return {conv_id: list(paths.values()) for conv_id, paths in paths_by_conv.items()}


@pytest.mark.parametrize("branches", [2, None])
def test_paths_match_reference_traversal(branches):
    """Cover random forests with tied and null scores, a deep tree, and a root with a third of all rows as children."""
    rng = random.Random(1)
    parents = {
        conv_id: [rng.choice([None, *range(n)]) for n in range(rng.randint(1, 14))]
        for conv_id in range(60)
    }
    parents |= {None: [None, *range(39)], 99: [None] + [0] * 250}
    messages = [
        (
            conv_id,
            f"m{n}",
            None if parent is None else f"m{parent}",
            "user",
            "",
            rng.choice([None, 0.0, 1.0, 2.0]),
        )
        for conv_id, parent_ids in parents.items()
        for n, parent in enumerate(parent_ids)
    ]
    assert collect_paths(messages, branches) == {
        conv_id: paths[:branches]
        for conv_id, paths in compute_expected_paths(messages).items()
    }


def test_handles_orphans_cycles_and_duplicate_ids():
    edges = [
        *(
            (1, "a", "gone", 0.0),
            (1, "b", "a", float("nan")),
            (1, "b", "a", float("nan")),
            (1, None, "b", 9.0),
        ),
        *(
            (2, "a", "b", 0.0),
            (2, "b", "a", 0.0),
            (2, "c", "a", 0.0),
            (2, "d", "d", 0.0),
            (2, "e", None, None),
        ),
        *(
            (3, "a", None, 0.0),
            (3, "b", None, 0.0),
            (3, "c", "a", 1.0),
            (3, "c", "b", 2.0),
        ),
    ]
    messages = [
        (conv_id, node, parent, "user", "", score)
        for conv_id, node, parent, score in edges
    ]
    assert collect_paths(messages, None) == {
        1: [["a", "b"]],
        2: [["e"]],
        3: [["b", "c"], ["a"]],
    }


def test_arbitrary_turns_round_trip_without_control_token_injection():
    rng = random.Random(2)
    fragments = [
        TURN_START,
        TURN_END,
        *"<|\\>\n $%+é😀\0\ufeff\ufffe",
        "<|",
        "<\\|",
        "assistant",
    ]

    def make_random_string():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_random_string()]),
                make_random_string(),
            )
            for _ in range(n % 4 + 1)
        ]
        for n in range(400)
    ]
    turns_df = create_df(
        TURNS_SCHEMA,
        [
            (n, position, *turn)
            for n, chat in enumerate(chats)
            for position, turn in enumerate(chat)
        ],
    )
    parsed_rows = (
        parse_conversations(format_reply_trees(chain_turns(turns_df)))
        .orderBy("conv_id")
        .collect()
    )
    for chat, row in zip(chats, parsed_rows, strict=True):
        assert list(map(tuple, row.turns)) == chat
        assert row.trained_texts == [text for role, text in chat if role == "assistant"]
        assert row.formatted.count("<|") == 2 * len(chat)


@pytest.mark.parametrize("chats", [1, 1500])
def test_tied_turns_are_ordered_by_full_text(spark, tmp_path, chats):
    # The turns are synthetic. With 1500 chats, there are too many ties to broadcast.
    texts = [
        None,
        "",
        *(f"The same long opening, and then {suffix}" for suffix in "aabcdeé"),
    ]
    turn_keys = [(0, "user"), (1, "assistant"), (None, None)]
    rows = [
        (conv_id, *turn_key, text)
        for conv_id in (None, *range(chats))
        for turn_key in turn_keys
        for text in texts[::-1]
    ]
    corpus_dir = write_corpus(tmp_path, {"conversations": rows})
    chained_df = chain_turns(
        jobs.read_corpus_table(spark, corpus_dir, "conversations")
    ).filter("conv_id = 0")
    assert [
        row.text for row in chained_df.orderBy("message_id").collect()
    ] == texts * len(turn_keys)
    assert_same_rows(
        jobs.format_chats(spark, corpus_dir).toArrow(),
        run_corpus_sql(corpus_dir, jobs_sql.AUDITED_CHATS),
    )


def test_formats_best_reply_with_end_token_in_loss_mask():
    messages = [
        (1, "q", None, "user", "Hi", None),
        (1, "x", "q", "bot", "Go", 1.0),
        (1, "y", "q", "bot", "Hé", 2.0),
    ]
    (row,) = format_reply_trees(
        create_df(MESSAGES_SCHEMA, messages), trained_role="bot", train_on_end=True
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>bot\nHé<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Hé<|im_end|>"]


def test_parses_very_long_conversation():
    texts = [f"é😀 {n:06}" for n in range(100_000)]
    prefix = f"{TURN_START}assistant\n"
    suffix = f"{TURN_END}\n"
    turn_length = len(prefix + texts[0] + suffix)
    spans = [
        {"start": n * turn_length + len(prefix), "length": len(text)}
        for n, text in enumerate(texts)
    ]
    schema = "formatted string, loss_spans array<struct<start long, length long>>"
    (row,) = parse_conversations(
        create_df(schema, [("".join(prefix + text + suffix for text in texts), spans)])
    ).collect()
    assert row.trained_texts == [turn.text for turn in row.turns] == texts
