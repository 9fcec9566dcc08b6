"""Fuzz test for CSV line splitting against a character-by-character reference parser."""

import random

import pytest

from riskframe.sources.csv_lines import split_lines
from tests.support import create_df, collect_sorted_rows

COLUMNS = ["a", "b", "c", "d"]

# Synthetic fragments used to build deliberately malformed CSV lines.
PIECES = [
    ",",
    ",",
    ",",
    '"',
    '""',
    '","',
    " ",
    "\t",
    "\\",
    "#",
    "\n",
    "\r",
    "\0",
    "\ufeff",
    "\uffff",
    "x",
    "é",
    "NA",
]


def parse_fields(line):
    """Parse a CSV line into fields, or return None if it has an unclosed or stray quote."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "bare":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "bare", fields[-1] + char
    return None if state == "quoted" else fields


def make_random_line(rng):
    def random_text():
        return "".join(rng.choices(PIECES, k=rng.randrange(4)))

    fields = (
        (
            '"' + random_text().replace('"', '""') + '"'
            if rng.random() < 0.5
            else random_text()
        )
        for _ in range(rng.randint(1, 4))
    )
    return ",".join(fields)


@pytest.mark.usefixtures("spark")
def test_split_lines_matches_reference_parser_on_random_input():
    rng = random.Random(8)
    lines = dict(
        enumerate(filter(None, (make_random_line(rng) for _ in range(20_000))), 2)
    )
    parsed_rows = collect_sorted_rows(
        split_lines(create_df("line_no int, raw_line string", lines.items()), COLUMNS)
    )
    assert len(parsed_rows) == len(lines)
    for _, line, *values, reason in parsed_rows:
        fields = parse_fields(line)
        if fields is None or len(fields) > len(COLUMNS):
            assert reason == (
                "unclosed or stray quote" if fields is None else "too many fields"
            ), line
        else:
            padded = [None if field in ("", "NA") else field for field in fields] + [
                None
            ] * len(COLUMNS)
            assert (values, reason) == (padded[: len(COLUMNS)], None), line
