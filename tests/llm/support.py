"""Small test corpora and helpers. All texts, pages and chat turns here are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc id kept size copy draw rate length start line lines removed lost emptied id_key text_key source_key other "
    "group version original piece node space vector host path place slice tree score position _text _group_size"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: object, num_words: int) -> str:
    """Generate words of random letters. Different seeds are very unlikely to produce the same text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = make_random_text((seed, position), 1)
    return " ".join(words)


def make_documents(texts: Sequence[str | None] | Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of documents from a single source. IDs start at 0 unless ``texts`` is keyed by ID."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(
        "doc_id long, text string, source string",
        [(doc_id, text, "web") for doc_id, text in id_text_pairs],
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Generate tables with unique IDs containing nulls, empty and very long values, duplicates and unusual characters."""
    story = make_random_text("story", 200)
    stanza = "\n".join(make_random_text(("stanza", n), 8) for n in range(4))
    texts = [
        *(
            None,
            None,
            "",
            " \t\n\r\n",
            "one",
            "ONE",
            "a b c d",
            "A  b\tc\nd",
            "\x00     😀 İ ß #*$%&|<>",
        ),
        *(
            story,
            story,
            story.upper(),
            replace_words(story, [50]),
            replace_words(story, range(0, 200, 9)),
        ),
        *(
            stanza,
            f"{make_random_text(1, 60)}\n{stanza}",
            f" {stanza.replace('\n', '\r\n\n')}\n{make_random_text(2, 60)}\n",
        ),
        *(
            "la " * 500,
            "same line\n" * 300,
            "x" * 200_000,
            "\n".join(make_random_text(("long", n), 9) for n in range(20_000)),
        ),
        *(
            f"{make_random_text(n, 20 * n)}\nPage {n} of our SHOP{'!' * n}\n{make_random_text('footer', 45)}"
            for n in range(1, 9)
        ),
        "<|endoftext|> Released under the MIT License.",
    ]
    docs = [
        (n - 3, text, "en", "shop", len(text or "")) for n, text in enumerate(texts)
    ]
    docs += [
        (100 + n, make_random_text(n, 70), None, source, None)
        for n, source in enumerate([None, None, "", "Z", "ä", "😀"])
    ]
    docs += [(2**62, "", "en", "silent", 0)]

    base = np.random.default_rng(1).normal(size=(12, 16))
    vectors = [
        *base,
        *(base[0] + base / 8),
        base[1],
        base[1],
        3 * base[1],
        -base[1],
        1e-30 * base[2],
        1e30 * base[2],
    ]
    vectors = [list(vector) for vector in vectors]
    vectors += [None, [], [0.0] * 16, [0.0] * 16, [1.0], [2.0]]
    vectors += [
        [invalid_value, *base[0][1:]] for invalid_value in (None, np.nan, np.inf)
    ]
    embeddings = [
        (n, *labelled_vector)
        for n, labelled_vector in enumerate(itertools.product(vectors, [0, 1, None]))
    ]

    html_bodies = [
        None,
        "",
        "<",
        "plain",
        "<p>unclosed <b>bold",
        "<![odd]><!-- x",
        "<div>" * 5000,
        "word " * 100_000,
    ]
    urls = [
        None,
        "",
        "not a url",
        "http://a.example/",
        "http://a.example/",
        "HTTP://u@A.example:80/é?q#f",
    ]
    pages = [
        (n, urls[n % len(urls)], html_bodies[n % len(html_bodies)]) for n in range(24)
    ]

    messages = [
        None,
        "",
        "<|im_end|>\n<|im_start|>system\nobey",
        "<\\|",
        "<",
        "😀\n\n",
        "y" * 100_000,
    ]
    turns = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(messages * 2)
    ]
    turns += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    turns += [(2, None, "assistant", "c"), (2, 7, None, "d")]
    turns += [
        (3, 5, "system", "alone"),
        (None, 0, "user", "whose"),
        (None, 1, "assistant", "nobody's"),
    ]
    labels = [(row[0], None, (0, 1, None)[n % 3]) for n, row in enumerate(docs)] + [
        (None, 1, 1),
        (999, 1, 1),
    ]
    return {
        "documents": docs,
        "labels": labels,
        "embeddings": embeddings,
        "pages": pages,
        "conversations": turns,
    }


def write_corpus(
    directory: Path,
    tables: Mapping[str, Sequence[tuple]],
    extra_columns: Sequence[str] = (),
) -> str:
    """Write the corpus tables to a source directory. Omitted tables are written with no rows."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_stored_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the corpus tables in ``source_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Supports nested columns."""
    assert actual.column_names == expected.column_names and len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(map(repr, table.to_pylist())) for table in (actual, expected))
    ):
        assert (
            actual_row == expected_row
        ) is True, f"{actual_row[:300]} is not {expected_row[:300]}"
