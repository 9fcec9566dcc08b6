"""Pack tokenised documents into fixed-length training sequences by solving a cutting-stock problem."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskframe.functions.sql import CUMULATIVE_FRAME, literals, over, quoted
from riskframe.llm.cutting_stock import Pattern, solve_cutting_stock
from riskframe.llm.frames import flat_map_texts
from riskframe.llm.kernels.tokens import ID_TYPE, DocumentChunker
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate, group_size
from riskframe.sources.storage import checkpointed, create_lookup_table

CAPACITY = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Chunk lengths can be heavily skewed, so each length is salted into small buckets that are ranked independently.
# These are the target number of chunks per bucket and the maximum number of buckets per length.
PART_PIECES = 128
MAX_PARTS = 16_384

_SLOT_RANGES_SCHEMA = (
    "size long, first_rank long, end_rank long, copies long, first_sequence long"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return each chunk from ``chunk_documents`` with its token ids and ``assign_chunks_to_sequences`` position."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it is longer than a sequence.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, encoded as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``. Every
    row is a separate document, even if its id is null or duplicated. The tokenizer is a ``tokenizers``
    library file, read from ``$TOKENIZER_DIR`` by default; only the submitting machine needs it.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    chunker = DocumentChunker(path.read_text(encoding="utf-8"), capacity, eos_id)
    return flat_map_texts(
        docs,
        {"doc_id": "doc_id"},
        chunker,
        "start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, max_sizes: int = 1024
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with a ``length`` of 1 to ``capacity``.

    Lengths are rounded up to at most ``max_sizes`` distinct sizes, and only their histogram is collected.
    Column generation turns it into packing patterns, each covering a range of sequences. Chunks of the
    same size are ranked in hash order, and a chunk's rank determines its pattern and slot.
    """
    bin_width = -(-capacity // max_sizes)
    n_sizes = capacity // bin_width
    size_expr = f"least((length + {bin_width - 1}) DIV {bin_width}, {n_sizes})"
    error_expr = f"raise_error('every piece must have a length of 1 to {capacity}')"
    binned = project(
        chunks,
        {
            "piece": "struct(*)",
            "size": f"if(length BETWEEN 1 AND {capacity}, {size_expr}, {error_expr})",
        },
    )
    binned = checkpointed(derive(binned, {"lot": "xxhash64(piece)"}))
    histogram = dict(group_size(binned, ["size"]).collect())
    slot_ranges = create_lookup_table(
        chunks.sparkSession,
        _iter_slot_ranges(solve_cutting_stock(histogram, n_sizes)),
        _SLOT_RANGES_SCHEMA,
    )

    salt_counts = [
        min(histogram.get(size, 0) // PART_PIECES + 1, MAX_PARTS)
        for size in range(n_sizes + 1)
    ]
    binned = derive(
        binned, {"salt": f"pmod(lot, array({literals(salt_counts)})[int(size)])"}
    )
    bucket_sizes = group_size(binned, ["size", "salt"], "pieces")
    rank_offset = f"sum(pieces) {over(['size'], ['salt'], CUMULATIVE_FRAME)} - pieces"
    ranked = derive(
        binned.join(
            project(bucket_sizes, {"earlier": rank_offset}, ["size", "salt"]),
            ["size", "salt"],
        ),
        {"rank": f"earlier + row_number() {over(['size', 'salt'], ['lot'])} - 1"},
    )
    # There are at most two patterns per size, which bounds the broadcast table of slot ranges.
    assigned = ranked.join(broadcast(slot_ranges), "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = derive(
        assigned, {"sequence_id": "first_sequence + (rank - first_rank) DIV copies"}
    )
    cumulative_length = f"sum(piece.length) {over(['sequence_id'], ['size DESC', 'rank'], CUMULATIVE_FRAME)}"
    position_columns = {
        "sequence_id": "sequence_id",
        "offset": f"{cumulative_length} - piece.length",
    }
    input_columns = {
        name: f"piece.{quoted(name)}"
        for name in chunks.columns
        if name.lower() not in position_columns
    }
    return project(assigned, input_columns | position_columns)


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``ids`` padded to ``capacity``, ``n_tokens``, and ``pieces`` for attention masks."""
    sequences = aggregate(
        assigned_chunks,
        ["sequence_id"],
        {
            "n_tokens": "sum(length)",
            "parts": "sort_array(collect_list(struct(offset, length, doc_id, start, ids)))",
        },
    )
    padding = f"unhex(repeat('{pad_id.to_bytes(ID_TYPE.itemsize, 'little').hex()}', int({capacity} - n_tokens)))"
    return project(
        sequences,
        {
            "ids": f"concat(reduce(parts, X'', (joined, part) -> concat(joined, part.ids)), {padding})",
            "pieces": "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start))",
        },
        keep=["sequence_id", "n_tokens"],
    )


def _iter_slot_ranges(
    pattern_counts: Mapping[Pattern, int],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the size, rank range, slots per sequence and first sequence id for each size in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        for size, copies in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * copies, copies, first_sequence
            next_rank[size] += count * copies
        first_sequence += count
