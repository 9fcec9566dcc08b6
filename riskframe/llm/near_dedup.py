"""Near-duplicate detection with b-bit MinHash, verified against the full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.sql import over
from riskframe.llm.components import connect_candidates, connected_components
from riskframe.llm.frames import join_groups, map_texts
from riskframe.llm.kernels.minhash import SKETCH_SCHEMA, MinHash
from riskframe.operators.columns import derive, project
from riskframe.operators.grouping import aggregate
from riskframe.operators.joins import GROUP_SIZE
from riskframe.sources.storage import checkpointed

BLOCK_DOCUMENTS = 512
BLOCK_TEXT_BYTES = 4 * 2**20

_SET = ["set_high", "set_low"]
_KEY = {"id": "bigint(doc_id)", "version": "hash(text)"}


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Words are compared after ASCII lowercasing, and a text with too few words is a single shingle. Identical
    shingle sets are deduplicated first. Sets that share an LSH band and have a high enough estimated similarity
    form candidate clusters. Only the texts in those clusters are read again, and every edge is verified against
    their full shingle sets.

    A text that is null or has no words matches nothing. The same applies to a row with a null id, which is kept
    with a null component. Rows that share an id are treated as one document, with the edges of all its texts.
    """
    passthrough_columns = {"doc_id": "doc_id", **_KEY, "bytes": "octet_length(text)"}
    sketches = checkpointed(
        map_texts(docs, passthrough_columns, minhash.sketch, SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")

    duplicate_sets = aggregate(
        valid_sketches, _SET, {"other": "min(id)", GROUP_SIZE: "count(*)"}
    ).filter(f"{GROUP_SIZE} > 1")
    with_canonical_id = join_groups(
        valid_sketches, checkpointed(duplicate_sets), _SET, "left"
    )
    exact_edges = with_canonical_id.filter("id > other").select("id", "other")
    unique_sketches = checkpointed(
        with_canonical_id.filter("other IS NULL OR id = other").dropDuplicates(_SET)
    )

    near_edges = _find_duplicate_links(unique_sketches, docs, minhash, block_documents)
    grouped = sketches.join(
        connected_components(near_edges.unionByName(exact_edges)), "id", "left"
    )
    return project(
        grouped,
        {"component_id": "coalesce(other, id)", "kept": "other IS NULL"},
        ["doc_id", "n_shingles"],
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, the one with the smallest id, and all rows with a null id."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    rows = project(
        docs.filter("doc_id IS NOT NULL"), {"doc": "struct(*)"}, ["doc_id"]
    ).join(duplicate_ids, "doc_id", "anti")
    numbered = derive(
        rows, {"repeat": f"row_number() {over(['doc_id'], ['doc.text NULLS LAST'])}"}
    )
    return (
        numbered.filter("repeat = 1")
        .select("doc.*")
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _find_duplicate_links(
    sketches: DataFrame, docs: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    keys = list(_KEY)
    min_load = f"{1 / block_documents}D"
    buckets = project(sketches, {"group": "explode(bands)", "load": min_load}, keys)
    signatures = sketches.select(*keys, "signature")
    candidates = connect_candidates(buckets, signatures, keys, minhash.plausible)

    clusters = candidates.selectExpr(
        "explode(array(id, other)) AS id", "other AS group"
    ).distinct()
    members = clusters.join(sketches.select(*keys, "signature", "bytes"), "id")
    texts = project(docs, {**_KEY, "text": "make_valid_utf8(text)"})
    texts = checkpointed(texts.join(members, keys).dropDuplicates(keys))
    loads = project(
        texts,
        {"load": f"greatest(bytes / {BLOCK_TEXT_BYTES}, {min_load})"},
        ["group", *keys],
    )
    return connect_candidates(
        loads, texts.select(*keys, "signature", "text"), keys, minhash.confirmed
    )
