"""Jobs that run each corpus operator with its default settings on a full table from a source directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.chat import format_reply_trees, parse_conversations
from riskframe.llm.embedding_dedup import similar_embedding_groups
from riskframe.llm.frames import WORD_COUNT
from riskframe.llm.html_extraction import extract_main_text
from riskframe.llm.kernels.measures import COUNT_COLUMNS
from riskframe.llm.licenses import find_licenses
from riskframe.llm.line_dedup import remove_repeated_runs
from riskframe.llm.mixing import Mixture, mix_sources, cyclic_weights
from riskframe.llm.near_dedup import near_duplicate_groups
from riskframe.llm.packing import chunk_documents, assign_chunks_to_sequences
from riskframe.llm.quality import apply_quality_rules
from riskframe.llm.reply_trees import chain_turns
from riskframe.llm.toxicity import fit_severity, predict_severity
from riskframe.operators.columns import project
from riskframe.operators.grouping import aggregate
from riskframe.sources.storage import checkpointed
from riskframe.sources.tables import parquet_path

MIXTURE = Mixture(cyclic_weights([5, 2, 1]))


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(parquet_path(source_dir, table_name))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and return the packing manifest."""
    return build_packing_manifest(read_corpus_table(spark, source_dir))


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Return each document chunk's packed position, replacing its token ids with a CRC-32 to avoid shuffling them."""
    chunks_df = chunk_documents(docs_df)
    return assign_chunks_to_sequences(
        chunks_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the licence notices in each document."""
    return find_licenses(read_corpus_table(spark, source_dir))


def dedup_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93 and mark the first of each group as kept."""
    return similar_embedding_groups(read_corpus_table(spark, source_dir, "embeddings"))


def score_toxicity(
    spark: SparkSession, source_dir: str, grades: DataFrame | None = None
) -> DataFrame:
    """Fit a severity model on ``grades`` (default: the labels table's ``toxic`` column) and score every document."""
    docs_df = read_corpus_table(spark, source_dir)
    if grades is None:
        grades = read_corpus_table(spark, source_dir, "labels").selectExpr(
            "doc_id", "toxic AS grade"
        )
    return predict_severity(docs_df, fit_severity(docs_df, grades))


def format_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format every conversation for training, with the audit columns from ``audit_chats``."""
    return audit_chats(read_corpus_table(spark, source_dir, "conversations"))


def audit_chats(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then parse them back to add counts and checksums of their turns and training targets."""
    conversations_df = parse_conversations(format_reply_trees(chain_turns(turns_df)))
    turn_texts_expr = (
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    audit_columns = {
        "n_turns": "bigint(size(turns))",
        "turns_sha256": f"sha2(array_join({turn_texts_expr}, ''), 256)",
        "loss_chars": "bigint(length(array_join(trained_texts, '')))",
        "loss_sha256": "sha2(array_join(trained_texts, ''), 256)",
        "formatted_chars": "bigint(length(formatted))",
        "formatted": "formatted",
        "loss_spans": "loss_spans",
    }
    return project(conversations_df, audit_columns, ["conv_id"])


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words ``MIXTURE`` samples per document, including repeats, alongside the source's size and target."""
    derived_columns = {"size": WORD_COUNT, "row_key": "monotonically_increasing_id()"}
    sizes_df = checkpointed(
        project(
            read_corpus_table(spark, source_dir), derived_columns, ["doc_id", "source"]
        )
    )
    mixed_df = mix_sources(sizes_df, replace(MIXTURE, size="size"), audit=True)
    doc_aggs = {
        name: f"max({name})" for name in ("doc_id", "size", "source_size", "target")
    }
    sample_aggs = {
        "taken": "sum(if(copy IS NULL, 0, size))",
        "source": "max(source)",
        "copies": "count(copy)",
    }
    return aggregate(mixed_df, ["row_key"], doc_aggs | sample_aggs).drop("row_key")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics, removal counts for its source's frequent lines, and ``kept`` flag."""
    quality_df = apply_quality_rules(read_corpus_table(spark, source_dir))
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, source_dir, "pages"))


def dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with five-word shingle Jaccard similarity >= 0.75 and mark the first of each group as kept."""
    return near_duplicate_groups(read_corpus_table(spark, source_dir))


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines, or shorter runs of over 50 words, from each document."""
    return remove_repeated_runs(
        read_corpus_table(spark, source_dir).select("doc_id", "text")
    )
