"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riskframe.llm.jobs import MIXTURE, build_packing_manifest, read_corpus_table
from riskframe.llm.line_dedup import remove_repeated_runs
from riskframe.llm.mixing import mix_sources
from riskframe.llm.near_dedup import drop_near_duplicates
from riskframe.llm.quality import apply_quality_rules
from riskframe.sources.storage import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents."""
    return _restore_with_cleaned_text(
        apply_quality_rules(_wrap_original_row(docs)).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become empty."""
    return _restore_with_cleaned_text(
        remove_repeated_runs(_wrap_original_row(docs)).filter("NOT emptied")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its mixture weight. Upsampled copies keep their ``doc_id``."""
    return mix_sources(_wrap_original_row(docs), MIXTURE).select("original.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including upsampled copies, to a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written under its stage name and read back."""
    output = OutputFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` so operators cannot overwrite its columns."""
    return docs.selectExpr("doc_id", "text", "source", "struct(*) AS original")


def _restore_with_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    """Restore the original rows with the cleaned text, recomputing ``n_chars`` if present."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in cleaned_df.schema["original"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")
