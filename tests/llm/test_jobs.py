"""Test every corpus job and the pipeline on sample, edge-case, dirty and empty tables."""

import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import jobs, jobs_sql
from tests.llm.support import (
    CLASHING_NAMES,
    assert_same_rows,
    make_edge_case_corpus,
    run_corpus_sql,
    read_stored_rows,
    split_words,
    write_corpus,
)

REFERENCE_SQL = {
    jobs.dedup_embeddings: jobs_sql.EMBEDDING_GROUPS,
    jobs.dedup_documents: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.judge_quality: jobs_sql.QUALITY_VERDICTS,
    jobs.dedup_lines: jobs_sql.TEXTS_WITHOUT_REPEATED_RUNS,
    jobs.format_chats: jobs_sql.AUDITED_CHATS,
}
ROW_PRESERVING_JOB_SOURCES = {
    jobs.scan_licenses: "documents",
    jobs.dedup_embeddings: "embeddings",
    jobs.score_toxicity: "documents",
    jobs.mix_documents: "documents",
    jobs.judge_quality: "documents",
    jobs.extract_pages: "pages",
    jobs.dedup_documents: "documents",
    jobs.dedup_lines: "documents",
}
JOBS = [
    corpus_pipeline.run,
    *ROW_PRESERVING_JOB_SOURCES,
    jobs.pack_sequences,
    jobs.format_chats,
]


def parametrize_jobs(selected_jobs):
    return pytest.mark.parametrize("job", selected_jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def folders(spark, small_sources, tmp_path_factory):
    """Map dataset names to directories.

    "unruly" extends the edge-case tables ("odd") with duplicate rows, duplicate and null IDs,
    and conflicting column names.
    """
    edge_case_tables = make_edge_case_corpus()
    dirty_tables = {
        name: [
            *rows,
            *rows[::2],
            *((None, *row[1:]) for row in rows[8:14]),
            *((5, *row[1:]) for row in rows[8:14]),
        ]
        for name, rows in edge_case_tables.items()
    }
    return {
        "given": small_sources,
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), edge_case_tables),
        "unruly": write_corpus(
            tmp_path_factory.mktemp("unruly"), dirty_tables, CLASHING_NAMES
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def stage_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def result(spark, folders, stage_folder):
    """Run the jobs concurrently, since one small job leaves most cores idle, and return a result lookup."""

    def run_job(job, tables):
        extra_args = [str(stage_folder / tables)] if job is corpus_pipeline.run else []
        return job(spark, folders[tables], *extra_args).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (job, tables): pool.submit(run_job, job, tables)
            for job in JOBS
            for tables in folders
        }
    return lambda job, tables: futures[job, tables].result()


def assert_packed(chunks, docs):
    """Assert that each token is in exactly one chunk and sequences have no gaps. Return the padding fraction."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = Counter()
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(token_ids), 1024):
            chunk_tokens = token_ids[start : start + 1024]
            expected[
                doc["doc_id"],
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                len(token_ids),
            ] += 1
    assert (
        Counter(tuple(chunk.values())[:5] for chunk in chunks.to_pylist()) == expected
    )
    sequence_lengths = Counter()
    for chunk in chunks.sort_by("offset").to_pylist():
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    return 1 - sequence_lengths.total() / (1024 * len(sequence_lengths))


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
@parametrize_jobs(REFERENCE_SQL)
def test_results_match_reference_sql(result, folders, job, tables):
    assert_same_rows(
        result(job, tables), run_corpus_sql(folders[tables], REFERENCE_SQL[job])
    )


@parametrize_jobs(JOBS)
def test_empty_input_returns_same_columns_and_no_rows(result, job):
    assert len(result(job, "empty")) == 0
    assert (
        result(job, "empty").column_names
        == result(job, "given").column_names
        == result(job, "unruly").column_names
    )


@pytest.mark.parametrize("tables", ["given", "odd", "unruly"])
@parametrize_jobs(ROW_PRESERVING_JOB_SOURCES)
def test_returns_one_output_row_per_input_row(result, folders, job, tables):
    input_ids = pq.read_table(
        f"{folders[tables]}/{ROW_PRESERVING_JOB_SOURCES[job]}.parquet"
    )[0]
    assert Counter(result(job, tables)[0].to_pylist()) == Counter(input_ids.to_pylist())


@pytest.mark.parametrize("tables", ["given", "odd", "unruly"])
def test_all_tokens_are_packed_with_little_padding(result, folders, tables):
    assert (
        assert_packed(
            result(jobs.pack_sequences, tables),
            read_stored_rows(folders[tables], "documents"),
        )
        < 0.01
    )


@pytest.mark.parametrize("tables", ["given", "odd", "unruly"])
def test_mixture_targets_are_capped_and_redistributed_by_weight(
    result, folders, tables
):
    sizes = Counter()
    for doc in read_stored_rows(folders[tables], "documents"):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    for row in result(jobs.mix_documents, tables).to_pylist():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1


def test_detects_sample_license_notices_without_false_positives(result, folders):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    detected = {
        row["doc_id"]: set(row["licenses"])
        for row in result(jobs.scan_licenses, "given").to_pylist()
    }
    for doc in read_stored_rows(folders["given"], "documents"):
        assert detected[doc["doc_id"]] >= {
            name for notice, name in license_by_notice.items() if notice in doc["text"]
        }
        assert (
            not detected[doc["doc_id"]]
            or "icense" in doc["text"].lower()
            or "reserved" in doc["text"].lower()
        )
    assert set().union(*detected.values()) == set(license_by_notice.values())


@pytest.mark.parametrize("tables", ["given", "odd", "unruly"])
def test_each_stage_consumes_previous_stage_output(
    result, folders, stage_folder, tables
):
    chunks = result(corpus_pipeline.run, tables)
    source = pq.read_table(f"{folders[tables]}/documents.parquet")
    stages = [
        pq.read_table(stage_folder / tables / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for stage in stages:
        assert (stage.schema.names, stage.schema.types) == (
            source.schema.names,
            source.schema.types,
        )
        assert all(row["n_chars"] == len(row["text"]) > 0 for row in stage.to_pylist())
    filtered, line_deduped, near_deduped, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )
    assert filtered == Counter(
        row["doc_id"]
        for row in result(jobs.judge_quality, tables).to_pylist()
        if row["kept"]
    )
    assert (
        near_deduped <= line_deduped < filtered
        and mixed.keys() <= near_deduped.keys()
        and max(mixed.values()) > 1
    )
    assert tables != "given" or (
        near_deduped < line_deduped and mixed.keys() < near_deduped.keys()
    )
    assert all(
        count == 1 for doc_id, count in near_deduped.items() if doc_id is not None
    )
    assert_packed(chunks, stages[-1].to_pylist())


def test_pipeline_removes_duplicates_and_keeps_clean_documents(
    result, folders, stage_folder, tmp_path
):
    result(corpus_pipeline.run, "given")
    deduped_docs = pq.read_table(stage_folder / "given" / "near_dedup")
    corpus_dir = write_corpus(
        tmp_path,
        {"documents": [tuple(row.values()) for row in deduped_docs.to_pylist()]},
    )
    assert all(
        run_corpus_sql(corpus_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)["kept"].to_pylist()
    )

    groups = defaultdict(list)
    for row in result(jobs.dedup_documents, "given").to_pylist():
        groups[row["component_id"]].append(row["doc_id"])
    valid_ids = {
        row["doc_id"]
        for row in result(jobs.judge_quality, "given").to_pylist()
        if not row["base_failed"]
    }
    clean_ids = valid_ids & {
        members[0] for members in groups.values() if len(members) == 1
    }
    assert len(clean_ids & set(deduped_docs["doc_id"].to_pylist())) > 0.98 * len(
        clean_ids
    )
