"""Test that every job runs and returns the expected rows on edge-case and empty corpora."""

import pytest

from chartloom.llm import jobs
from chartloom.llm.__main__ import main
from chartloom.runtime.steps import run_for_each
from tests.llm.support import odd_corpus
from tests.support import get_executed_plan, collect_row_counts

DOCUMENT_COUNT = len(odd_corpus()["documents"])
# Expected output row count of each job on the edge-case corpus.
EXPECTED_ROW_COUNTS = {
    jobs.formatted_conversations: 2,
    jobs.document_fingerprints: DOCUMENT_COUNT - 1,
    jobs.benchmark_overlap: DOCUMENT_COUNT,
    jobs.packed_pieces: DOCUMENT_COUNT,
    jobs.quality_scores: DOCUMENT_COUNT,
    jobs.page_texts: 5,
    jobs.secret_spans: DOCUMENT_COUNT,
    jobs.document_languages: DOCUMENT_COUNT,
    jobs.near_duplicate_classes: DOCUMENT_COUNT,
    jobs.toxicity_scores: DOCUMENT_COUNT,
    jobs.periodic_runs: DOCUMENT_COUNT,
    jobs.license_labels: DOCUMENT_COUNT,
    jobs.tokenizer_alignment: DOCUMENT_COUNT,
}
NULLABLE_COLUMNS = {"doc_id", "class_id", "conv_id", "page_id", "url"}
NULLABLE_COLUMNS_BY_JOB = {
    jobs.periodic_runs: {"start", "length", "period", "exponent_milli"},
    jobs.license_labels: {"first_word", "last_word"},
}


def collect_job_results(spark, source: str) -> dict:
    return run_for_each(
        spark, EXPECTED_ROW_COUNTS, lambda job: job(spark, source).collect()
    )


def test_jobs_return_valid_results_for_edge_case_rows(spark, odd_corpus_source):
    for (job, expected), rows in zip(
        EXPECTED_ROW_COUNTS.items(),
        collect_job_results(spark, odd_corpus_source).values(),
    ):
        rows = [row.asDict() for row in rows]
        extra_piece_count = (
            sum(row["start"] > 0 for row in rows) if job is jobs.packed_pieces else 0
        )
        assert len(rows) - extra_piece_count == expected, job
        null_columns = {name for row in rows for name in row if row[name] is None}
        assert null_columns <= NULLABLE_COLUMNS | NULLABLE_COLUMNS_BY_JOB.get(
            job, set()
        ), job
        assert all(0 <= row.get("score", 0) <= 1 for row in rows), job


def test_cli_runs_job_and_all_jobs_are_registered(spark, corpus_of, tmp_path):
    source = corpus_of(pages=[(1, "u", "<li>a")])
    target = str(tmp_path / "texts")
    main(["page_texts", "--source", source, "--target", target])
    assert collect_row_counts(spark.read.parquet(target)) == {(1, "u", "- a"): 1}
    assert set(jobs.JOBS.values()) == set(EXPECTED_ROW_COUNTS)


def test_empty_input_returns_no_rows(spark, empty_corpus_source):
    assert not any(collect_job_results(spark, empty_corpus_source).values())


@pytest.mark.parametrize(
    "job", [jobs.document_fingerprints, jobs.secret_spans, jobs.license_labels]
)
def test_fingerprint_and_scan_jobs_do_not_use_python_workers(spark, corpus_of, job):
    plan = get_executed_plan(job(spark, corpus_of(documents=[(1, "some words")])))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "accuracy"),
    [
        (jobs.quality_scores, "labels", "quality", "predicted", 0.95),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.97),
        (jobs.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, data_dir, job, table, truth, guess, accuracy
):
    source = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{source}/{table}.parquet")
    held_out_df = job(spark, source).where("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({truth} = {guess}))").first()[0] >= accuracy
