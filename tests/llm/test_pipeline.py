"""Test that each pipeline stage applies its changes and leaves clean documents unchanged."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartloom.llm.tables import COLUMNS
from chartloom.runtime.steps import StepFailedError
from chartloom.sources.warehouse import Warehouse
from tests.llm.support import create_df, prose
from tests.llm.test_packing import get_tokenizer_path
from tests.support import collect_row_counts


def document(doc_id: int | None, text: str | None, lang: str | None = "aa") -> tuple:
    return doc_id, text, lang, "web", len(text or "")


def test_each_stage_affects_only_expected_rows(spark, corpus_of):
    clean = [
        document(n, prose(n, 90, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean += [document(None, prose("no id")), document(0, prose("shared id"))]
    no_words = [document(40, None), document(41, ""), document(42, "12 34 ?!")]
    unknown_lang = [document(43, "съешь же ещё этих мягких булок", None)]
    duplicates = [
        clean[3],
        document(50, clean[0][1]),
        document(51, f"{clean[2][1]} tana"),
    ]
    contaminated = [
        document(60, f"{prose('own')} {prose('item', 15)}"),
        document(1, prose("item", 14)),
    ]
    # Fake credential for testing.
    secret = [document(70, f"{prose('key')} passwd=hunter22 mi")]
    redacted = [document(70, f"{prose('key')} [REDACTED] mi")]
    source = corpus_of(benchmark=[(1, prose("item", 30))])

    unlabelled = [document(*row[:2], None) if row[0] is None else row for row in clean]
    rows = unlabelled + no_words + unknown_lang + duplicates + contaminated + secret
    retained_by_stage = [
        duplicates + contaminated + secret,
        contaminated + secret,
        secret,
        redacted,
    ]
    for (name, stage), retained in zip(
        corpus_pipeline.STAGES[:-1], retained_by_stage, strict=True
    ):
        result_df = stage(spark, create_df(spark, "documents", rows), source)
        assert tuple(result_df.columns) == COLUMNS["documents"]
        rows = clean + retained
        assert collect_row_counts(result_df) == Counter(rows), name


def test_pipeline_packs_edge_case_corpus(spark, odd_corpus_source):
    pieces_df = corpus_pipeline.run(spark, odd_corpus_source)
    assert collect_row_counts(pieces_df.filter("start = 0"), "doc_id") == {
        (0,): 1,
        (5,): 1,
        (6,): 1,
        (7,): 1,
    }
    totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == total for _, doc_tokens, total in totals)


def test_failed_run_resumes_and_writes_sequences_for_retained_documents(
    spark, corpus_of, tmp_path, monkeypatch
):
    # Fake credential for testing.
    rows = [document(n, f"{prose(n, 600)} passwd=hunter22") for n in range(5)]
    source = corpus_of(documents=rows)
    target = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="packing"
    ):
        patch.setenv("TOKENIZER_DIR", str(tmp_path))
        corpus_pipeline.run(spark, source, target.root)
    monkeypatch.delattr(corpus_pipeline, "find_secrets")
    pieces = corpus_pipeline.run(spark, source, target.root).orderBy("start").collect()

    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in target.read("sequences").collect()
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    retained = target.read("documents").collect()
    assert len(retained) == 5 and all(
        row.text.endswith("[REDACTED]") for row in retained
    )
    for row in retained:
        doc_pieces = (piece for piece in pieces if piece.doc_id == row.doc_id)
        ids = np.concatenate(
            [
                sequences[p.sequence_id][p.offset : p.offset + p.length]
                for p in doc_pieces
            ]
        )
        assert ids.tolist() == [*tokenizer.encode(row.text).ids, 1]


def test_empty_corpus_produces_empty_output(spark, empty_corpus_source):
    assert corpus_pipeline.run(spark, empty_corpus_source).isEmpty()
