"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the directory of the corpus tables. All stages but the last return the ``documents`` schema;
extra columns are ignored. Empty input produces empty output. Every stage reads full texts, so a
very long text is processed by a single task, with time and memory linear in its length.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    size,
    struct,
    when,
    xxhash64,
)

from chartloom.llm.bitmaps import prefiltered_lookup
from chartloom.llm.decontamination import compute_contamination
from chartloom.llm.jobs import build_packing_manifest
from chartloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from chartloom.llm.markov import fit_randomness_model
from chartloom.llm.packing import sequences
from chartloom.llm.secret_scan import find_secrets, redacted, build_training_samples
from chartloom.llm.similarity_join import SimilarityJoin
from chartloom.llm.stages import run_stages
from chartloom.llm.tables import COLUMNS, read_table
from chartloom.operators.hot_keys import estimate_size_bytes
from chartloom.runtime.scratch import materialize, temporary_tables
from chartloom.sources.warehouse import Warehouse

DOCUMENT_COLUMNS = COLUMNS["documents"]
# Keep documents that quote other languages, but drop those with no dominant language.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant known language.

    The model is trained on documents with a ``lang`` label; if there are none, every document
    containing a letter is kept. A null ``lang`` is filled with the prediction. Retained rows are
    otherwise unchanged, including duplicates.
    """
    predictions_df = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs)
    )
    lang = coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    filtered_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SHARE)
    return filtered_df.withColumn("lang", lang).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each cluster.

    Null and empty texts are duplicates of each other. Null IDs sort last, and ties on both ID and
    text are broken by the lowest values of the remaining columns.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    duplicates_df = SimilarityJoin(docs).duplicates()
    duplicate_keys_df = materialize(
        duplicates_df.groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    unique_df = _filter_by_doc_key(docs, duplicate_keys_df, "left_anti")
    if duplicate_keys_df.filter("is_first").isEmpty():
        return unique_df
    tied_df = _filter_by_doc_key(
        docs, materialize(duplicate_keys_df.filter("is_first")), "left_semi"
    )
    tiebreaker = F.min(struct("lang", "source", "n_chars")).alias("rest")
    deduped_df = (
        tied_df.groupBy("doc_id", "text")
        .agg(tiebreaker)
        .select("doc_id", "text", "rest.*")
    )
    return unique_df.unionByName(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap text in the ``benchmark`` table.

    Null texts are kept, and rows that share an ID are each evaluated on their own text.
    """
    contaminated_df = compute_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    ).filter("contaminated")
    contaminated_keys_df = materialize(
        contaminated_df.select("doc_id", "text_hash").distinct()
    )
    return _filter_by_doc_key(
        docs.select(*DOCUMENT_COLUMNS), contaminated_keys_df, "left_anti"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Rows with no secrets or a null text are unchanged.
    """
    scanned_df = find_secrets(
        docs.select(*DOCUMENT_COLUMNS),
        fit_randomness_model(build_training_samples(docs)),
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return (
        scanned_df.withColumn("text", redacted(col("text"), col("secrets")))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks of token ``ids`` with their positions in the packed sequences.

    Null text is treated as empty. Rows with duplicate or null IDs are packed like any other row.
    """
    return build_packing_manifest(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed ``pieces`` table.

    Each stage's output is checkpointed to shared storage and deleted once the next is written.
    The retained ``documents``, their ``pieces`` and the padded ``sequences`` are written to the
    ``target`` warehouse. Rerunning with that target resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    warehouse = Warehouse(spark, target)
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    output_tables = {"packing": "pieces"}
    if target is not None:
        stages.append(("sequences", sequences))
        output_tables |= {"secret_scan": "documents", "sequences": "sequences"}
    input_fingerprint = _origin(docs, read_table(spark, sf_dir, "benchmark"))
    # A failed run cannot be resumed without a target, so its intermediate tables are temporary.
    with temporary_tables(spark) if target is None else nullcontext():
        run_stages(docs, stages, warehouse, output_tables, input_fingerprint)
    return warehouse.read("pieces")


def _origin(*tables: DataFrame) -> str:
    """Return a fingerprint of the tables' input file names and sizes."""
    file_metadata = [
        (sorted(table.inputFiles()), estimate_size_bytes(table)) for table in tables
    ]
    return sha256(repr(file_metadata).encode()).hexdigest()


def _filter_by_doc_key(docs: DataFrame, doc_keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi- or anti-join to ``docs`` on (``doc_id``, ``text_hash``)."""
    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    lookup_df = doc_keys_df.select(struct("doc_id", "text_hash").alias("key"))
    return prefiltered_lookup(
        docs.withColumn("key", join_key), lookup_df, ["key"], how
    ).drop("key")
