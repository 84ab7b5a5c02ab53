"""Jobs that run each operator on its full input table in the ``source`` directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from chartloom.llm.chat_template import ChatTemplate
from chartloom.llm.decontamination import compute_contamination
from chartloom.llm.fingerprints import compute_text_fingerprints
from chartloom.llm.html_text import extract_text
from chartloom.llm.language import fit_language_model, identify_languages
from chartloom.llm.licenses import find_licenses, read_templates, standard_templates
from chartloom.llm.markov import fit_randomness_model
from chartloom.llm.packing import pack_documents
from chartloom.llm.periodic_runs import find_runs
from chartloom.llm.quality import fit_quality_model, score_quality
from chartloom.llm.reply_trees import format_conversations
from chartloom.llm.samples import in_fold
from chartloom.llm.secret_scan import find_secrets, build_training_samples
from chartloom.llm.similarity_join import SimilarityJoin
from chartloom.llm.tables import read_table
from chartloom.llm.token_alignment import align_tokens, with_link_counts
from chartloom.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3
MIN_TOXICITY_SCORE = 0.5


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return format_conversations(read_table(spark, source, "conversations"))


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss spans.

    Digests that match those of the source rows prove that formatting was lossless and that no
    message text injected a turn.
    """
    template = ChatTemplate()
    formatted = col("formatted")
    parsed_df = format_conversations(conversations, template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        template.learned_text(formatted, col("loss_spans")).alias("learned"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint of each document's word counts."""
    return compute_text_fingerprints(read_table(spark, source, "documents"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words that overlap the benchmark, and the items they match, per document."""
    documents = read_table(spark, source, "documents")
    return compute_contamination(
        documents, read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(read_table(spark, source, "documents"), tokenizer_dir)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document chunk's packed position, token ID CRC-32 and, optionally, token IDs.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    packed_df = pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, with_ids=with_ids
    )
    output_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed_df.select(*output_cols, *["ids"] * with_ids)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality using rules fitted without the 20% ``held_out`` labels."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_quality(documents, model), held_out, MIN_QUALITY_SCORE
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, source, "pages")).select(
        "page_id", "url", "text"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the pattern matches."""
    documents = read_table(spark, source, "documents")
    secrets_df = find_secrets(
        documents, fit_randomness_model(build_training_samples(documents))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return array_join(transform(spans, format_span), ",")

    pattern_kinds = ("assign", "access", "hex")
    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% ``held_out`` fold."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return the minimum ID in each document's near-duplicate cluster and its link count."""
    similarity_join = SimilarityJoin(read_table(spark, source, "documents"))
    return similarity_join.classes().select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the 20% ``held_out`` labels."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(documents, model), held_out, MIN_TOXICITY_SCORE
    )


def periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Run ``summarize_periodic_runs`` on all documents."""
    return summarize_periodic_runs(read_table(spark, source, "documents"))


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and the collapsed text.

    Ties go to the first run. The run columns are null for documents with no runs.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    max_exponent_run = aggregate("runs", get("runs", 0), max_by_exponent)
    runs_df = find_runs(documents.select("doc_id", "text")).withColumn(
        "strongest", max_exponent_run
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def license_labels(
    spark: SparkSession, source: str, template_dir: str | None = None
) -> DataFrame:
    """Locate each document's license mentions and list the labels of its mentions and notices.

    Templates in ``template_dir`` are matched in addition to the standard notices.
    """
    templates = standard_templates(spark)
    if template_dir is not None:
        templates = templates.unionByName(read_templates(spark, template_dir))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return find_licenses(read_table(spark, source, "documents"), templates).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").cast("bigint").alias("first_word"),
        array_max("mentions.start").cast("bigint").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def tokenizer_alignment(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report link frequency statistics.

    ``tokenizer_dir`` must contain the ``ALIGNED_TOKENIZER_FILES`` and defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_paths = (
        _tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    documents = read_table(spark, source, "documents")
    aligned_df = align_tokens(
        documents, *tokenizer_paths, columns=(*count_cols, "notation", "id_pairs")
    )
    digest = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    projected_df = aligned_df.select(
        "doc_id", *count_cols, digest.alias("groups_sha256"), "id_pairs"
    )
    return with_link_counts(projected_df).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def _tokenizer_path(directory: str | None, filename: str) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


JOBS = {
    job.__name__: job
    for job in (
        formatted_conversations,
        document_fingerprints,
        benchmark_overlap,
        packed_pieces,
        quality_scores,
        page_texts,
        secret_spans,
        document_languages,
        near_duplicate_classes,
        toxicity_scores,
        periodic_runs,
        license_labels,
        tokenizer_alignment,
    )
}
