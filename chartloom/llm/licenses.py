"""Detect license notices with an exact set-similarity join between text blocks and templates.

A *token* is a word bigram, so matching tolerates rewrapping and small edits without matching the
same words scattered across a page. A block contains a template if it has a given fraction of the
template's distinct tokens. With tokens ordered by ascending corpus frequency, a matching block must
share a token with the template's *prefix* (prefix filter), have enough tokens in total (size
filter), and have enough remaining after the first shared token (positional filter). See Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008. Only pairs that pass these
filters are verified.

Texts are scanned once and never shuffled: a bounded-size bitmap prefilters their tokens to those
that may occur in a template. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    url_decode,
    when,
    xxhash64,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.llm.bitmaps import prefilter_by_bitmap
from chartloom.llm.expressions import bind_once, text_or_empty
from chartloom.llm.license_notices import NOTICES, PHRASES
from chartloom.operators.frames import create_literal_df
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import materialize

MIN_CONTAINMENT = 0.8
# A text that mentions a license without including a notice may only be discussing it.
MENTION_SCORE = 0.5
MIN_STRIDE_WORDS = 16

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TOKEN_KEY = ["word", "next_word"]
_BLOCK_KEY = ["row", "stride", "block"]
_MENTIONS_SCHEMA = "array<struct<start int, end int, label string>>"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notice templates (``label``, ``text``) for common licenses."""
    rows = [{"label": label, "text": text} for label, text in NOTICES]
    return create_literal_df(spark, rows, "label string, text string")


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder (e.g. of full license texts) as a template. ``text`` is the file
    content and ``label`` is the lowercased file name without ``.txt``.
    """
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    label = regexp_replace(lower(file_name), r"\.txt\z", "").alias("label")
    return spark.read.text(folder, wholetext=True).select(
        label, col("value").alias("text")
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect licenses in documents (``doc_id``, ``text``) using templates (``label``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    template's stride is its word count rounded up to a power of two, at least 16. It is compared
    with sliding blocks two strides long and one stride apart, so any copy fits within one block.

    Returns one row per input row, with ``doc_id``, ``text_hash``, ``n_words`` and:

    - ``mentions``: ``start``, ``end`` and ``label`` for each occurrence of one of ``phrases``;
    - ``notices``: the same fields plus ``containment`` for each block that contains a template,
      spanning the first to the last shared word. Both arrays are sorted and use 0-based word
      offsets;
    - ``score``: the highest containment, else ``MENTION_SCORE`` if there is a mention, else 0.

    Null texts are treated as empty. Duplicate rows and rows sharing an ID are processed
    independently, and empty input gives empty output. Extra columns are ignored, as are templates
    with a null label or fewer than two words. Texts are never truncated; time and memory grow
    linearly with text length.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if templates is None:
        templates = standard_templates(documents.sparkSession)
    template_tokens = materialize(_template_tokens(templates, min_containment))
    scanned = materialize(_scan_documents(documents, template_tokens, phrases))
    occurrences = scanned.filter(col("next_word").isNotNull()).select(
        "row", "position", *_TOKEN_KEY
    )

    vocabulary = _rank_tokens_by_rarity(template_tokens, occurrences)
    ranked_templates = materialize(
        salted_lookup_join(
            template_tokens,
            vocabulary.select(*_TOKEN_KEY, "rank"),
            _TOKEN_KEY,
            keys_like=template_tokens,
        )
        .groupBy("template", "label", "stride", "needed")
        .agg(sort_array(collect_list("rank")).alias("wanted"))
    )
    blocks = materialize(_candidate_blocks(occurrences, vocabulary))
    notices = _verified(_candidates(blocks, ranked_templates), blocks, ranked_templates)

    mention_score = when(size("summary.mentions") > 0, MENTION_SCORE).otherwise(0.0)
    summaries = scanned.filter(col("position") == 0).select("row", "summary")
    return summaries.join(notices, "row", "left").select(
        "summary.*",
        coalesce("notices", array()).alias("notices"),
        coalesce(array_max("notices.containment"), mention_score).alias("score"),
    )


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _zip_bigrams(*extra_arrays: Column) -> Column:
    """Zip each of ``words`` with the next word and ``extra_arrays``, padding with nulls."""
    next_words = F.slice("words", 2, size("words")).alias("next_word")
    return arrays_zip(col("words").alias("word"), next_words, *extra_arrays)


def _template_tokens(templates: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per distinct token of each ``template``, with its minimum required overlap."""
    tokens = array_distinct(F.slice(_zip_bigrams(), 1, size("words") - 1))
    power_of_two = expr("shiftleft(1, length(bin(size(words) - 1)))")
    min_overlap = ceil(size("tokens") * lit(Decimal(str(min_containment)))).cast("int")
    return (
        templates.select(col("label").cast("string"), _words())
        .filter(col("label").isNotNull() & (size("words") > 1))
        .select(
            monotonically_increasing_id().alias("template"),
            "label",
            greatest(power_of_two, lit(MIN_STRIDE_WORDS)).alias("stride"),
            tokens.alias("tokens"),
        )
        .withColumn("needed", min_overlap)
        .select("template", "label", "stride", "needed", inline("tokens"))
    )


def _scan_documents(
    documents: DataFrame, template_tokens: DataFrame, phrases: Mapping[str, str]
) -> DataFrame:
    """Explode documents into tokens, keeping those that may be in ``template_tokens``.

    Each ``row`` also carries its ``summary`` at ``position`` 0. Row IDs are nondeterministic, so
    they are only used after materialization.
    """
    n_words = size("words").cast("bigint").alias("n_words")
    summary = struct(
        "doc_id", "text_hash", n_words, _find_mentions(phrases).alias("mentions")
    )
    entries = _zip_bigrams(array("summary").alias("summary"))
    tokens = (
        documents.select("doc_id", xxhash64("text").alias("text_hash"), _words())
        .select(
            monotonically_increasing_id().alias("row"),
            summary.alias("summary"),
            "words",
        )
        .select("row", posexplode_outer(entries).alias("position", "entry"))
        .select("row", "position", "entry.*")
    )
    return prefilter_by_bitmap(
        tokens, template_tokens, _TOKEN_KEY, or_where=col("position") == 0
    )


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    words = col("words")
    no_mentions = array().cast(_MENTIONS_SCHEMA)

    def find_phrase_spans(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_, (get(words, start + i) == word for i, word in enumerate(phrase))
            )

        starts = F.filter(sequence(lit(0), size(words)), matches_at)
        spans = transform(
            starts, lambda pos: struct(pos, pos + len(phrase), lit(label))
        )
        has_all_words = reduce(and_, (array_contains(words, word) for word in phrase))
        return when(has_all_words, spans.cast(_MENTIONS_SCHEMA)).otherwise(no_mentions)

    mentions = (
        find_phrase_spans(phrase.split(), label) for phrase, label in phrases.items()
    )
    return sort_array(concat(no_mentions, *mentions))


def _rank_tokens_by_rarity(
    template_tokens: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return each token's ``rank``, rarest first, and its lowest required overlap per stride."""
    min_overlaps = (
        template_tokens.groupBy(*_TOKEN_KEY, "stride")
        .agg(F.min("needed").alias("needed"))
        .groupBy(*_TOKEN_KEY)
        .agg(collect_list(struct("stride", "needed")).alias("demands"))
    )
    token_counts = min_overlaps.join(
        occurrences.groupBy(*_TOKEN_KEY).count(), _TOKEN_KEY, "left"
    )
    return add_sequential_ids(
        token_counts, [null_to_zero("count"), *_TOKEN_KEY], "rank"
    ).drop("count")


def _candidate_blocks(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the occurrences (``uses``) and sorted ``tokens`` of blocks passing the size filter."""
    last_block = expr("position div stride")
    return (
        salted_lookup_join(
            occurrences, vocabulary, _TOKEN_KEY, "inner", keys_like=occurrences
        )
        .select("row", "position", "rank", inline("demands"))
        .withColumn("block", explode(array(last_block - 1, last_block)))
        .filter(col("block") >= 0)
        .groupBy(*_BLOCK_KEY)
        .agg(
            collect_list(struct("rank", "position")).alias("uses"),
            F.min("needed").alias("least_needed"),
        )
        .withColumn("tokens", sort_array(array_distinct("uses.rank")))
        .filter(size("tokens") >= col("least_needed"))
    )


def _prefix_tokens(
    token_sets: DataFrame, tokens_col: str, min_overlap_col: str, *keep_cols: str
) -> DataFrame:
    """Explode each set's prefix into ``rank`` and ``left``, the token count from that rank on."""
    prefix = F.slice(tokens_col, 1, col("size") - col(min_overlap_col) + 1)
    return (
        token_sets.withColumn("size", size(tokens_col))
        .select(*keep_cols, "size", posexplode(prefix).alias("place", "rank"))
        .select(*keep_cols, "rank", (col("size") - col("place")).alias("left"))
    )


def _candidates(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that pass the prefix and positional filters."""
    probes = _prefix_tokens(blocks, "tokens", "least_needed", *_BLOCK_KEY)
    index = _prefix_tokens(
        templates, "wanted", "needed", "template", "stride", "needed"
    ).drop("left")
    return (
        salted_lookup_join(probes, index, ["rank", "stride"], "inner", keys_like=probes)
        .filter(col("left") >= col("needed"))
        .select(*_BLOCK_KEY, "template")
        .distinct()
    )


def _verified(
    candidates: DataFrame, blocks: DataFrame, templates: DataFrame
) -> DataFrame:
    """Verify candidates by exact overlap and collect ``notices`` for each ``row`` with a match."""
    pairs = materialize(candidates.join(blocks, _BLOCK_KEY))
    overlap = size(array_intersect("tokens", "wanted"))
    notice = bind_once(
        _matched_span(col("uses"), col("wanted")),
        lambda span: struct(
            span["first"].alias("start"),
            (span["last"] + len(_TOKEN_KEY)).alias("end"),
            "label",
            (overlap / size("wanted")).alias("containment"),
        ),
    )
    return (
        salted_lookup_join(
            pairs, templates.drop("stride"), ["template"], "inner", keys_like=pairs
        )
        .filter(overlap >= col("needed"))
        .groupBy("row")
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )


def _matched_span(occurrences: Column, template_ranks: Column) -> Column:
    """Return the ``first`` and ``last`` position of occurrences with a rank in ``template_ranks``.

    Scanning a full license for each occurrence would be quadratic in its length. Instead, each
    template rank becomes a null-position sentinel that sorts before its occurrences, and the
    merged array is aggregated in a single pass.
    """

    def extend_span(span: Column, occurrence: Column) -> Column:
        rank = occurrence["rank"]
        position = occurrence["position"]
        extended = struct(
            rank.alias("rank"),
            least(span["first"], position).alias("first"),
            greatest(span["last"], position).alias("last"),
        )
        return when(position.isNull() | (rank == span["rank"]), extended).otherwise(
            span
        )

    null_position = lit(None).cast("int").alias("position")
    sentinels = transform(
        template_ranks, lambda rank: struct(rank.alias("rank"), null_position)
    )
    null_span = lit(None).cast("struct<rank bigint, first int, last int>")
    return aggregate(sort_array(concat(sentinels, occurrences)), null_span, extend_span)
