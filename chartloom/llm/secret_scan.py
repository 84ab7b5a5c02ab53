"""Detect and redact credentials using only built-in expressions, without a shuffle.

Three regexes match secrets in known formats. Any other long token is flagged if a
``RandomnessModel`` scores it as much more likely to be a random string than an identifier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chartloom.llm.expressions import (
    bind_once,
    prefix_scan,
    text_or_empty,
    expand_struct,
)
from chartloom.llm.markov import RandomnessModel
from chartloom.llm.samples import bounded_sample
from chartloom.operators.frames import union_all

SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
# Sixteen random alphanumeric characters score about 30; unusual identifiers rarely reach 10.
MIN_LOG_RATIO = 15.0
REDACTION_PLACEHOLDER = "[REDACTED]"

MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_WORDS = 100
_NUM_SYNTHETIC_SAMPLES = 2_000
# Separator lines and placeholders that look like long tokens.
_FILLER_STRINGS = [
    "+------+--+-+",
    "++++++++",
    "________",
    "////////",
    "xxxxxxxx",
    "XXXXXXXX",
    "00000000",
]
# Words commonly used in identifiers, for corpora that contain little source code.
_IDENTIFIER_WORDS = (
    """abstract access account action adapter address application array async attribute
    authentication background base buffer builder button cache callback change check class client
    collection column command component config connection content context controller convert count
    create current customer data default delete description development directory display document
    download element enable engine entry environment error event exception execute export factory
    field file filter format function generate get global group handler header helper history image
    implementation import index information initialize input instance interface internal item java
    json key language layout length library list listener load local logger manager map maximum
    message method model module name navigation network node notification number object option order
    output package page parameter parser path platform position process product project property
    provider public query queue read record reference register release repository request resource
    response result schema search security select server service session set settings size source
    start state status storage stream string style support system table target template test text
    thread timeout transaction type update user utility validate value version view widget window
    worker wrapper write api aws cfg cpu css csv ctx db dns gpu html http id io jpg js lib pdf png
    sdk sql src ssh ssl svg tcp tmp ui url utf uuid xml""".split()
)


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``secrets``: the (``start``, ``kind``, ``end``) span of every secret in ``text``.

    Offsets are zero-based code points, with ``end`` exclusive. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. Spans of the same kind never overlap, and an assignment includes its
    keyword. A random token is only reported if it extends beyond the regex matches. Null or empty
    text has no secrets. Each text is scanned in full by one task, however long it is. All rows are
    kept, including duplicates, and empty input gives empty output. An existing ``secrets`` column
    is overwritten.
    """
    text = text_or_empty()

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    def looks_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_log_ratio

    regex_spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
    )
    spans = sort_array(
        concat(
            regex_spans,
            _find_match_spans(text, "random", LONG_TOKEN_PATTERN, looks_random),
        )
    )
    kinds = array(*map(lit, SECRET_KINDS))
    spans = bind_once(spans, _drop_covered_tokens)
    secrets = transform(spans, lambda span: span.withField("kind", kinds[span["kind"]]))
    return expand_struct(documents, struct(secrets.alias("secrets")))


def redacted(
    text: Column, secrets: Column, replacement: str = REDACTION_PLACEHOLDER
) -> Column:
    """Replace each run of overlapping secrets in ``text`` with ``replacement``; null stays null."""

    def replace_spans(starts: Column, ends: Column, characters: Column) -> Column:
        # With starts and ends sorted independently, the n-th end and the next start delimit a gap
        # unless the spans overlap.
        def gap_before(start: Column, index: Column) -> Column:
            previous_end = zeroifnull(get(ends, index - 1))
            gap_text = array_join(
                F.slice(characters, previous_end + 1, start - previous_end), ""
            )
            return when(start >= previous_end, gap_text)

        gaps = transform(array_append(starts, size(characters)), gap_before)
        return array_join(gaps, replacement)

    inputs = struct(
        sort_array(secrets["start"]).alias("starts"),
        sort_array(secrets["end"]).alias("ends"),
        regexp_extract_all(text, lit("(?s)."), 0).alias("characters"),
    )
    redacted_text = bind_once(
        inputs, lambda x: replace_spans(x["starts"], x["ends"], x["characters"])
    )
    return when(size(secrets) > 0, redacted_text).otherwise(text)


def build_training_samples(
    documents: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_words: int = MAX_TRAINING_WORDS,
) -> DataFrame:
    """Generate training rows for ``fit_randomness_model`` when no labelled data is available.

    Identifier samples are up to ``max_words`` evenly spaced words from each of at most
    ``max_documents`` documents, plus synthetic identifiers in common naming conventions. Random
    samples are hash digests in common encodings.
    """

    def sample_evenly(words: Column) -> Column:
        stride = ceil(size(words) / max_words)
        return F.filter(words, lambda word, index: index % stride == 0)

    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))
    plain_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]+(?=[.,]?(?!\S))"), 0
    )
    corpus_words = bounded_sample(texts, max_documents, xxhash64("text")).select(
        bind_once(plain_words, sample_evenly).alias("words")
    )

    seeds = spark.range(0, _NUM_SYNTHETIC_SAMPLES, 1, 1)
    vocabulary = split(lit(" ".join(_IDENTIFIER_WORDS)), " ")
    sampled_words = (
        vocabulary[pmod(F.hash("id", lit(i)), len(_IDENTIFIER_WORDS))] for i in range(4)
    )
    words = col("words")
    number = (col("id") * 7 % 2100).cast("string")
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = array(
        pascal_case,
        concat(words[0], pascal_case, number),
        concat_ws("_", words, number),
        upper(array_join(words, "_")),
        concat_ws("-", number, col("id") % 13, words, concat(lit("v"), col("id") % 10)),
        concat_ws("/", words, number, pascal_case),
        when(col("id") % 4 == 0, upper(array_join(words, "-"))),
        when(col("id") % 4 == 1, array_join(words, "+")),
        when(
            col("id") % 4 == 2, lit(_FILLER_STRINGS)[col("id") % len(_FILLER_STRINGS)]
        ),
    )
    identifiers = seeds.withColumn("words", array(*sampled_words)).select(
        explode(styles).alias("sample")
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    encodings = array(
        when(col("id") % 4 == 0, upper(digest)).otherwise(digest),
        when(col("id") % 2 == 0, base64).otherwise(translate(base64, "+/", "-_")),
        when(col("id") % 2 == 0, upper(base62)).otherwise(lower(base62)),
    )
    samples_by_label = {
        False: union_all(
            [corpus_words.select(explode("words").alias("sample")), identifiers]
        ),
        True: seeds.select(explode(encodings).alias("sample")),
    }
    return union_all(
        df.withColumn("is_random", lit(label)) for label, df in samples_by_label.items()
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda match: lit(True),
) -> Column:
    """Return the spans of the leftmost matches of ``pattern`` that satisfy ``predicate``.

    The text is only split to compute offsets if at least one match qualifies.
    """

    def to_spans(matches: Column, accepted: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_span(end: Column, index: Column) -> Column:
            start = end - length(matches[index])
            fields = (
                start.alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )
            return when(accepted[index], struct(*fields))

        ends = F.slice(prefix_scan(offset_deltas), 2, size(matches))
        spans = array_compact(transform(ends, build_span))
        return when(array_contains(accepted, True), spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: bind_once(
            transform(matches, predicate), lambda flags: to_spans(matches, flags)
        ),
    )


def _drop_covered_tokens(spans: Column) -> Column:
    """Drop random tokens that are contained in an earlier span. ``spans`` must be sorted."""

    def null_if_covered(span: Column, max_end: Column) -> Column:
        return when(
            (span["kind"] != SECRET_KINDS.index("random")) | (span["end"] > max_end),
            span,
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    return array_compact(zip_with(spans, running_max_ends, null_if_covered))
