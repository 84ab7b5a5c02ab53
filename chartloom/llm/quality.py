"""Document quality scoring with a rule ensemble trained on simple text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartloom.llm.batches import BatchColumns, with_text_columns
from chartloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from chartloom.llm.samples import sample_labelled_texts
from chartloom.llm.words import TokenizedTexts, byte_isin, to_utf8_buffer

MAX_TRAINING_ROWS = 20_000

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHAR_RATIO_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _SENTENCE_PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    "line_break_share": "\n",
}
_SHORT_WORD_LENGTH = 3
STATISTICS = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_CHAR_RATIO_CLASSES,
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns as doubles, computed over the full ``text``.

    All are 0 for null or empty text. Words are lower-cased runs of letters and digits.
    ``stutter_share`` measures consecutive duplicate words, and the ``repeated_*`` columns measure
    items that occurred anywhere earlier in the text.
    """
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return with_text_columns(documents, _compute_statistics, schema)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` documents whose ``labels.quality`` is 0 or 1.

    See ``sample_labelled_texts`` for null and duplicate handling. With no labels, every text
    scores 0.5.
    """
    sample = with_statistics(
        sample_labelled_texts(documents, labels, "quality", max_rows)
    ).drop("text")
    table = sample.toArrow().sort_by("doc_id")
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, table["label"].to_numpy())


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the statistics and ``score``, the probability of good quality, to every row.

    Null text is scored as empty. Each text is processed in full by one task, however long it is.
    Empty input gives empty output. Existing columns with the same names are overwritten.
    """
    return with_statistics(documents).withColumn("score", model.score())


def _compute_statistics(texts: pa.Array) -> BatchColumns:
    words = TokenizedTexts.alphanumeric(texts)
    lines = TokenizedTexts.of(texts, b"\n")
    n_words = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    statistics = {
        "n_words": words.counts.astype(float),
        "mean_word_length": words.sum_by_text(word_lengths) / n_words,
        "short_word_share": words.sum_by_text(word_lengths <= _SHORT_WORD_LENGTH)
        / n_words,
        "stutter_share": words.sum_by_text(repeats_previous) / n_words,
        "repeated_word_share": _repeated_ngram_ratio(words, 1),
        "repeated_trigram_share": _repeated_ngram_ratio(words, 3),
        "repeated_line_share": _repeated_ngram_ratio(lines, 1),
    }
    data, offsets = to_utf8_buffer(texts)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    for name, characters in _CHAR_RATIO_CLASSES.items():
        positions = np.flatnonzero(byte_isin(data, characters.encode()))
        statistics[name] = np.diff(np.searchsorted(positions, offsets)) / n_chars
    return statistics


def _repeated_ngram_ratio(words: TokenizedTexts, width: int) -> np.ndarray:
    hashes, positions = words.shingles(width)
    # Pack the text index into the high bits so one sort makes each text's duplicates adjacent.
    text_bits = np.uint64(len(words.counts).bit_length())
    shift = np.uint64(64) - text_bits
    keys = np.sort(
        words.owners[positions].astype(np.uint64) << shift | hashes >> text_bits
    )
    repeat_text_indices = (keys[1:][keys[1:] == keys[:-1]] >> shift).astype(np.int64)
    n_shingles = np.maximum(words.counts - width + 1, 1)
    return np.bincount(repeat_text_indices, minlength=len(n_shingles)) / n_shingles
