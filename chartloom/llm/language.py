"""Word-level and document-level language identification with a linear-chain CRF.

Word features are affixes, character n-grams and a lexicon entry. Labels exist only at the document
level, so the model learns code-switching from synthetic sequences built from segments of documents
with different labels. Inference takes a single pass over the texts and no shuffle.

The CRF can only predict languages it was trained on. Text in other languages is detected from the
fraction of its character trigrams that were seen in training for the predicted language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chartloom.llm.batches import BatchColumns, sanitize_text, with_text_columns
from chartloom.llm.crf import LinearChainCRF, SparseFeatures, fit_crf
from chartloom.llm.samples import bounded_sample
from chartloom.llm.words import (
    NOT_ALPHABETIC,
    TokenizedTexts,
    to_code_points,
    split_segments,
    to_list_array,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
    window_hashes,
)

UNDETERMINED = "und"
MAX_TRAINING_PASSAGES = 1_000
PASSAGE_CHARS = 240
# Words per training sequence, and per chunk when running inference on long texts.
CHAIN_WORDS = 128

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_HASH_BITS = 16
_MEAN_SEGMENT_WORDS = 12
_MIN_LEXICON_COUNT = 2


@dataclass(frozen=True)
class TrigramProfile:
    """The character trigrams seen in each language and their expected coverage of new text.

    ``has`` is a language-by-trigram presence matrix. ``coverage`` is the Good-Turing estimate, so
    scripts with thousands of characters are not penalized.
    """

    trigrams: pa.Array
    has: np.ndarray
    coverage: np.ndarray

    @classmethod
    def fit(
        cls, words: TokenizedTexts, labels: np.ndarray, n_labels: int
    ) -> TrigramProfile:
        word_ids, trigrams = _extract_trigrams(words.distinct)
        encoded = trigrams.dictionary_encode()
        word_counts = np.zeros((len(words.distinct), n_labels))
        np.add.at(word_counts, (words.codes, labels), 1)
        # The last row represents all out-of-vocabulary trigrams.
        counts = np.zeros((len(encoded.dictionary) + 1, n_labels))
        np.add.at(counts, encoded.indices.to_numpy(), word_counts[word_ids])
        coverage = counts.sum(axis=0, where=counts > 1) / np.maximum(
            counts.sum(axis=0), 1
        )
        return cls(encoded.dictionary, np.ascontiguousarray(counts.T > 0), coverage)

    def familiarity(
        self, words: TokenizedTexts, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each text's observed/expected trigram coverage in its language, capped at 1."""
        word_ids, trigrams = _extract_trigrams(words.distinct)
        trigram_ids = pc.index_in(trigrams, self.trigrams).fill_null(-1).to_numpy()
        known_counts = np.array(
            [np.bincount(word_ids, is_known[trigram_ids]) for is_known in self.has]
        )
        observed = words.sum_by_text(
            weights * known_counts[labels[words.owners], words.codes]
        )
        total = words.sum_by_text(weights * np.bincount(word_ids)[words.codes])
        expected = total * self.coverage[labels]
        return np.divide(
            observed, expected, out=np.ones(len(expected)), where=expected > observed
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: pa.Array
    chain: LinearChainCRF
    spelling: TrigramProfile

    @classmethod
    def fit(cls, passages: pa.Array, languages: pa.Array) -> LanguageModel:
        encoded = languages.dictionary_encode()
        words = _words(passages)
        label_names = encoded.dictionary.to_pylist() or [UNDETERMINED]
        labels = encoded.indices.to_numpy()[words.owners]
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        lexicon = words.distinct.filter(counts >= _MIN_LEXICON_COUNT)

        order = _simulate_code_switching(words)
        crf = fit_crf(
            _extract_features(words.distinct, lexicon),
            rows=words.codes[order],
            labels=labels[order],
            bounds=split_segments(np.array([0, len(order)]), CHAIN_WORDS),
            shape=(len(label_names), 2**_HASH_BITS + len(lexicon) + 1),
        )
        return cls(
            label_names,
            lexicon,
            crf,
            TrigramProfile.fit(words, labels, len(label_names)),
        )

    def identify(self, texts: pa.Array) -> BatchColumns:
        words, posteriors = self.posteriors(texts)
        expected_counts = np.array([words.sum_by_text(probs) for probs in posteriors.T])
        best_labels = expected_counts.argmax(axis=0)
        word_weights = posteriors[np.arange(len(posteriors)), best_labels[words.owners]]
        adjusted_counts = expected_counts.max(axis=0) * self.spelling.familiarity(
            words, best_labels, word_weights
        )
        label_names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": label_names[np.where(words.counts > 0, best_labels, -1)],
            "score": (adjusted_counts / np.maximum(words.counts, 1)).clip(0, 1),
        }

    def posteriors(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenized texts and each word's posterior probability for each language."""
        words = _words(texts)
        potentials = self.chain.potentials(
            _extract_features(words.distinct, self.lexicon)
        )
        token_potentials = potentials.take(words.codes, axis=0)
        return words, self.chain.posteriors(token_potentials, words.bounds, CHAIN_WORDS)


def fit_language_model(
    documents: DataFrame,
    max_passages: int = MAX_TRAINING_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Train a model to predict ``lang`` from at most ``max_passages`` passages per language.

    Texts are split into passages of ``passage_chars`` characters, extended to the end of the word.
    Passages are sampled round-robin across a language's documents, so a few long documents provide
    as much training data as many short ones. Rows with a null ``lang`` or no letters are ignored.
    If no rows remain, the model's only language is ``und``.
    """
    labelled_df = documents.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    passage_pattern = lit(rf"(?s).{{1,{passage_chars}}}+\S{{0,{passage_chars}}}+")
    passages = array_distinct(
        regexp_extract_all(sanitize_text("text"), passage_pattern, 0)
    )
    hashed_passages = transform(
        passages, lambda text: struct(xxhash64(text), text.alias("text"))
    )
    passage_rank = row_number().over(
        Window.partitionBy("lang").orderBy("turn", "passage")
    )
    sample = (
        bounded_sample(labelled_df, max_passages, xxhash64("text"), per="lang")
        .select(
            "lang", posexplode(sort_array(hashed_passages)).alias("turn", "passage")
        )
        .withColumn("place", passage_rank)
        .filter(col("place") <= max_passages)
        .select("passage.text", "lang")
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    return LanguageModel.fit(*(column.combine_chunks() for column in sample.columns))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` to each document.

    The prediction is the language with the highest expected word count, with ties broken by name.
    The score is that count as a fraction of all words, discounted for trigrams not seen in that
    language, so text in an unknown language scores near 0. Text that is null or has no letters gets
    ``und`` and 0.

    All rows are preserved, including duplicates, and empty input gives empty output. Existing
    columns with the same names are replaced. Each text is labelled in a single task, regardless of
    length, in linear time and memory.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_columns(
        documents, lambda texts: broadcast_model.value.identify(texts), schema
    )


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``words`` array of each lowercased ``word``, predicted ``lang`` and ``probability``.

    Text that is null or has no letters yields no words. An existing ``words`` column is replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def label_batch(texts: pa.Array) -> BatchColumns:
        words, posteriors = broadcast_model.value.posteriors(texts)
        fields = {
            "word": words.distinct.take(words.codes),
            "lang": pa.array(broadcast_model.value.languages).take(
                posteriors.argmax(axis=1)
            ),
            "probability": posteriors.max(axis=1).clip(0, 1),
        }
        return {
            "words": to_list_array(
                pa.record_batch(fields).to_struct_array(), words.bounds
            )
        }

    schema = "words array<struct<word string, lang string, probability double>>"
    return with_text_columns(documents, label_batch, schema)


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased words, keeping only those that contain a letter."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), NOT_ALPHABETIC)
    has_letter = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
    if not has_letter.all():
        letter_matches = pc.match_substring_regex(
            words.distinct.filter(~has_letter), r"\pL"
        )
        has_letter[~has_letter] = letter_matches.to_numpy(zero_copy_only=False)
    valid_indices = np.flatnonzero(has_letter[words.codes])
    return TokenizedTexts(
        words.distinct,
        words.codes[valid_indices],
        np.searchsorted(valid_indices, words.bounds),
    )


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each character's word index and bit-packed trigram, zero-padded at word boundaries."""
    code_points, bounds = to_code_points(words)
    chars = code_points.astype(np.int64)
    prev_chars = np.roll(chars, 1)
    next_chars = np.roll(chars, -1)
    prev_chars[bounds[:-1]] = next_chars[bounds[1:] - 1] = 0
    return bounds_to_segment_ids(bounds), pa.array(
        prev_chars << 42 | chars << 21 | next_chars
    )


def _extract_features(words: pa.Array, lexicon: pa.Array) -> SparseFeatures:
    code_points, bounds = to_code_points(words)
    char_hashes = mix64(code_points.astype(np.uint64))
    word_ids = bounds_to_segment_ids(bounds)
    lengths = np.diff(bounds)
    rows, feature_ids = [], []
    for size in sorted({*_NGRAM_SIZES, *_AFFIX_SIZES}):
        ngram_hashes = window_hashes(char_hashes, size)
        eligible_ids = np.flatnonzero(lengths >= size)
        starts_by_kind = [bounds[eligible_ids], bounds[eligible_ids + 1] - size] * (
            size in _AFFIX_SIZES
        )
        if size in _NGRAM_SIZES:
            starts_by_kind.append(
                concat_ranges(bounds[eligible_ids], lengths[eligible_ids] - size + 1)
            )
        # A prefix, a suffix and an n-gram with the same letters use different bits of the hash.
        for kind, starts in enumerate(starts_by_kind):
            rows.append(word_ids[starts])
            feature_ids.append(
                ngram_hashes[starts].view(np.int64) >> (kind * _HASH_BITS)
                & (2**_HASH_BITS - 1)
            )
    lexicon_ids = pc.index_in(words, lexicon).fill_null(len(lexicon)).to_numpy()
    return SparseFeatures(
        np.concatenate([*rows, np.arange(len(words))]),
        np.concatenate([*feature_ids, 2**_HASH_BITS + lexicon_ids]),
        len(words),
    )


def _simulate_code_switching(words: TokenizedTexts) -> np.ndarray:
    """Return all word indices, split into random-length segments and shuffled by segment."""
    rng = np.random.default_rng(0)
    split_points = np.flatnonzero(
        rng.random(len(words.codes)) < 1 / _MEAN_SEGMENT_WORDS
    )
    bounds = np.union1d(split_points, words.bounds)
    order = rng.permutation(len(bounds) - 1)
    return concat_ranges(bounds[order], np.diff(bounds)[order])
