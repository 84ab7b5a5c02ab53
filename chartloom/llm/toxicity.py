"""Score documents for toxicity after reversing obfuscation that would evade a filter.

The *terms* of a deobfuscated text are its words and their stems. Each term has two binary features:
whether it occurs and whether it is frequent. The second distinguishes abuse from an incidental
occurrence in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, sort_array

from chartloom.llm.batches import BatchColumns, with_text_columns
from chartloom.llm.deobfuscation import CharNgramModel, fit_char_ngram_model
from chartloom.llm.lasso import fit_lasso_logistic, probability
from chartloom.llm.samples import sample_labelled_texts
from chartloom.llm.words import (
    NOT_ALPHABETIC,
    TokenizedTexts,
    to_list_array,
    concat_ranges,
)
from chartloom.runtime.scratch import materialize, temporary_tables

MAX_TRAINING_ROWS = 20_000
L1_PENALTY = 0.3
# Stems such as "idio-" match word forms that do not appear in the labelled data.
STEM_CHARS = (4, 6)
# A term is frequent in a text if it occurs more than once and at least once per this many words.
WORDS_PER_FREQUENT_USE = 200
# Lasso candidates need this minimum toxic document count and lift (toxic rate over clean rate).
MIN_TOXIC_DOCUMENTS = 3
MIN_LIFT = 4.0
MAX_FEATURES = 20_000

_FEATURES_SCHEMA = "features array<struct<term string, frequent int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are ``intercept`` plus ``weights[term, frequent]`` per feature."""

    characters: CharNgramModel
    terms: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, restored_texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts.of(restored_texts, NOT_ALPHABETIC)
        text_indices, term_ids, frequent = _extract_features(
            words, pc.index_in(_expand_terms(words), self.terms)
        )
        margins = np.bincount(
            text_indices, self.weights[term_ids, frequent], len(restored_texts)
        )
        return probability(self.intercept + margins)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = L1_PENALTY,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a character n-gram model on all texts and term weights on up to ``max_rows`` labelled ones.

    Features associated with ``labels.toxic`` are ranked by toxic document count, and the top
    ``max_features`` are fitted by lasso logistic regression. Weights are non-negative, so adding
    harmless words can reduce a term's frequency but never offset its presence. See
    ``sample_labelled_texts`` for null and duplicate handling. With no labels, every text scores 0.5.
    """
    char_model = fit_char_ngram_model(documents)
    broadcast_char_model = documents.sparkSession.sparkContext.broadcast(char_model)

    def featurize(texts: pa.Array) -> BatchColumns:
        words = TokenizedTexts.of(
            broadcast_char_model.value.restore(texts), NOT_ALPHABETIC
        )
        encoded_terms = _expand_terms(words).dictionary_encode()
        text_indices, term_ids, frequent = _extract_features(
            words, encoded_terms.indices
        )
        features = pa.record_batch(
            {"term": encoded_terms.dictionary.take(term_ids), "frequent": frequent}
        )
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {"features": to_list_array(features.to_struct_array(), bounds)}

    with temporary_tables(documents.sparkSession):
        texts_df = sample_labelled_texts(documents, labels, "toxic", max_rows)
        sample_df = materialize(
            with_text_columns(texts_df, featurize, _FEATURES_SCHEMA).drop("text")
        )
        doc_labels = sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
        y_true = doc_labels["label"].to_numpy()
        candidates = _select_candidate_features(sample_df, y_true, max_features)

    doc_ids = candidates["doc_ids"].combine_chunks()
    row_indices = pc.index_in(
        doc_ids.flatten(), doc_labels["doc_id"].combine_chunks()
    ).to_numpy()
    rows_by_feature = np.split(row_indices, doc_ids.offsets.to_numpy()[1:])[:-1]
    intercept, coefficients = fit_lasso_logistic(
        rows_by_feature, y_true, penalty, nonnegative=True
    )

    selected_features = candidates.filter(coefficients > 0)
    terms = selected_features["term"].combine_chunks().dictionary_encode()
    weights = np.zeros((len(terms.dictionary), 2))
    weights[terms.indices.to_numpy(), selected_features["frequent"].to_numpy()] = (
        coefficients[coefficients > 0]
    )
    return ToxicityModel(char_model, terms.dictionary, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored`` (the most likely original ``text``) and ``score`` (toxicity probability).

    Null text is treated as empty. All rows are kept, including duplicates, and empty input gives
    empty output. Existing columns with the same names are replaced. Each text is deobfuscated in a
    single task regardless of length; fully letter-spaced text takes about 5 microseconds and 400
    bytes per character.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def restore_and_score(texts: pa.Array) -> BatchColumns:
        restored_texts = broadcast_model.value.characters.restore(texts)
        return {
            "restored": restored_texts,
            "score": broadcast_model.value.score(restored_texts),
        }

    return with_text_columns(
        documents, restore_and_score, "restored string, score double"
    )


def _select_candidate_features(
    sample_df: DataFrame, y_true: np.ndarray, max_features: int
) -> pa.Table:
    """Return features overrepresented in the sample's toxic documents, with their ``doc_ids``."""
    n_toxic = int(y_true.sum())
    n_clean = int((y_true == 0).sum())
    features_df = sample_df.select("doc_id", "label", inline("features"))
    feature_key = ["term", "frequent"]
    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    candidates_df = (
        features_df.groupBy(*feature_key)
        .agg(F.sum("label").alias("toxic"), count("*").alias("uses"))
        .filter(toxic_count >= MIN_TOXIC_DOCUMENTS)
        .filter(toxic_count * (n_clean + 1) >= MIN_LIFT * (clean_count + 1) * n_toxic)
        .orderBy(toxic_count.desc(), *feature_key)
        .limit(max_features)
    )
    return (
        features_df.join(
            materialize(candidates_df.select(*feature_key)), feature_key, "left_semi"
        )
        .groupBy(*feature_key)
        .agg(sort_array(collect_list("doc_id")).alias("doc_ids"))
        .toArrow()
        .sort_by([(name, "ascending") for name in feature_key])
    )


def _expand_terms(words: TokenizedTexts) -> pa.Array:
    """Return the distinct words, then their stems of each length (null if a word is too short)."""
    lengths = pc.utf8_length(words.distinct)
    terms = [words.distinct]
    for stem_length in STEM_CHARS:
        eligible_words = pc.if_else(
            pc.greater_equal(lengths, stem_length), words.distinct, None
        )
        stems = pc.utf8_slice_codeunits(eligible_words, 0, stem_length)
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
    return pa.concat_arrays(terms)


def _extract_features(
    words: TokenizedTexts, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and ``frequent`` flag of every feature, ordered by text.

    ``term_ids`` has one entry per term from ``_expand_terms``. Terms with a null id are skipped.
    """
    word_term_ids = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_CHARS), -1)[:, words.codes]
    )
    pair_keys, counts = np.unique(
        (words.owners << 32 | word_term_ids)[word_term_ids >= 0], return_counts=True
    )
    is_frequent = (counts > 1) & (
        counts * WORDS_PER_FREQUENT_USE >= words.counts[pair_keys >> 32]
    )
    pair_keys = np.repeat(pair_keys, 1 + is_frequent)
    return (
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        concat_ranges(0, 1 + is_frequent).astype(np.int32),
    )
