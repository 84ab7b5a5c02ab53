"""An exact similarity join on the Jaccard index of character trigrams.

Prefix filtering sorts each name's trigrams by ascending frequency. Similar names must share a
trigram early in both lists, so common trigrams do not pair unrelated names (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). A small bitmap per name then prunes most
remaining pairs during the join (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations", 2017). Both filters only drop pairs that cannot reach the threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.functions.parsing import ColumnOrName
from chartloom.operators.frames import (
    with_columns_evaluated_once,
    repartition_for_fanout,
)
from chartloom.operators.joins import lookup_join

_BITMAP_COLUMNS = [f"_bits{word}" for word in range(4)]


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (sequences of three code points) in ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_names(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all (``query``, ``candidate``, ``similarity``) matches at or above ``threshold``.

    Both inputs must have a ``name`` column and are read more than once. Names are deduplicated.
    """
    queries, candidates = (
        repartition_for_fanout(df.select("name"), "name").distinct()
        for df in (queries, candidates)
    )
    frequencies = (
        candidates.select(explode(trigrams("name")).alias("_gram"))
        .groupBy("_gram")
        .agg(count("*").alias("_frequency"))
    )
    candidate_prefixes = _get_prefix_trigrams(
        candidates, frequencies, threshold
    ).withColumnRenamed("name", "candidate")
    query_prefixes = _get_prefix_trigrams(
        queries, frequencies, threshold
    ).withColumnsRenamed(
        {
            "name": "query",
            **{name: f"_query{name}" for name in ("_size", "_rest", *_BITMAP_COLUMNS)},
        }
    )
    total_size = col("_size") + col("_query_size")
    # Each differing bitmap bit implies a trigram found in only one of the names. The overlap is
    # also bounded by the trigrams remaining in each list, starting at the first shared trigram.
    hamming_distance = sum(
        bit_count(col(word).bitwiseXOR(col(f"_query{word}")))
        for word in _BITMAP_COLUMNS
    )
    max_overlap = least(
        "_rest", "_query_rest", shiftright(total_size - hamming_distance, 1)
    )
    pairs = (
        lookup_join(candidate_prefixes, query_prefixes, ["_gram"], "inner")
        .filter(_meets_threshold(max_overlap, total_size - max_overlap, threshold))
        .groupBy("query", "candidate")
        .agg(F.max(total_size).alias("_sizes"))
    )
    # Searching the candidate for the query's trigrams is much cheaper than tokenizing it again.
    query_grams = queries.select(
        col("name").alias("query"), trigrams("name").alias("_grams")
    )
    overlap = size(F.filter("_grams", lambda gram: col("candidate").contains(gram)))
    overlap_counts = lookup_join(pairs, query_grams, ["query"]).select(
        *pairs.columns, overlap.alias("_shared")
    )
    similarity = col("_shared") / (col("_sizes") - col("_shared"))
    return (
        with_columns_evaluated_once(overlap_counts, "_shared")
        .filter(similarity >= float(threshold))
        .select("query", "candidate", similarity.alias("similarity"))
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` with integers, so boundary cases are exact."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _get_prefix_trigrams(
    names: DataFrame, frequencies: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each name's prefix-filter trigrams, with the count remaining from each position."""
    grams = names.select("name", explode(trigrams("name")).alias("_gram")).withColumn(
        "_bit", pmod(F.hash("_gram"), lit(64 * len(_BITMAP_COLUMNS)))
    )
    sorted_grams = sort_array(collect_list(struct(null_to_zero("_frequency"), "_gram")))
    bitmap = (
        expr(f"bit_or(IF(_bit DIV 64 = {word_index}, 1L << _bit % 64, 0L))").alias(name)
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        lookup_join(grams, frequencies, ["_gram"])
        .groupBy("name")
        .agg(sorted_grams["_gram"].alias("_grams"), count("*").alias("_size"), *bitmap)
        .select(
            "name",
            "_size",
            *_BITMAP_COLUMNS,
            posexplode("_grams").alias("_place", "_gram"),
        )
        .withColumn("_rest", col("_size") - col("_place"))
        .filter(_meets_threshold(col("_rest"), col("_size"), threshold))
        .drop("_place")
    )
