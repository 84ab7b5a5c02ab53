"""Test the filtered join against a brute-force comparison of all blocks and license templates."""

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import duckdb
import pytest

from chartloom.llm import licenses
from chartloom.llm.__main__ import main
from chartloom.llm.jobs import license_labels
from chartloom.llm.license_notices import NOTICES
from chartloom.llm.licenses import find_licenses
from chartloom.llm.sql import LICENSE_LABELS
from tests.llm.support import collect_by_doc_id, create_documents_df, prose
from tests.support import collect_row_counts

TEMPLATE_SCHEMA = "label string, text string"


def reference_notices(
    words: list[str], templates: list[tuple], threshold: Fraction
) -> list[tuple]:
    matches = set()
    for label, template in templates:
        template_bigrams, stride = set(pairwise(template)), 16
        while stride < len(template):
            stride *= 2
        for start in range(0, len(words), stride):
            bigrams = list(pairwise(words))[start : start + 2 * stride]
            if (
                containment := Fraction(
                    len(template_bigrams.intersection(bigrams)), len(template_bigrams)
                )
            ) >= threshold:
                positions = [
                    start + n
                    for n, bigram in enumerate(bigrams)
                    if bigram in template_bigrams
                ]
                matches.add(
                    (positions[0], positions[-1] + 2, label, float(containment))
                )
    return sorted(matches)


@pytest.mark.parametrize(
    ("threshold", "plan"), [("0.7", "as_if_skewed"), ("0.35", "spark")]
)
def test_filtered_join_matches_brute_force(spark, request, threshold, plan):
    request.getfixturevalue(plan)
    rng = Random(threshold)
    vocabulary = list("abcdefghijkl")
    sizes = (2, 3, 6, 11, 16, 17, 21, 40, 70)
    templates = [(f"t{size % 7}", rng.choices(vocabulary, k=size)) for size in sizes]
    texts = []
    for _ in range(60):
        noisy_copy = [w for w in rng.choice(templates)[1] if rng.random() < 0.9]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.randrange(70)) for _ in range(2)
        )
        texts.append(prefix + noisy_copy + suffix)

    invalid_rows = [(None, "a b"), ("none", None), ("one", "a")]
    rows = [
        (label, " ".join(template)) for label, template in templates * 2
    ] + invalid_rows
    documents_df = create_documents_df(spark, map(" ".join, texts))
    result_df = find_licenses(
        documents_df, spark.createDataFrame(rows, TEMPLATE_SCHEMA), float(threshold)
    )
    expected = [
        reference_notices(text, templates, Fraction(threshold)) for text in texts
    ]
    assert collect_by_doc_id(result_df, "notices") == expected
    assert sum(map(len, expected)) > 60


def test_common_tokens_do_not_generate_candidates(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = licenses._candidates

    def candidates_spy(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(licenses, "_candidates", candidates_spy)
    # Each filler document shares four common bigrams with the two templates, but no rare ones.
    templates_df = spark.createDataFrame(
        [("x", "a b c x y"), ("z", "d e f z w")], TEMPLATE_SCHEMA
    )
    result_df = find_licenses(
        create_documents_df(spark, ["a b c x y", *["a b c d e f"] * 50]), templates_df
    )
    assert collect_by_doc_id(result_df, "score") == [1.0] + [0.0] * 50
    assert candidate_dfs[0].count() == 1


def test_detects_license_mentions_and_edited_notices(spark, corpus_of):
    mit_notice = next(text for _, text in NOTICES if "free of charge" in text)
    notice_comment = re.sub(
        r"\s+", "\n * ", mit_notice.upper().replace("ANY PERSON", "ANYONE")
    )
    expected_by_text = {
        "Is the MIT-License, or the apache_license, a General Public\nLicense? mit license": (
            (14, 4, 2, 12, "apache,gpl,mit", "apache,gpl,mit", 0.5)
        ),
        "submit license, MİT license, mit\xa0license, mit licenses": (
            7,
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1.0),
        "GNU Lesser General Public License": (5, 1, 2, 2, "gpl", "gpl,lgpl", 1.0),
        f"{prose(1, 61)} {notice_comment}": (109, 0, None, None, "", "mit", 43 / 46),
        "reserved rights, all of them": (5, 0, None, None, "", "", 0),
        None: (0, 0, None, None, "", "", 0),
    }
    result_df = license_labels(
        spark, corpus_of(documents=list(enumerate(expected_by_text)))
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(
        expected_by_text.values()
    )


def test_locates_full_license_in_long_documents(spark):
    rng = Random(3)
    vocabulary = [f"w{n}" for n in range(300)]
    # Synthetic license, sized to match the longest real licenses.
    template = rng.choices(vocabulary, k=6000)
    texts = []
    for keep_probability in (1.0, 0.93, 0.85):
        noisy_copy = [word for word in template if rng.random() < keep_probability]
        texts.append(
            rng.choices(vocabulary, k=7000)
            + noisy_copy
            + rng.choices(vocabulary, k=5000)
        )
    templates_df = spark.createDataFrame(
        [("long", " ".join(template))], TEMPLATE_SCHEMA
    )
    result_df = find_licenses(
        create_documents_df(spark, map(" ".join, texts)), templates_df
    )
    expected = [
        reference_notices(text, [("long", template)], Fraction("0.8")) for text in texts
    ]
    assert collect_by_doc_id(result_df, "notices") == expected
    assert list(map(bool, expected)) == [True, True, False]


def test_template_directory_adds_custom_labels(spark, corpus_of, tmp_path):
    # Synthetic license templates.
    files = {
        "Own-1.0+.TXT": "Copy this\r\nfreely on Sundays",
        "house rules": "Ask before you copy",
    }
    (tmp_path / "templates").mkdir()
    for name, text in {**files, "empty.txt": ""}.items():
        (tmp_path / "templates" / name).write_text(text)
    texts = [
        "copy this freely on sundays",
        "All rights reserved: ask before you copy!",
        "copy",
    ]
    source = corpus_of(documents=list(enumerate(texts)))
    target = str(tmp_path / "labels")
    cli_args = [
        "--source",
        source,
        "--target",
        target,
        "--templates",
        str(tmp_path / "templates"),
    ]
    main(["license_labels", *cli_args])
    actual = collect_by_doc_id(spark.read.parquet(target), "labels")
    assert actual == ["own-1.0+", "all-rights-reserved,house rules", ""]


def test_license_labels_match_reference_sql(spark, sample_source):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_source}/documents.parquet'"
        )
        expected = conn.sql(LICENSE_LABELS).fetchall()
    assert collect_row_counts(license_labels(spark, sample_source)) == Counter(expected)
    assert any(row[5] != row[6] for row in expected)
