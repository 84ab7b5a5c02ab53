"""Test token alignment against a pairwise comparison of byte ranges. All texts are synthetic."""

import os
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm.byte_tokenizers import SpacePrefixedTexts, byte_tokenizer
from chartloom.llm.jobs import ALIGNED_TOKENIZER_FILES, tokenizer_alignment
from chartloom.llm.token_alignment import Alignment, align_tokens, with_link_counts
from tests.llm.support import create_documents_df, prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "<|endoftext|><s></s><unk> <0x41>",
    "😀 한국어\x00\r\n\n é  x ",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(n % 9, 40, lang) for n, lang in enumerate(["aa", "bb", "cc"] * 4)),
]
FRAGMENTS = [*"  \n\t\r.,'\xa0 　\x85\x1c▁é한😀", "the", "Ab", "'s", "42", "</s>"]


def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZER_FILES
    ]


@cache
def plain_tokenizers() -> tuple:
    a = Tokenizer.from_file(files()[0])
    b = SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    return a, b


@cache
def our_tokenizers() -> tuple:
    return tuple(byte_tokenizer(Path(file).read_bytes()) for file in files())


def reference_alignment(text: str | None) -> dict:
    a, b = plain_tokenizers()
    a_ids, b_ids = [], []
    if text and "▁" not in text:
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(
            text
        )
    a_ends = list(accumulate(len(a.id_to_token(token)) for token in a_ids))
    pieces = (re.sub("^<0x..>$|▁", " ", b.id_to_piece(token)) for token in b_ids)
    b_ends = list(accumulate(len(piece.encode()) for piece in pieces))
    groups = [
        (n + 1, b_ends.index(end) + 1) for n, end in enumerate(a_ends) if end in b_ends
    ]
    links = [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if a_start < b_end and b_start < a_end
    ]
    notation = ";".join(
        "|".join(",".join(map(str, ids)) for ids in (a_ids[i:a_end], b_ids[j:b_end]))
        for (i, j), (a_end, b_end) in pairwise([(0, 0), *groups])
    )
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "groups": groups,
        "links": links,
        "notation": notation,
    }


def reference_report(texts: list) -> list[tuple]:
    aligned_docs = [reference_alignment(text) for text in texts]
    id_pairs = [
        [(doc["a_ids"][i], doc["b_ids"][j]) for i, j in doc["links"]]
        for doc in aligned_docs
    ]
    counts = Counter(pair for pairs in id_pairs for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *(len(doc[name]) for name in ("a_ids", "b_ids", "groups", "links")),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            doc["notation"] and sha256(doc["notation"].encode()).hexdigest(),
        )
        for doc, pairs in zip(aligned_docs, id_pairs)
    ]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
@settings(deadline=None, max_examples=500)
def test_alignment_matches_reference_for_arbitrary_texts(texts):
    alignment = Alignment.of(pa.array(texts, pa.string()), *our_tokenizers())
    for index, text in enumerate(texts):
        for name, expected in reference_alignment(text).items():
            actual = getattr(alignment, name)()[index].as_py()
            if name in ("groups", "links"):
                actual = [tuple(pair.values()) for pair in actual]
            assert actual == expected, name


def test_encoding_by_part_matches_full_text_encoding(monkeypatch):
    texts = SpacePrefixedTexts(pa.array(TEXTS[2:]))
    for tokenizer in our_tokenizers():
        assert tokenizer.by_part
        by_part = [values.tolist() for values in tokenizer.encode(texts)]
        monkeypatch.setattr(tokenizer, "by_part", False)
        assert [values.tolist() for values in tokenizer.encode(texts)] == by_part


def test_align_tokens_adds_ids_groups_and_links(spark):
    df = create_documents_df(spark, TEXTS).withColumnRenamed("score", "LINKS")
    aligned_df = align_tokens(df, *files()).orderBy("doc_id")
    columns = ("a_ids", "b_ids", "groups", "links")
    expected = [
        tuple(reference_alignment(text)[name] for name in columns) for text in TEXTS
    ]
    assert aligned_df.select(*columns).collect() == expected


def test_report_matches_reference(spark, corpus_of):
    report_df = tokenizer_alignment(spark, corpus_of(documents=list(enumerate(TEXTS))))
    assert [row[1:] for row in sorted(report_df.collect())] == reference_report(TEXTS)


@pytest.mark.parametrize("max_broadcast", [0, 25])
def test_link_counts_match_reference_above_broadcast_limit(
    spark, as_if_large, max_broadcast
):
    aligned_df = align_tokens(
        create_documents_df(spark, TEXTS), *files(), columns=["id_pairs"]
    )
    counts_df = with_link_counts(aligned_df, max_broadcast).orderBy("doc_id")
    expected = [row[4:6] for row in reference_report(TEXTS)]
    assert counts_df.select("n_best", "count_sum").collect() == expected
