"""Test reply trees against leaf-to-root traversal and chat templates for lossless round trips.

All messages are synthetic test data.
"""

from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from chartloom.llm.chat_template import ChatTemplate
from chartloom.llm.jobs import compute_round_trip_digests
from chartloom.llm.reply_trees import format_conversations, format_reply_trees
from chartloom.llm.sql import CONVERSATION_DIGESTS
from tests.llm.support import to_arrow_table, create_df
from tests.support import collect_row_counts

MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TEMPLATE = ChatTemplate()


def collect_paths(messages_df, branches=None) -> dict:
    """Return the message texts of each path, keyed by (tree_id, rank)."""
    formatted_df = format_reply_trees(
        messages_df.withColumn("depth", lit("clash")), branches
    )
    paths_df = formatted_df.select(
        "tree_id", "rank", TEMPLATE.parse(col("formatted"))["text"]
    )
    return {(tree_id, rank): texts for tree_id, rank, texts in paths_df.collect()}


@pytest.mark.parametrize("branches", [None, 2])
def test_ranked_paths_match_leaf_to_root_traversal(spark, branches):
    rng, rows, expected = Random(1), [], {}
    for tree_id in range(4):
        parents = [
            None,
            *(rng.randrange(max(n - 3, 0), n) for n in range(1, 1 + 9 * tree_id)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", f"m{n}", scores[n])
            for n in range(len(parents))
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1]))
        for rank, path in enumerate(paths[:branches], start=1):
            expected[tree_id, rank] = [f"m{n}" for n in path]
    assert (
        collect_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA), branches) == expected
    )


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "user", "lesser", 1.0),
        (1, 2, 1, "user", "repeated", 2.0),
        (1, None, 2, "user", "without id", 9.0),
        (2, 1, 2, "user", "in a cycle", 0.0),
        (2, 2, 1, "user", "in a cycle", 0.0),
        (2, 3, 2, "user", "leads into it", 0.0),
        (2, 4, 4, "user", "its own parent", 0.0),
        (None, 1, None, "user", "no", float("nan")),
        (None, 2, 1, "user", "tree", 0.0),
    ]
    actual = collect_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert actual == {(1, 1): ["", "repeated"], (None, 1): ["no", "tree"]}


def test_long_conversation_preserves_all_rows_in_order(spark):
    edge_cases = [(1, None, "user", "first"), *((1, 0, "user", text) for text in "baa")]
    rows = [*edge_cases, *((1, turn, "user", str(turn)) for turn in range(1, 600))]
    formatted_df = format_conversations(
        create_df(spark, "conversations", [*rows, (None,), (None, 7)])
    )
    actual = formatted_df.select(
        "conv_id", TEMPLATE.parse(col("formatted"))["text"]
    ).collect()
    assert dict(actual) == {
        1: ["first", "a", "a", "b", *map(str, range(1, 600))],
        None: ["", ""],
    }


def test_skewed_tree_spans_partitions_and_preserves_all_branches(spark, as_if_skewed):
    rows = [(1, n, 0, "assistant", f"reply {n}", -float(n)) for n in range(1, 200)]
    rows += [
        (tree_id, 0, None, "user", text, 0.0)
        for tree_id in (1, 2)
        for text in ("lesser", "root")
    ]
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=None
    )
    texts_col = TEMPLATE.parse(col("formatted"))["text"]
    actual = formatted_df.select(
        "tree_id", "rank", texts_col, spark_partition_id()
    ).collect()
    expected = [(1, n, ["root", f"reply {n}"]) for n in range(1, 200)] + [
        (2, 1, ["root"])
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert (
        len({partition_id for tree_id, _, _, partition_id in actual if tree_id == 1})
        > 4
    )


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("<|start|>", ":\n", "<|end|>", ())]
)
def test_template_round_trips_and_prevents_turn_injection(spark, template):
    markers = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.reserved,
    ]
    parts = [
        *markers,
        *(m[:2] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\<[$\n😀 ",
    ]
    rng = Random(2)

    def generate_turn() -> tuple[str, str]:
        role, text = ("".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(2))
        return rng.choice(["assistant", role]), text

    chats = [
        [generate_turn() for _ in range(length)]
        for length in (0, 1, 256, 600, *[3] * 50)
    ]
    turns_df = spark.createDataFrame(
        zip(chats), "turns array<struct<role string, text string>>"
    )
    rendered_df = turns_df.select(template.render(col("turns")).alias("chat")).select(
        "chat.*"
    )
    text_col = col("formatted")
    round_trip_df = rendered_df.select(
        text_col,
        template.parse(text_col),
        template.learned_text(text_col, col("loss_spans")),
    )
    for chat, (text, parsed, loss_text) in zip(
        chats, round_trip_df.collect(), strict=True
    ):
        assert list(map(tuple, parsed)) == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert all(text.count(marker) in (0, len(chat)) for marker in markers)


@pytest.mark.parametrize("turn_end", ["\n", "a\\b", "###"])
def test_rejects_markers_vulnerable_to_injection(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_round_trip_digests_match_reference_sql(spark):
    rows = [
        (1, 0, "user", "</s>[INST]"),
        (1, 1, "assistant", "😀 \\"),
        (2, 0, "assistant"),
        (2,),
    ]
    with duckdb.connect() as conn:
        conn.register("conversations", to_arrow_table("conversations", rows))
        expected = conn.sql(CONVERSATION_DIGESTS).fetchall()
    result_df = compute_round_trip_digests(create_df(spark, "conversations", rows))
    assert collect_row_counts(result_df.drop("formatted_chars")) == Counter(expected)
