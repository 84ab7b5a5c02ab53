"""Convert reply trees into conversations by selecting the best root-to-leaf paths.

Paths are traversed by pointer jumping: each self-join doubles the path length, so a depth of a
million takes twenty passes. The passes carry only a score and a depth per message. Once the leaves
are ranked, the same passes are reused to find all ancestors of the selected leaves. Text is read
only after that, and is shuffled once unless its tree is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lag,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartloom.llm.bitmaps import prefilter_by_bitmap
from chartloom.llm.chat_template import ChatTemplate
from chartloom.llm.expressions import text_or_empty, expand_struct
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import detect_hot_keys, salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.operators.numbering import running_sum, sort_into_partitions
from chartloom.runtime.scratch import materialize

# For rank limits up to this threshold, Spark applies a window's top-k filter before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, template: ChatTemplate | None = None
) -> DataFrame:
    """Format the top ``branches`` paths of each tree, or all paths if ``branches`` is None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean message score, then by length (longest
    first), then by leaf id. Returns ``tree_id``, ``leaf_id``, ``rank``, ``score``, ``formatted``
    and ``loss_spans`` (see ``ChatTemplate.render``).

    A null role or text is treated as empty, a null or NaN score as 0, and null tree ids as one
    tree. A message whose parent is null or missing is a root. Messages that have a null id or lead
    into a cycle are dropped. Rows with the same id are deduplicated by keeping the highest score,
    with ties broken by the greatest parent, role and text. Empty input gives empty output. Each
    path becomes one row regardless of length, so it must fit in a single task.
    """

    def nullable_key(name: str) -> Column:
        message_id = col(name).cast(messages.schema["message_id"].dataType)
        return when(col(name).isNotNull(), _id(col("tree_id"), message_id))

    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    link = struct(
        score.alias("score"), nullable_key("parent_id").alias("parent")
    ).alias("link")
    rows = messages.filter(col("message_id").isNotNull()).select(
        nullable_key("message_id").alias("id"),
        struct(link, _turn_struct().alias("turn")).alias("content"),
    )
    links = (
        rows.groupBy("id")
        .agg(F.max("content.link").alias("link"))
        .select("id", "link.*")
    )
    best_turn = array(F.max("content")["turn"])
    return _format_branches(
        _select_best_paths(links, branches), rows, best_turn, template
    )


def format_conversations(
    conversations: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``) as linear conversations.

    Each turn replies to the previous one. Returns ``conv_id``, ``formatted`` and ``loss_spans``.
    All rows are kept: null turns sort first, and rows of the same turn are ordered by role, then
    text. A null role or text is treated as empty, null ids form one conversation, and other columns
    are ignored. Empty input gives empty output. Each conversation becomes one row regardless of
    length, so it must fit in a single task.
    """
    rows = conversations.select(
        _id(col("conv_id"), col("turn")).alias("id"), _turn_struct().alias("content")
    )
    parent = lag("id").over(Window.partitionBy("id.tree").orderBy("id.message"))
    links = (
        rows.select("id").distinct().withColumns({"score": lit(0.0), "parent": parent})
    )
    all_turns = sort_array(collect_list("content"))
    formatted = _format_branches(
        _select_best_paths(links, 1), rows, all_turns, template
    )
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def _id(tree_id: Column, message_id: Column) -> Column:
    """Build a null-safe composite join key: equal structs match even if a field is null."""
    return struct(tree_id.alias("tree"), message_id.alias("message"))


def _turn_struct() -> Column:
    return struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))


def _select_best_paths(links: DataFrame, branches: int | None) -> DataFrame:
    """Return ``branch``, ``id`` and ``depth`` for each message on the top-ranked paths.

    ``links`` has each message's ``id``, ``score`` and ``parent``.
    """
    links = materialize(links)
    passes = _run_pointer_jumping(links)
    leaves = _rank_leaves(_score_leaves(links, passes), branches)
    if branches is not None:
        leaves = leaves.filter(col("rank") <= branches)
    return materialize(_with_ancestors(leaves, passes))


def _run_pointer_jumping(links: DataFrame) -> list[DataFrame]:
    """Return the path segments computed by each pointer-jumping pass.

    Pass n holds the segment of up to 2 ** n messages ending at each message not yet resolved to a
    root. A segment has a ``depth``, a ``total`` score and a pointer ``above`` to the next ancestor,
    which is null once it starts at a root. If a pass resolves no segments, only cycles remain.
    """
    initial = links.select(
        "id",
        col("parent").alias("above"),
        lit(1).cast("bigint").alias("depth"),
        col("score").alias("total"),
    )
    passes = [initial]
    unresolved = initial.dropna(subset="above")
    previous_count = None
    while (unresolved_count := unresolved.count()) not in (0, previous_count):
        ancestors = (
            _rooted_paths(passes)
            .unionByName(unresolved)
            .select(
                col("id").alias("above"),
                struct("above", "depth", "total").alias("onward"),
            )
        )
        # Most trees are shallow; prefilter to avoid reshuffling them while the deep ones finish.
        ancestors = prefilter_by_bitmap(ancestors, unresolved, ["above"])
        extended = salted_lookup_join(
            unresolved, ancestors, ["above"], keys_like=unresolved
        ).select(
            "id",
            "onward.above",
            (col("depth") + zeroifnull("onward.depth")).alias("depth"),
            (col("total") + zeroifnull("onward.total")).alias("total"),
        )
        passes.append(materialize(extended))
        unresolved = passes[-1].dropna(subset="above")
        previous_count = unresolved_count
    return passes


def _rooted_paths(passes: list[DataFrame]) -> DataFrame:
    """Return the segments that start at a root; each comes from its message's last pass."""
    return union_all(passes).filter(col("above").isNull())


def _score_leaves(links: DataFrame, passes: list[DataFrame]) -> DataFrame:
    parent_ids = links.select(col("parent").alias("id")).dropna().distinct()
    leaves = lookup_join(_rooted_paths(passes), parent_ids, ["id"], "left_anti")
    return leaves.select("id", "depth", (col("total") / col("depth")).alias("score"))


def _rank_leaves(leaves: DataFrame, max_rank: int | None) -> DataFrame:
    """Add each leaf's ``rank`` in its tree without sending all leaves of a hot tree to one task."""
    rank_order = [desc("score"), desc("depth"), col("id.message")]
    leaves = leaves.withColumn("tree", struct("id.tree"))
    if max_rank is not None and max_rank <= int(
        leaves.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        rank = row_number().over(Window.partitionBy("tree").orderBy(*rank_order))
        return leaves.withColumn("rank", rank)
    ranked = running_sum(
        sort_into_partitions(leaves, ["tree", *rank_order]), "tree", lit(1), "rank"
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def _with_ancestors(leaves: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Return ``branch``, ``id`` and ``depth`` for every message on the paths to ``leaves``."""
    branch = struct(
        col("id.tree").alias("tree_id"),
        col("id.message").alias("leaf_id"),
        "rank",
        "score",
    )
    paths = leaves.select(branch.alias("branch"), "id", "depth")
    for pass_index, segments in reversed(list(enumerate(passes[:-1]))):
        endpoints = array(
            struct("id", "depth"),
            struct(
                col("above").alias("id"), (col("depth") - 2**pass_index).alias("depth")
            ),
        )
        jumps = segments.select("id", "above").dropna()
        paths = (
            lookup_join(paths, jumps, ["id"])
            .select("branch", inline(endpoints))
            .filter("depth > 0")
        )
    return paths


def _format_branches(
    paths: DataFrame, rows: DataFrame, turns_agg: Column, template: ChatTemplate | None
) -> DataFrame:
    """Render each branch. ``turns_agg`` aggregates the ``content`` of a message's rows into turns.

    The texts and paths of a regular tree are co-located in one partition. Hot trees are joined by
    message and then grouped by branch, so a task only has to hold individual paths of the tree.
    """
    tree_hash = xxhash64("id.tree")
    turns_agg = turns_agg.alias("said")
    hot_keys = detect_hot_keys(rows, tree_hash)
    is_hot = tree_hash.isin(*hot_keys)
    sorted_by_depth = sort_array(collect_list(struct("depth", "said")))
    turns = flatten(sorted_by_depth["said"]).alias("turns")

    path_positions = paths.select("id", struct("branch", "depth").alias("place"))
    branch_turns = (
        rows.unionByName(path_positions, allowMissingColumns=True)
        .filter(~is_hot)
        .withColumn("tree", tree_hash)
        .repartition("tree")
        .groupBy("tree", "id")
        .agg(turns_agg, collect_list("place").alias("places"))
        .select("tree", "said", inline("places"))
        .groupBy("tree", "branch")
        .agg(turns)
        .drop("tree")
    )
    if hot_keys:
        texts = rows.filter(is_hot).groupBy("id").agg(turns_agg)
        hot_paths = paths.filter(is_hot)
        joined = salted_lookup_join(hot_paths, texts, ["id"], keys_like=hot_paths)
        branch_turns = branch_turns.unionByName(joined.groupBy("branch").agg(turns))
    rendered = expand_struct(
        branch_turns, (template or ChatTemplate()).render(col("turns"))
    )
    return rendered.select("branch.*", "formatted", "loss_spans")
