"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of first turns.  All conversations that begin with it are its members, so a model
needs to read its last turn once instead of once per member.  Turns are compared by a hash of their role and
text.  The prefix of each row is the exclusive-or of the hashes of its turns and their places, a running value
that needs no tree: nodes are groups of equal prefixes.  Totals over subtrees come from :mod:`contraction`.

Defined results: a missing role or text equals an empty one; a missing turn number comes first; equal turn numbers are
ordered by content, and repeated rows are turns of their own; rows without a conversation are left out; no
conversations, no nodes.  A conversation of any length, or a turn that any number of conversations share, is spread
over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.contraction import subtree_sums
from fleetcrumbs.llm.texts import whole_text, word_count
from fleetcrumbs.operators.ordered import in_ranges, with_row_number, with_running
from fleetcrumbs.session import staged

# Turns of one conversation that a task scans at once.
PIECE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per node; ``endings``: the ``node`` at which each conversation (``conv``) ends."""

    nodes: DataFrame
    endings: DataFrame


def numbered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """Every turn as ``conv``, its ``position`` in the conversation from 1, its ``content`` hash and its ``words``."""
    said = whole_text(turns[f"`{role}`"])
    read = turns.select(turns[f"`{conversation}`"].alias("conv"), turns[f"`{turn}`"].alias("turn"),
                        F.md5(F.concat(F.octet_length(said).cast("string"), F.lit(":"), said,
                                       whole_text(turns[f"`{text}`"]))).alias("content"),
                        word_count(turns[f"`{text}`"]).alias("words")).where("conv IS NOT NULL")
    ranged = in_ranges(staged(read, "turns"), ["conv", "turn", "content"])
    return with_row_number(ranged, group=["conv"], piece=["range_no"], order=["turn", "content"], out="position") \
        .select("conv", "position", "content", "words")


def _prefixed(turns: DataFrame) -> DataFrame:
    """Turns with ``node``, the hash of all turns up to this one, and ``parent``, that of those before it."""
    halves = [F.xxhash64(F.lit(half), "content", "position") for half in (0, 1)]
    pieced = turns.withColumn("piece", F.floor(F.col("position") / PIECE))
    running = with_running(pieced, group=["conv"], piece=["piece"], order=["position"],
                           values={"high": halves[0], "low": halves[1]}, aggregate=F.bit_xor,
                           merge=lambda a, b: a.bitwiseXOR(b))
    before = [F.col(name).bitwiseXOR(half) for name, half in zip(("high", "low"), halves)]
    return running.select("conv", "position", "words", _node("high", "low").alias("node"), _node(*before).alias("parent"))


def _node(high: Column | str, low: Column | str) -> Column:
    return F.struct(F.col(high).alias("high") if isinstance(high, str) else high.alias("high"),
                    F.col(low).alias("low") if isinstance(low, str) else low.alias("low"))


def prefix_trie(turns: DataFrame, silent: DataFrame | None = None) -> PrefixTrie:
    """The trie of conversations whose turns are as :func:`numbered_turns` gives them.

    ``silent`` may name (as ``conv``) conversations that count as members of the root even if they have no turns.
    A node has its least member (``conv``) and ``depth``, which together name it too, ``parent_conv``, the least member of its
    parent, and the numbers of its members (``n_convs``), children (``n_children``), childless nodes in its
    subtree (``n_leaves``) and words in its subtree that members share with an earlier one (``saved_words``).
    """
    rows = staged(_prefixed(staged(turns, "turns")), "prefixes")
    last = rows.groupBy("conv").agg(F.max_by("node", "position").alias("node"))
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    if silent is not None:
        quiet = silent.select("conv").distinct().join(last, "conv", "left_anti").select("conv", root.alias("node"))
        last = last.unionByName(quiet)
    endings = staged(last, "endings")
    tops = endings.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<high:bigint,low:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv", "n_convs", F.lit(0).cast("long").alias("words"))
    nodes = staged(rows.groupBy("node", "parent").agg(
        F.max("position").alias("depth"), F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
        .unionByName(tops), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    family = staged(nodes.join(children, "node", "left").select(
        "node", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words")), "family")
    sums = subtree_sums(family, ["n_leaves", "saved_words"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    described = (nodes.join(family.select("node", "n_children"), "node").join(sums, "node").join(above, "parent", "left")
                 .select("node", "conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_words"))
    return PrefixTrie(described, endings)
