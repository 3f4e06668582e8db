"""Exact duplicates: texts that are identical after lower-casing A to Z.

Documents are grouped by a 128-bit hash of their text *and* the text itself, so
Spark compares the bytes inside each hash group and a collision can never merge
two texts.  Copies combine on the map side before the shuffle, so a text that a
third of all rows share reaches the reducer as one row per map task.

Defined results: a missing text equals an empty one; a missing id loses to any
other; rows that repeat both id and text are one document, so a report gives
them one verdict while :func:`keep_one_copy` returns a single row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.texts import lower_ascii, whole_text
from fleetcrumbs.session import staged


def _keyed(docs: DataFrame, text: str, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """Each input row as a struct beside its normalised text and that text's hash."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       lower_ascii(whole_text(docs[text])).alias("content"))
    return rows.withColumn("hash", fingerprint(F.col("content")))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest",
                     fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the document of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    ``keep`` is ``"smallest"`` or ``"largest"``: which id of a group stays.  The hash
    groups are written once to the checkpoint folder; joining the documents
    with that table lets adaptive execution split a hash that very many
    documents share.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    keyed = _keyed(docs, text, fingerprint).select(F.col("row")[id].alias("id"), "content", "hash")
    by_text = keyed.groupBy("hash", "content").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    by_hash = staged(by_text.groupBy("hash").agg(
        best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count("*").alias("texts")), "text-groups")
    if by_hash.where("texts > 1").isEmpty():
        groups, same = by_hash.drop("texts"), ["hash"]
    else:  # two texts share a hash: tell them apart by their bytes
        groups, same = staged(by_text, "text-groups"), ["hash", "content"]
    members = keyed.select("id", "hash", F.sha2("content", 256).alias("text_sha256"),
                           *(["content"] if "content" in same else []))
    return members.join(groups, same).select(
        F.col("id").alias(id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest",
                  fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns unchanged.

    One aggregate does it all: the row that stays travels with its group, so texts
    are shuffled once and nothing is joined back.
    """
    row_id = F.col("row")[id]
    best, missing = {"smallest": (F.min_by, row_id.isNull()), "largest": (F.max_by, row_id.isNotNull())}[keep]
    order = F.struct(missing.alias("rank"), row_id.alias("id"), F.col("row")[text].alias("text"))
    kept = _keyed(docs, text, fingerprint).groupBy("hash", "content").agg(best("row", order).alias("row"))
    return kept.select("row.*")
