"""Line-first quality rules for documents.

Every line is judged by itself: unless it is long it must end like a sentence, and it must not consist of doubled marks or
symbols, must not be a row of navigation links and must not hold a boilerplate phrase.  Failing
lines are removed.  A document that loses too much of its text this way is rejected, as is one with too few
words or with mostly repeated phrases.  All rules are Spark column expressions over one row, so nothing is
shuffled and every document is judged whole.

Defined results: a missing or empty text has no words, fails and is not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.texts import SPACES, WORD, whole_text

SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
DOUBLED_MARKS = r"[!?]{2,}"
LINK_SEPARATORS = r"[|»›·•]"
# Phrases of notices and page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "licensed under", "released under the", "terms of use", "terms of service",
               "privacy policy", "cookie policy", "accept cookies", "enable javascript", "lorem ipsum")


def good_line(line: Column, max_symbols: float = 0.1, max_marks: float = 0.04, max_links: float = 0.04,
              prose_chars: int = 120) -> Column:
    """Whether a line reads like prose; the limits are shares of its characters.

    A line of ``prose_chars`` or more is too long for a heading or a link and may lack its sentence end.
    """
    length = F.length(line)
    symbols = length - F.length(F.translate(line, SYMBOLS, ""))
    return ((line.rlike(SENTENCE_END) | (length >= prose_chars))
            & (symbols <= max_symbols * length)
            & (F.regexp_count(line, F.lit(DOUBLED_MARKS)) <= F.greatest(max_marks * length, F.lit(1)))
            & (F.regexp_count(line, F.lit(LINK_SEPARATORS)) <= F.greatest(max_links * length, F.lit(1)))
            & ~line.rlike("(?i)" + "|".join(BOILERPLATE)))


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail."""
    return F.array_join(F.filter(F.split(whole_text(text), "\n", -1), lambda line: good_line(line)), "\n")


def _repeated_words(docs: DataFrame, width: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words inside a phrase of ``width`` words that the text holds twice or more.

    Phrases are sorted with their positions, so equal ones lie side by side: the cost stays near
    linear even for a long text made of repeats.
    """
    count = F.size("words") - (width - 1)
    columns = [F.slice("words", i + 1, F.greatest(count, F.lit(0))).alias(f"w{i}") for i in range(width)]
    at = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")).alias("at")
    phrases = docs.withColumn("phrases", F.sort_array(F.arrays_zip(*columns, at)))
    same = F.zip_with("phrases", F.slice("phrases", 2, F.greatest(F.size("phrases"), F.lit(1))), lambda a, b: F.when(
        F.struct(*[a[f"w{i}"] for i in range(width)]) == F.struct(*[b[f"w{i}"] for i in range(width)]),
        F.array(a["at"], b["at"])))
    starts = F.array_distinct(F.flatten(F.array_compact(same)))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (width - 1)))))
    return phrases.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("phrases")


def judge(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50,
          max_repeated: float = 0.5, max_lost: float = 0.4) -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``kept`` and the ``cleaned`` text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    """
    content = whole_text(docs[text])
    lines = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(WORD))
    counted = _repeated_words(docs.select(
        docs[id].alias("id"), content.alias("content"), F.regexp_extract_all(content, F.lit(WORD), 0).alias("words"),
        lines.alias("lines"), clean_lines(content).alias("cleaned")))
    n_words = F.size("words").cast("long")
    failed = (n_words < min_words) | (F.col("n_repeat_words") > max_repeated * n_words)
    kept = ~failed & (F.length("cleaned") >= (1 - max_lost) * F.length("content"))
    return counted.select(
        F.col("id").alias(id), n_words.alias("n_words"),
        F.length(F.translate("content", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("content") - F.length(F.translate("content", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"), "cleaned")
