"""Remove passages that repeat across documents, by windows of three lines or more.

Every window of consecutive lines is hashed. A hash that occurs more than once
is a repeated passage: its first occurrence stays, and the lines that later ones
cover are removed. Windows overlap, so a long passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yoydash.sources.sinks import stage

WINDOW = 3

#: Words a passage has at least. Ordinary phrases, which many texts share by chance, are shorter. A copied stretch of 50
#: words mostly has this many in whole lines, even if it begins and ends within a line.
MIN_WORDS = 15

#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"

#: A line ends at a line break or after punctuation, and owns the white space that follows. Group 1 is its wording.
LINE = r"(?s)(?!\z)([^\r\n.!?,;:]*+.*?(?:(?=[\r\n]|\z)|[.!?,;:](?= )))\s*+"


def split_lines(text: Column, group: int = 0) -> Column:
    """The lines of ``text``, which joined again give the whole text; with ``group`` 1 only their wording.

    Where a line ends depends on nothing before it, so a passage has the same
    lines wherever it stands.
    """
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(group))


def count_words(lines: Column, text: Column) -> Column:
    """Words of each line by the spaces between them, or one for two letters of a script without spaces; at least one."""
    def spaces(line):
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))

    def unspaced(line):
        return F.greatest(F.floor(F.regexp_count(line, F.lit(UNSPACED)) / 2).cast("int"), F.lit(1))

    # Most texts have no such letters, which one look at the whole text tells, or its length if it is plain ASCII.
    return (F.when((F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED), F.transform(lines, lambda line: spaces(line) + unspaced(line)))
            .otherwise(F.transform(lines, lambda line: spaces(line) + 1)))


def with_window_sizes(lines: DataFrame, min_words: int) -> DataFrame:
    """One row per line, its number in ``at``: how many lines make a window from it (``shortest``) and from the next line (``next``).

    A window has three lines, and as many more as ``min_words`` takes; a text
    of fewer lines is one window. The sizes are null if the text ends before.
    """
    keep, at, length = ["dup_id", "hashes", "words", "at"], F.col("at"), F.size("words")
    word = lambda i: F.coalesce(F.get("words", at + i), F.lit(0))
    # Not ``explode``: Spark would split the texts once more to filter out those without lines.
    rows = (lines.select(*keep[:3], F.explode_outer(F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)))).alias("at"))
            .select(*keep, word(0).alias("first"), sum((word(i) for i in range(1, WINDOW)), word(0)).alias("total"),
                    F.lit(WINDOW).alias("shortest"), F.lit(WINDOW).alias("next")))
    # One small step for each further line: Java compiles those, but not one long expression. Every line has a word, so
    # ``min_words`` lines are always enough.
    most = max(WINDOW, min_words)
    for taken in range(WINDOW, most):
        longer = F.col("total") + word(taken)
        rows = rows.select(*keep, "first", longer.alias("total"), (F.col("shortest") + (F.col("total") < min_words).cast("int")).alias("shortest"),
                           (F.col("next") + (longer - F.col("first") < min_words).cast("int")).alias("next"))
    fits = lambda start, words: (start + F.least(F.lit(WINDOW), length) <= length) & (words >= min_words)
    return rows.select("dup_id", "hashes", "at", F.when(fits(at, F.col("total")), F.least("shortest", length)).alias("shortest"),
                       F.when(fits(at + 1, F.col("total") + word(most) - F.col("first")), F.col("next")).otherwise(length - at).alias("next"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``dup_id`` with the ``hashes`` of its lines and the number of their ``words``."""
    return (docs.select(F.col("doc_id").alias("dup_id"), "text", F.transform(split_lines(F.col("text"), 1), lambda line: F.trim(line)).alias("lines"))
            .select("dup_id", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                    count_words(F.col("lines"), F.col("text")).alias("words")))


def line_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """All windows: ``dup_id``, the first line ``at``, the number of lines ``size`` and the hash ``passage``.

    A window starts at each line and one ends at each line, as short as they
    can be, so that together they cover a passage up to both its ends.
    """
    hashes = [F.when(F.col("size") > i, F.get("hashes", F.col("at") + i)) for i in range(max(WINDOW, min_words))]
    # An outer explode for the same reason as above.
    return (with_window_sizes(lines, min_words)
            .select("dup_id", "hashes", "at", F.explode_outer(F.sequence("shortest", F.greatest("shortest", "next"))).alias("size"))
            .where("size IS NOT NULL")
            .select("dup_id", "at", "size", F.xxhash64("size", *hashes).alias("passage")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove: ``dup_id`` and ``covered``, the sorted line numbers from 0.

    Fewer than ``min_words`` words say too little to be a passage and never count as repeated.
    """
    # Texts are split once. Counting needs nothing but the hashes, and combines before the shuffle, however common a
    # passage is. Each step is written down: the next one reads plain files, so that Spark can split a common passage,
    # and the shuffles of all windows are gone from the disks before those of the texts begin.
    steps = []

    def written(step: DataFrame, label: str) -> DataFrame:
        copy, discard = stage(step, label)
        steps.append(discard)
        return copy

    try:
        windows = written(line_windows(hashed_lines(docs), min_words), "windows")
        repeated = written(windows.groupBy("passage").count().where("count > 1").select("passage"), "repeated")
        held = written(windows.join(repeated, "passage", "left_semi"), "held")
        first = written(held.groupBy("passage").agg(F.min(F.struct("dup_id", "at")).alias("first")), "first")
        later = held.join(first, "passage").where(F.struct("dup_id", "at") != F.col("first"))
        covered = F.flatten(F.transform(F.collect_set(F.struct("at", "size")), lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1)))
        return stage(later.groupBy("dup_id").agg(F.array_sort(F.array_distinct(covered)).alias("covered")), "covered")[0]
    finally:
        for discard in steps:
            discard()


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of ``removed_lines``.

    "First" goes by ``doc_id``, then by place in the text. Each distinct line
    stays at least once; a passage that overlaps its own repetition shrinks to
    its first line. Texts shorter than three lines count as one window. A text
    repeated as a whole becomes empty; its row stays. Null and empty texts are
    unchanged, and so are the other columns, but for ``n_chars``, which follows
    the text. Rows that share a ``doc_id`` are read as one document.
    """
    repeats = repeated_lines(docs, min_words)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(repeats, F.col("row.doc_id") == F.col("dup_id"), "left")

    def without_covered(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "")

    # An array of one makes the lines a variable, so that the text is split once.
    new_text = F.transform(F.array(split_lines(F.col("row.text"))), without_covered)[0]
    cut = joined.select("row", F.when(F.col("covered").isNotNull(), new_text).alias("new_text"), F.size("covered").alias("removed"))
    changed = {"text": F.coalesce("new_text", "row.text"), "n_chars": F.coalesce(F.length("new_text").cast("long"), "row.n_chars")} \
        if "n_chars" in docs.columns else {"text": F.coalesce("new_text", "row.text")}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
                      F.coalesce("removed", F.lit(0)).alias("removed_lines"))
