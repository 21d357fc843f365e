"""Compare versions of a text by invertible Bloom lookup sketches of its paragraphs.

A sketch is a table of cells in three parts. Every paragraph digest is added to
one cell of each part; a cell holds a count, the XOR of its digests and the XOR
of their check sums. Subtracting one version's sketch from another's cancels
what they share. A cell left with a single digest gives it away, and taking it
out of its other cells frees the next one, until all differing digests are
recovered. Documents whose digests stay entangled are tried again with twice
the cells.

Cells are rows. A document's rows stay in one partition, so building and
peeling are plain aggregates that need no further shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yoydash.sources.sinks import materialize

#: A paragraph: up to sixteen words of a line with the white space after them, or white space alone.
PARAGRAPH = r"(?:\S++[^\S\n]*+){1,16}+\n*+|\s++"

#: Cells of a fingerprint, and the fewest cells in each part of a sketch.
FINGERPRINT, NARROWEST = 4, 8

#: Passes over the cells; each takes digests out of one part.
PASSES = 6


def _cell(part: int, digest: Column, width: Column) -> Column:
    """The cell of a digest in one part; every part reads other bits of it."""
    return F.lit(part) * width + F.pmod(F.shiftrightunsigned(digest, 19 * part), width)


def _row(cell: Column, found: Column, n: Column, digests: Column, checks: Column) -> Column:
    return F.struct(cell.cast("long").alias("cell"), found.cast("long").alias("found"), n.cast("long").alias("n"),
                    digests.alias("digests"), checks.alias("checks"))


def _summed(rows: DataFrame) -> DataFrame:
    """Cells with what was added and taken out put together; empty ones go."""
    return (rows.groupBy("doc_id", "version", "width", "row.cell", "row.found")
            .agg(F.sum("row.n").alias("n"), F.bit_xor("row.digests").alias("digests"), F.bit_xor("row.checks").alias("checks"))
            .where((F.col("n") != 0) | (F.col("digests") != 0)))


def differing_paragraphs(sketched: DataFrame, versions: int, growth: int) -> DataFrame:
    """One row per document and version with ``changed`` digests, ``n_changed`` and whether some are still ``hidden``.

    ``sketched`` has ``doc_id`` and ``digests``, an array with the digests of
    the text and of its versions. Pairs without a difference have no row.
    """
    nothing = F.lit(0)
    size = lambda v: F.size(F.get("digests", v))
    widths = F.array(*[nothing] + [growth * (NARROWEST + size(F.lit(0)) + size(F.lit(v)))
                                   for v in range(1, versions + 1)])
    each = (sketched.repartition("doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", widths.alias("widths"), F.posexplode("digests").alias("side", "own"))
            .select("doc_id", "widths", "side", F.explode("own").alias("digest")))
    # The text's digests enter its sketch for every version, a version's own are subtracted from one.
    placed = each.select("doc_id", "widths", "side", "digest", F.explode(
        F.when(F.col("side") == 0, F.sequence(F.lit(1), F.lit(versions))).otherwise(F.array("side"))).alias("version"))
    placed = placed.withColumn("width", F.get("widths", F.col("version")))
    sign = F.when(F.col("side") == 0, 1).otherwise(-1)
    cells = _summed(placed.select("doc_id", "version", "width", F.explode(F.array(*[
        _row(_cell(part, F.col("digest"), F.col("width")), nothing, sign, F.col("digest"), F.xxhash64("digest"))
        for part in range(3)])).alias("row")))

    def take_out(cells: DataFrame, turn: int) -> DataFrame:
        # A digest has one cell in each part, so within a part none is taken out twice.
        part = turn % 3
        alone = ((F.abs("n") == 1) & (F.col("cell") >= 0) & (F.floor(F.col("cell") / F.col("width")) == part)
                 & (F.xxhash64("digests") == F.col("checks")))
        others = [_row(_cell(p, F.col("digests"), F.col("width")), nothing, -F.col("n"), F.col("digests"), F.col("checks"))
                  for p in range(3) if p != part]
        out = F.array(_row(F.lit(-1), F.col("digests"), F.col("n"), F.col("digests"), F.col("checks")), *others)
        same = F.array(_row(F.col("cell"), F.col("found"), F.col("n"), F.col("digests"), F.col("checks")))
        return _summed(cells.select("doc_id", "version", "width", F.explode(F.when(alone, out).otherwise(same)).alias("row")))

    found = F.when(F.col("cell") < 0, F.col("found"))
    return (reduce(take_out, range(PASSES), cells).groupBy("doc_id", "version")
            .agg(F.collect_list(found).alias("changed"), F.count(found).alias("n_changed"),
                 (F.count("*") > F.count(found)).alias("hidden")))


def compare_versions(docs: DataFrame, text: str, versions: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints of all versions of each document, and how each version differs from ``text``.

    Returns ``doc_id`` and the columns in ``keep``; ``fingerprint_<column>`` for
    ``text`` and every column in ``versions``: the number of paragraphs and a
    sketch of four cells in hex digits; and for every version ``near_<column>``,
    the share of paragraphs it has in common with ``text`` (0 to 1), and
    ``changed_<column>``, the digests of those that only one of the two has.

    Null texts are empty; two empty texts are alike (1). A paragraph repeated in
    a text counts once. Repeated rows give repeated results; rows that share a
    ``doc_id`` but not their texts are not told apart. An empty table gives an
    empty result.
    """
    names = [text, *versions]
    paragraphs = {f"_all_{i}": F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(PARAGRAPH), 0) for i, c in enumerate(names)}
    digests = {f"_own_{i}": F.array_distinct(F.transform(f"_all_{i}", lambda p: F.xxhash64(p))) for i in range(len(names))}
    xor = lambda own, cell: F.aggregate(F.filter(own, lambda d: F.pmod(d, F.lit(FINGERPRINT)) == cell), F.lit(0).cast("long"),
                                        lambda a, d: a.bitwiseXOR(d))
    prints = [F.concat(F.size(f"_all_{i}"), F.lit("-"), *[F.lower(F.lpad(F.hex(xor(f"_own_{i}", cell)), 16, "0"))
                                                         for cell in range(FINGERPRINT)]).alias(f"fingerprint_{c}")
              for i, c in enumerate(names)]
    sketched = materialize(docs.withColumns(paragraphs).withColumns(digests)
                           .select("doc_id", *keep, *prints, F.array(*digests).alias("digests")))
    results, todo, growth = [], sketched.select("doc_id", "digests"), 1
    while True:
        tried = materialize(differing_paragraphs(todo, len(versions), growth))
        results.append(tried.where("NOT hidden"))
        entangled = tried.where("hidden").select("doc_id").distinct()
        if entangled.isEmpty():
            break
        todo, growth = todo.join(entangled, "doc_id", "left_semi"), 2 * growth
    # A document tried again has a row for each try that resolved one of its versions.
    pairs = reduce(DataFrame.unionByName, results).groupBy(F.col("doc_id").alias("compared")).agg(
        *[F.max(F.when(F.col("version") == v, F.col(c))).alias(f"{c}_{v}") for v in range(1, len(names)) for c in ("changed", "n_changed")])
    size = lambda i: F.size(F.get("digests", F.lit(i)))
    near = lambda v: F.coalesce(1 - F.try_divide(F.coalesce(f"n_changed_{v}", F.lit(0)), size(0) + size(v)), F.lit(1.0))
    return (sketched.join(pairs, F.col("doc_id") == F.col("compared"), "left")
            .select("doc_id", *keep, *[f"fingerprint_{c}" for c in names],
                    *[near(v).alias(f"near_{c}") for v, c in enumerate(versions, 1)],
                    *[F.coalesce(f"changed_{v}", F.array().cast("array<long>")).alias(f"changed_{c}") for v, c in enumerate(versions, 1)]))
