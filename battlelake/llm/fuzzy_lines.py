"""Keep one of each group of equal or nearly equal lines across a corpus.

Lines are compared without case, punctuation and digits.  Two lines link when their edit similarity,
counted in words, reaches the threshold.  Each edit breaks at most four runs of four neighbouring words, so
linked lines share many of their runs.  Put in one order for all lines, the first runs of both then
have one in common: lines meet in the bucket of such a run, and no link is lost.  Runs of long words come
first, since few lines have them.  One occurrence of each connected group stays, the first by document id
and position.

A bucket's lines are first held against its smallest line alone.  Most of them prove similar to it and
need no comparison with each other; only lines that don't are then compared with the bucket's others.
So the work on a large group of near copies grows with its size, not with its square.

Everything runs as DataFrame expressions.  Equal lines collapse before the joins, so a line that a third
of all documents share costs one row.  Texts are cut into lines twice, to find
the distinct lines and to mark those that go, which takes less disk than a table of all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from battlelake.operators.components import connected_components
from battlelake.session import passing_tables, write_and_read


def normalise(text: Column) -> Column:
    """Lower case, without digits and punctuation; line breaks stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M} \n]+", "")


def word_runs(words: Column, similarity: float) -> Column:
    """Of a line's runs of four neighbouring words, those of which any similar line has at least one too.

    The runs at a line's ends are shorter, so ``n`` words have ``n`` runs.  With a share ``d`` of the words edited,
    all but ``4 * d * n`` runs survive, so one more than that are taken.  This holds for similarities from three quarters.
    """
    runs = F.transform(words, lambda word, place: F.concat_ws(" ", F.get(words, place - 1), word, F.get(words, place + 1), F.get(words, place + 2)))
    keys = F.transform(runs, lambda run: F.shiftleft(F.greatest(127 - F.length(run), F.lit(0)).cast("bigint"), 41).bitwiseOR(F.shiftrightunsigned(F.xxhash64(run), 23)))
    taken = F.floor(4 * (1 - similarity) * F.size(words) + 1e-9).cast("int") + 1
    return F.array_distinct(F.slice(F.sort_array(keys), F.lit(1), taken))


def as_letters(words: Column) -> Column:
    """One letter (UTF-16) per word, equal for equal words, so that an edit distance counts words."""
    codes = F.transform(words, lambda word: F.hex(F.lit(0x3400) + F.pmod(F.xxhash64(word), F.lit(27_000))))
    return F.unhex(F.array_join(codes, ""))


def verify(pairs: DataFrame, letters: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose edit similarity (1 less the words edited by those of the longer line) reaches ``similarity``.

    Each pair needs both lines' letters beside it.  Pairs are compared in portions of about as many as there are
    lines, so the letters take disk in proportion to the lines, however many pairs there are.
    """
    found = []
    with passing_tables(pairs.sparkSession) as keep:
        pairs = keep(pairs, "line-pairs")
        portions = pairs.count() // max(letters.count(), 1) + 1
        for portion in range(portions):
            some = pairs.where(F.pmod(F.xxhash64("a"), F.lit(portions)) == portion)
            both = (some.join(letters.select(F.col("line").alias("a"), F.col("letters").alias("left")), "a")
                    .join(letters.select(F.col("line").alias("b"), F.col("letters").alias("right")), "b"))
            budget = F.floor((1 - similarity) * F.greatest(F.length("left"), F.length("right")) / 2 + 1e-9).cast("int")
            # with a limit the edit distance is banded, and -1 beyond it
            near = both.withColumn("budget", budget).where("levenshtein(decode(left, 'UTF-16BE'), decode(right, 'UTF-16BE'), budget) >= 0")
            found.append(write_and_read(near.select(pairs.columns), "line-links"))
    return reduce(DataFrame.unionByName, found)


def _marked(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """``docs`` with the column ``__mark`` of ``marks``, which has one row per document id and text."""
    marks = marks.toDF("__id", "__text_key", "__mark")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(F.col(text_col)) == F.col("__text_key"))
    return docs.join(marks, same, how).drop("__id", "__text_key")


def _groups(distinct: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the distinct lines that link to others."""
    editable = F.size("words") * (1 - similarity) >= similarity - 1e-9
    lines = distinct.select("line", F.split("normal", " ").alias("words")).where(editable)
    with passing_tables(distinct.sparkSession) as keep:
        placed = lines.select("line", F.explode(word_runs(F.col("words"), similarity)).alias("key"))
        bucket = Window.partitionBy("key")
        placed = placed.withColumn("pivot", F.min("line").over(bucket)).withColumn("last", F.max("line").over(bucket))
        placed = keep(placed.where("pivot < last").drop("last"), "similar-lines")
        letters = keep(lines.select("line", as_letters(F.col("words")).alias("letters")), "line-letters")
        stars = placed.where("line != pivot").select(F.col("line").alias("a"), F.col("pivot").alias("b")).distinct()
        groups = connected_components(verify(stars, letters, similarity))

        component = F.coalesce("component", "line")
        sizes = letters.select("line", (F.length("letters") / 2).cast("int").alias("size"))
        known = placed.join(sizes, "line").join(groups.withColumnRenamed("node", "line"), "line", "left").select("key", "line", "size", "pivot", component.alias("component"))
        known = keep(known, "similar-lines")
        pivots = known.where("line = pivot").select("key", F.col("component").alias("main"))
        apart = known.join(pivots, "key").where("component != main").select(
            "key", F.col("line").alias("a"), F.col("size").alias("own_size"), F.col("component").alias("own"))
        near = (F.col("component") != F.col("own")) & (F.least("size", "own_size") >= similarity * F.greatest("size", "own_size") - 1e-9)
        others = apart.join(known, "key").where(near).select("a", F.col("line").alias("b"), "own", "component").distinct()
        # only the groups found so far take part in the second search, by their smallest line
        merged = write_and_read(connected_components(verify(others, letters, similarity), "own", "component").toDF("group", "merged"), "line-groups")
    return (groups.join(merged, groups["component"] == merged["group"], "left").select("node", F.coalesce("merged", "component").alias("component"))
            .unionByName(merged.toDF("node", "component")))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with ``text_col`` reduced to the lines that stay, and the new columns ``n_lines`` and ``n_removed``.

    All rows and other columns stay.  Blank lines, and lines without letters, always stay.  A
    null text stays null and has no lines.  Documents without an id come last in the choice of what stays;
    repeated rows are one document and keep the same lines.
    """
    text = F.col(text_col)
    keys = [F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key")]
    lines = docs.where(text.isNotNull()).select(*keys, F.posexplode(F.split(normalise(text), "\n")).alias("place", "raw"))
    lines = lines.select("id", "text_key", "place", F.trim("raw").alias("normal")).where("normal != ''")
    named = lines.select("*", F.xxhash64("normal").alias("hash"), F.xxhash64(F.lit(1), "normal").alias("check"))

    occurrence = F.struct(F.col("id").isNull().alias("last"), "id", "text_key", "place")
    distinct = named.groupBy("hash", "check").agg(F.min(occurrence).alias("first"), F.any_value("normal").alias("normal"))
    distinct = write_and_read(distinct.withColumn("line", F.monotonically_increasing_id()), "distinct-lines")
    groups = _groups(distinct, similarity)

    members = distinct.join(groups.withColumnRenamed("node", "line"), "line")
    leaders = distinct.join(groups.select(F.col("component").alias("line")).distinct(), "line").withColumn("component", F.col("line"))
    fuzzy = members.select("hash", "check", "first", "component").unionByName(leaders.select("hash", "check", "first", "component"))
    kept = fuzzy.groupBy("component").agg(F.min("first").alias("kept"))
    fuzzy = fuzzy.join(kept, "component").select("hash", "check", "kept")
    exact = named.drop("normal").join(distinct.select("hash", "check", "first"), ["hash", "check"]).join(fuzzy, ["hash", "check"], "left")
    gone = exact.where(occurrence != F.coalesce("kept", "first")).groupBy("id", "text_key").agg(F.collect_set("place").alias("gone"))

    marked = _marked(docs, gone, id_col, text_col, "left")
    raw, removed = F.split(text, "\n"), F.coalesce("__mark", F.array().cast("array<int>"))
    left = F.array_join(F.filter(raw, lambda line, place: ~F.array_contains(removed, place)), "\n")
    return marked.select(
        *[F.when(text.isNull(), None).otherwise(left).alias(c) if c == text_col else marked[c] for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size(raw)).alias("n_lines"), F.size(removed).alias("n_removed"))
