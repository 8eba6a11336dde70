"""Removal of line runs that repeat across documents, from suffix ranks by prefix doubling.

Each line is a symbol.  Suffixes of all documents' line sequences are ranked by their first line, then by their
first 2, 4, 8, ... lines: a round sorts the pairs of ranks that stand half the length apart and numbers them.
This is how a suffix array is built; suffixes with the same rank are an interval of it whose longest common
prefix has at least that many lines.  The interval of a run of any length follows from the two ranks of the
largest power of two that cover it.  Runs long enough to matter are looked up this way, all but the first
copy in an interval are deleted, and neighbouring deletions join to maximal runs.

Lines that occur once are left out from the start, as no repeated run holds them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstat.operators.ordering import with_position
from haulstat.sources.session import materialize, release

WORD = r"[^\x20\x09-\x0D]+"


def _document_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines whose text occurs more than once: ``doc``, ``doc_id``, line number ``n``, ``line`` (a hash), ``words``."""
    split = docs.where("text is not null").select(_document_key().alias("doc"), "doc_id", F.split("text", "\n").alias("lines"))
    lines = split.select("doc", "doc_id", F.posexplode("lines").alias("n", "value"))
    lines = lines.select("doc", "doc_id", "n", F.xxhash64("value", F.length("value")).alias("line"), F.regexp_count("value", F.lit(WORD)).alias("words"))
    again = lines.groupBy("line").count().where("count > 1").select("line")
    return lines.join(again, "line").groupBy("doc", "n").agg(F.first("doc_id").alias("doc_id"), F.first("line").alias("line"), F.first("words").alias("words"))


def candidate_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of consecutive ``lines`` with ``min_words`` from each line on, and up to each line.

    Together they cover every line of any longer run.  Returns ``doc``, ``start`` and the number of lines ``size``.
    """
    by_line = Window.partitionBy("doc").orderBy("n")
    stretch = Window.partitionBy("doc", "stretch")
    numbered = (
        lines.withColumn("stretch", F.col("n") - F.row_number().over(by_line))
        .withColumn("through", F.sum("words").over(stretch.orderBy("n")))
        .withColumn("before", F.col("through") - F.col("words"))
        .withColumn("total", F.sum("words").over(stretch))
        .withColumn("last", F.max("n").over(stretch))
    )
    # A run from here ends before the first line that has enough words between; one up to here starts likewise.
    after = F.min("n").over(stretch.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    ends = F.coalesce(after, F.when(F.col("total") - F.col("before") >= min_words, F.col("last") + 1))
    ahead = F.max("n").over(stretch.orderBy("through").rangeBetween(Window.unboundedPreceding, -min_words)) + 1
    starts = F.coalesce(ahead, F.when(F.col("through") >= min_words, F.min("n").over(stretch)))
    bounds = numbered.select("doc", "n", ends.alias("ends"), starts.alias("starts"))
    forward = bounds.where("ends is not null").select("doc", F.col("n").alias("start"), (F.col("ends") - F.col("n")).alias("size"))
    backward = bounds.where("starts is not null").select("doc", F.col("starts").alias("start"), (F.col("n") + 1 - F.col("starts")).alias("size"))
    return forward.unionByName(backward).distinct()


def suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Ranks ``doc``, ``n``, ``rank`` of the suffixes by their first 1, 2, 4, ... lines, up to ``longest``.

    Suffixes that are alone in their rank, or too short for it, are left out: they repeat nothing of that length.
    """
    ranks, length = [], 1
    pairs = lines.select("doc", "n", F.col("line").alias("left"), F.lit(0).cast("long").alias("right"))
    while length <= longest:
        shared = pairs.groupBy("left", "right").count().where("count > 1").select("left", "right")
        order = with_position(shared, [F.col("left"), F.col("right")], "rank")
        ranks.append(materialize(pairs.join(order, ["left", "right"]).select("doc", "n", "rank"), "ranks"))
        half = F.max("rank").over(Window.partitionBy("doc").orderBy("n").rangeBetween(length, length))
        pairs = ranks[-1].select("doc", "n", F.col("rank").alias("left"), half.alias("right")).where("right is not null")
        length *= 2
    return ranks


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal runs of lines to delete: ``doc`` (hash of id and text), ``first`` and ``last`` line number.

    A run is deleted if it has at least ``min_words`` words and the same lines stand earlier, in order of
    ``doc_id`` and line.  A copy that overlaps the earliest one, as among equal lines, loses only the lines after it.
    """
    lines = materialize(repeated_lines(docs), "lines")
    runs = materialize(candidate_runs(lines, min_words), "runs")
    ranks = suffix_ranks(lines, runs.agg(F.max("size")).first()[0] or 0)
    found = []
    for level, rank in enumerate(ranks):
        own = runs.where((F.col("size") >= 1 << level) & (F.col("size") < 2 << level))
        head = rank.select("doc", F.col("n").alias("start"), F.col("rank").alias("head"))
        tail = rank.select("doc", F.col("n").alias("tail_start"), F.col("rank").alias("tail"))
        both = own.join(head, ["doc", "start"]).withColumn("tail_start", F.col("start") + F.col("size") - (1 << level)).join(tail, ["doc", "tail_start"])
        found.append(both.select("doc", "start", "size", F.lit(level).alias("level"), "head", "tail"))
    if not found:
        return runs.select("doc", F.col("start").alias("first"), F.col("start").alias("last")).limit(0)
    ids = lines.select("doc", F.col("n").alias("start"), "doc_id")
    copies = materialize(reduce(DataFrame.unionByName, found).join(ids, ["doc", "start"]).withColumn("place", F.struct("doc_id", "doc", "start")), "copies")
    release(lines, runs, *ranks)
    interval = ["level", "size", "head", "tail"]
    earliest = copies.groupBy(*interval).agg(F.min("place").alias("earliest"))
    later = copies.join(earliest, interval).where("place <> earliest or (place is null) <> (earliest is null)")
    overlaps = (F.col("doc") == F.col("earliest.doc")) & (F.col("start") < F.col("earliest.start") + F.col("size"))
    begin = F.when(overlaps, F.col("earliest.start") + F.col("size")).otherwise(F.col("start"))
    gone = later.select("doc", F.explode(F.sequence(begin, F.col("start") + F.col("size") - 1)).alias("n")).distinct()
    island = F.col("n") - F.row_number().over(Window.partitionBy("doc").orderBy("n"))
    return gone.withColumn("island", island).groupBy("doc", "island").agg(F.min("n").alias("first"), F.max("n").alias("last")).drop("island")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``lines_deleted`` added.

    Every row is kept; a text can become empty.  Null texts stay null.  Rows equal in ``doc_id`` and ``text`` are
    one document and are treated alike.  Runs under ``min_words`` words stay, however often they repeat.
    """
    runs = repeated_runs(docs, min_words).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    # In a struct of their own, the caller's columns can have any names.
    joined = docs.select(F.struct(*docs.columns).alias("row"), _document_key().alias("doc")).join(runs, "doc", "left")
    text = F.col("row")["text"]
    kept = F.filter(F.split(text, "\n"), lambda _, n: ~F.exists("runs", lambda run: n.between(run["first"], run["last"])))
    deleted = F.aggregate("runs", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    new = {"text": F.when(F.col("runs").isNull(), text).otherwise(F.array_join(kept, "\n")), "lines_deleted": F.coalesce(deleted, F.lit(0))}
    names = docs.columns if "lines_deleted" in docs.columns else [*docs.columns, "lines_deleted"]
    return joined.select(*[new.get(name, F.col("row")[name]).alias(name) for name in names])
