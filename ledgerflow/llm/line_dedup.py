"""Removal of passages that earlier documents, or earlier lines, already hold.

Whole lines go first, then passages that begin or end within a line.

For whole lines, a passage is a run of lines.  Over the hashes of a document's lines slides a
window that is just long enough to hold ``min_words`` words; its smallest hash is a
fingerprint.  Equal passages have equal windows and so share fingerprints, which
are few.  Where a fingerprint recurs, the match is extended to the lines before and
after it, by comparing the windows around it, and all but the first occurrence of
the run are deleted.

In the text that is left, the same is done with words: in each window of ``min_words``
words, the few words from the one with the smallest hash on are its fingerprint.  Around
fingerprints that recur, all windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import discard, one_row_per_id, saved
from ledgerflow.workspace import load

#: What separates words, besides spaces and line ends.
RARE_SPACES = "\t\v\f\r"
#: A word with the white space before it, or white space at the end.
PIECE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"
#: Neighbouring words that are hashed together for a fingerprint.
SHINGLE_WORDS = 8
#: Bits of a fingerprint that hold its place: enough for 67 million words in a text.
PLACE_BITS = 26
#: A quarter of all 64-bit hashes are less.
LOWEST_QUARTER = -(1 << 62)
#: Each leaves about two thirds of the places that may hold a fingerprint.
THINNINGS = 5


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete repeated passages of at least ``min_words`` words, whole lines first.

    Returns ``id_col``, ``text_col`` without the passages, n_lines, n_removed, removed,
    the deleted runs of lines as structs of first and last line number (from 0), and
    cut, the same for words deleted from the lines that were left.  The occurrence in the document with the smallest id, nearest its beginning, stays.
    Lines without words don't count; those inside a deleted run go with it.

    A NULL text stays NULL with no lines.  Rows with a NULL id are left out; a
    repeated id counts once.  Other columns are ignored.
    """
    rows = one_row_per_id(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    by_line = Window.partitionBy("id").orderBy("pos")

    def line_of(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("hash"), F.size(_words(line)).cast("long").alias("words"))

    # Outer: Spark would otherwise work out the whole array twice, first to leave out rows with an empty one.
    lines = (
        rows.select("id", F.posexplode_outer(F.transform(F.split("text", "\n"), line_of)).alias("pos", "line")).select("id", "pos", "line.*")
        .where("words > 0")
        .withColumn("start", F.sum("words").over(by_line) - F.col("words"))
        .withColumn("line_no", F.row_number().over(by_line))
    )
    # From a line to the first one that completes ``min_words`` words.
    ahead = Window.partitionBy("id").orderBy("start").rangeBetween(0, min_words - 1)
    least = F.min(F.struct("hash", "start")).over(ahead)
    windows = saved(
        lines.select(
            "id", "pos", "line_no", "start", least.alias("least"),
            (F.max(F.col("start") + F.col("words")).over(ahead) - F.col("start") >= min_words).alias("whole"),
            F.collect_list("hash").over(ahead).alias("hashes"),
        ).select(
            "id", "pos", "line_no", "start", "whole", F.col("least.hash").alias("fingerprint"), F.col("least.start").alias("at"),
            F.xxhash64("hashes").alias("content"), F.xxhash64(F.lit("check"), "hashes").alias("check"),
        ),
        "line-windows",
    )
    whole = windows.where("whole")
    recurring = saved(
        whole.select("fingerprint", "id", "at").distinct().groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "line-fingerprints",
    )
    near = saved(whole.join(recurring, "fingerprint").select("id", "start", "content", "check"), "line-matches")
    discard(recurring)
    first = saved(
        near.groupBy("content", "check").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "line-first",
    )
    # A repeat that overlaps the first occurrence in the same document must leave that one whole.
    end_of_first = F.when(F.col("first.id") == F.col("id"), F.col("first.start") + min_words).otherwise(F.col("start"))
    repeats = (
        near.join(first, ["content", "check"]).where("first.id != id or first.start != start")
        .select("id", "start", F.greatest("start", end_of_first).alias("cut_from"))
    )
    behind = Window.partitionBy("id").orderBy("start").rangeBetween(-(min_words - 1), 0)
    removed = (
        windows.select("id", "pos", "line_no", "start").join(repeats, ["id", "start"], "left")
        .withColumn("cut_from", F.min("cut_from").over(behind)).where("cut_from <= start")
        .withColumn("run", F.col("line_no") - F.row_number().over(by_line))
        .groupBy("id", "run").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed"))
    )
    runs = F.coalesce("removed", F.expr("array()").cast("array<struct<first: int, last: int>>"))
    split = rows.join(removed, "id", "left").select("id", "text", F.split("text", "\n").alias("lines"), runs.alias("removed"))
    n_removed = F.aggregate("removed", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    by_lines = saved(
        split.select(
            "id", F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(_without("lines", "removed"), "\n")).alias("text"),
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), n_removed.alias("n_removed"), "removed",
        ),
        "line-texts",
        "zstd",
    )
    discard(windows, near, first)
    cut = by_lines.join(_repeated_words(by_lines.select("id", "text"), min_words), "id", "left")
    pieces = cut.withColumn("pieces", F.when(F.col("cut").isNotNull(), F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))))
    left = F.array_join(_without("pieces", "cut"), "")
    left = F.when(F.col("cut")[0]["first"] == 0, F.regexp_replace(left, r"^[\x20\x09-\x0D]+", "")).otherwise(left)
    return pieces.select(
        F.col("id").alias(id_col), F.when(F.col("cut").isNull(), F.col("text")).otherwise(left).alias(text_col),
        "n_lines", "n_removed", "removed", F.coalesce("cut", F.expr("array()").cast("array<struct<first: int, last: int>>")).alias("cut"),
    )


def _words(text: Column) -> Column:
    """The words of a text in order.  Splitting at one character takes a fraction of the time of a pattern."""
    one_line = spaced = F.replace(text, F.lit("\n"), F.lit(" "))
    has_rare = F.lit(False)
    for rare in RARE_SPACES:
        has_rare |= F.contains(text, F.lit(rare))
        spaced = F.replace(spaced, F.lit(rare), F.lit(" "))
    return F.array_remove(F.split(F.when(has_rare, spaced).otherwise(one_line), " "), "")


def _without(parts: str, runs: str) -> Column:
    """The array ``parts`` without the runs from first to last."""
    return F.expr(
        f"flatten(transform(sequence(0, size({runs})), k -> slice({parts},"
        f" if(k = 0, 0, {runs}[k - 1].last + 1) + 1,"
        f" if(k = size({runs}), size({parts}), {runs}[k].first) - if(k = 0, 0, {runs}[k - 1].last + 1))))"
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, not for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(rows: DataFrame, min_words: int) -> DataFrame:
    """Runs of words (id, cut) that repeat ``min_words`` or more words of an earlier place in ``rows`` (id, text)."""
    size = min(SHINGLE_WORDS, min_words)
    reach = min_words - size
    hashes = F.transform(_words(F.col("text")), lambda w: F.xxhash64(w))
    place = (1 << PLACE_BITS) - 1

    def at(key: Column) -> Column:
        return key.bitwiseAND(F.lit(place))

    def thinned(keys: Column) -> Column:
        # A key with smaller ones close by on both sides is the smallest of no window.
        def keep(key: Column, i: Column) -> Column:
            before, after = F.get(keys, i - 1), F.get(keys, i + 1)
            return F.coalesce((before > key) | (after > key) | (at(after) - at(before) > reach + 1), F.lit(True))

        return F.filter(keys, keep)

    def low(keys: Column) -> Column:
        # Windows nearly always hold a key of the lowest quarter; texts with one that doesn't keep all keys.
        def gaps(few: Column) -> Column:
            ends = F.concat(F.array(F.lit(-1).cast("long")), F.transform(few, at), F.array(F.size(keys).cast("long")))
            wide = _once(ends, lambda e: F.exists(F.zip_with(e, F.slice(e, 2, F.size(e)), lambda a, b: b - a), lambda gap: gap > reach + 1))
            return F.when(wide, keys).otherwise(few)

        return _once(F.filter(keys, lambda key: key < LOWEST_QUARTER), gaps)

    def prints_of(words: Column) -> Column:
        # The upper bits are a word's hash, the lower ones its place, so equal passages agree on the smallest.
        keys = F.transform(F.slice(words, 1, F.size(words) - size + 1), lambda w, i: w.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long")))
        few = _once(keys, low)
        for _ in range(THINNINGS):
            few = _once(few, thinned)
        found = F.transform(
            F.transform(few, lambda key: at(key).cast("int")),
            lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("key"), i.alias("at")),
        )
        return F.when(F.size(words) >= min_words, found)

    prints = saved(rows.select("id", F.inline_outer(_once(hashes, prints_of))).where("at IS NOT NULL"), "word-fingerprints")
    recurring = prints.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    marks = prints.join(recurring, "key").groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("marks"))

    def windows(words: Column) -> Column:
        last = F.size(words) - min_words

        def around(mark: Column, i: Column) -> Column:
            # Windows that the mark before has are left out.  ``slice`` copies its whole array, so it gets a short one.
            begin = F.greatest(mark - reach, F.get("marks", i - 1) + 1, F.lit(0))
            end = F.least(mark, last)

            def each(part: Column) -> Column:
                return F.transform(
                    F.sequence(F.lit(0), end - begin),
                    lambda k: _once(F.slice(part, k + 1, min_words), lambda w: F.struct((begin + k).alias("start"), F.xxhash64(w).alias("content"), F.xxhash64(F.lit("check"), w).alias("check"))),
                )

            return F.when(begin <= end, _once(F.slice(words, begin + 1, end - begin + min_words), each))

        return F.flatten(F.array_compact(F.transform("marks", around)))

    near = saved(rows.join(marks, "id").select("id", F.inline_outer(_once(hashes, windows))).where("start IS NOT NULL"), "word-windows")
    discard(prints)
    first = saved(
        near.groupBy("content", "check").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "word-first",
    )
    # As with lines, an overlapping repeat leaves the first occurrence whole.
    end_of_first = F.when(F.col("first.id") == F.col("id"), F.col("first.start") + min_words).otherwise(F.col("start"))
    repeats = (
        near.join(first, ["content", "check"]).where("first.id != id or first.start != start")
        .select("id", F.greatest("start", end_of_first).alias("from"), (F.col("start") + min_words).alias("to"))
    )
    in_order = Window.partitionBy("id").orderBy("from", "to")
    before = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    cut = saved(
        repeats.withColumn("opens", F.coalesce(F.col("from") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy("id", "run").agg(F.min("from").alias("first"), (F.max("to") - 1).alias("last"))
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cut")),
        "word-runs",
    )
    discard(near, first)
    return cut


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 or more words that an earlier place already holds."""
    return remove_repeated_lines(load(spark, data_dir, "documents"))
