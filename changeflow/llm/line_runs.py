"""Delete runs of lines that occurred before, keeping their first copy.

Every line has an id, and a document is a sequence of ids. Prefix doubling
names the runs of 1, 2, 4, 8... lines from each position on; two overlapping
names identify a run of any length. All positions whose next lines agree for at
least the wanted number of words form an interval of the suffix order with that
common prefix. The first position of an interval keeps its lines, the others
lose them; overlapping runs join into maximal ones.

The runs compared are the shortest ones with enough words from each line on and
those up to each line. Every line of a longer repeated run is in one of them:
where too few words follow it in the run, the shortest run up to the last line
reaches back to it.

Only built-in DataFrame functions are used, and only lines that occur more than
once take part after the first count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

MIN_WORDS = 50


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line. ``version`` tells apart texts that share an id."""
    text = F.col(text_col)
    line = F.posexplode(F.transform(F.split(text, "\n"), lambda x: F.struct(
        F.xxhash64(x).alias("name"), F.length(x).cast("long").alias("chars"),
        F.when(x == "", 0).otherwise(F.size(F.split(x, " "))).cast("long").alias("words"))))
    return (docs.where(F.col(id_col).isNotNull() & text.isNotNull())
            .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("version"), line.alias("line", "x"))
            .select("doc", "version", "line", "x.*"))


def _place() -> Column:
    return F.struct("doc", "version", "line")


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """``key`` and its first place, where it stands in two places or more."""
    return (rows.groupBy(*key).agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
            .where("first < last").drop("last"))


def _named_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line on and up to each line, with their names."""
    stretch = Window.partitionBy("doc", "version").orderBy("line")
    inside = Window.partitionBy("doc", "version", "stretch").orderBy("line")
    once = lines.withColumn("above", F.lag("line").over(stretch)).where("above is null or above < line").drop("above")
    rows = (once.withColumn("stretch", F.col("line") - F.row_number().over(stretch))
            .withColumn("until", F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("until") - F.col("words")))
    # A run from a line on ends with the last line that begins before the wanted number of words is reached.
    ahead = Window.partitionBy("doc", "version", "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    # A run up to a line begins, seen from its end, with the last line that is needed to reach that number.
    behind = Window.partitionBy("doc", "version", "stretch").orderBy("until").rangeBetween(1 - min_words, 0)
    rows = staged(rows.withColumn("stop", F.max("line").over(ahead))
                  .withColumn("enough", F.max("until").over(ahead) - F.col("before") >= min_words)
                  .withColumn("start", F.min("line").over(behind))
                  .withColumn("enough_behind", F.col("until") - F.min("before").over(behind) >= min_words), "line-runs")
    ahead_length, behind_length = F.col("stop") - F.col("line") + 1, F.col("line") - F.col("start") + 1
    longest = rows.agg(F.greatest(F.max(F.when(F.col("enough"), ahead_length)),
                                  F.max(F.when(F.col("enough_behind"), behind_length)))).first()[0] or 1

    levels = int(longest).bit_length()
    rows = rows.withColumn("name0", F.col("name"))
    for k in range(1, levels):
        half = 1 << k - 1
        rows = rows.withColumn(f"name{k}", F.xxhash64(f"name{k - 1}", F.lead(f"name{k - 1}", half).over(inside)))
    rows = (rows.withColumn("names", F.array(*(f"name{k}" for k in range(levels))))
            .withColumn("ends", F.array(*(F.lag(f"name{k}", (1 << k) - 1).over(inside) for k in range(levels)))))
    # At equal ``before`` or ``until`` only empty lines differ; the outermost line of the run counts.
    rows = (rows.withColumn("last", F.max_by(F.struct("ends", "until"), "line").over(ahead))
            .withColumn("first", F.min_by(F.struct("names", "before", "stop"), "line").over(behind)))

    def run(start: Column, stop: Column, names: Column, ends: Column, words: Column) -> Column:
        length = stop - start + 1
        level = F.floor(F.log2(length)).cast("int")
        return F.struct(start.alias("line"), stop.alias("stop"), length.alias("length"),
                        F.get(names, level).alias("head"), F.get(ends, level).alias("tail"), words.alias("words"))

    line = F.col("line")
    onward = run(line, F.col("stop"), F.col("names"), F.col("last.ends"), F.col("last.until") - F.col("before"))
    upward = run(F.col("start"), line, F.col("first.names"), F.col("ends"), F.col("until") - F.col("first.before"))
    # Where the shortest run up to a line is also the shortest from its first line on, it is named once.
    both = F.array_compact(F.array(F.when(F.col("enough"), onward),
                                   F.when(F.col("enough_behind") & (F.col("first.stop") < line), upward)))
    return rows.select("doc", "version", F.inline(both))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines to delete: ``(doc, version, start, stop)``, lines counted from 0, both ends included."""
    lines = staged(_lines(docs, id_col, text_col), "lines")
    runs = staged(_named_runs(lines.join(_repeated(lines, "name").select("name"), "name"), min_words), "runs")
    key = ["length", "words", "head", "tail"]
    later = runs.join(_repeated(runs, *key), key).where(_place() > F.col("first"))
    order = Window.partitionBy("doc", "version").orderBy("line", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("line") > reached + 1, F.lit(True)).cast("int")
    return (later.select("doc", "version", "line", "stop").distinct().withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(order)).groupBy("doc", "version", "run")
            .agg(F.min("line").alias("start"), F.max("stop").alias("stop")).drop("run"))


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text_col``, and ``lines_removed`` added.

    A run is a copy if the same lines, ``min_words`` space-separated words or
    more, stand earlier: in a smaller id or higher up in the same text. Shorter
    repeats stay. A text that is wholly a copy becomes empty. Null texts, empty
    texts and rows with a null id are returned as they are; rows that repeat
    both id and text count as one document and are cut alike.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    row = F.col("row")  # all columns of docs in one, so that none can clash with those used here
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(runs, (row[id_col] == F.col("doc")) & (F.xxhash64(row[text_col]) == F.col("version")), "left")
    joined = joined.withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(row[text_col], "\n")))
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["stop"] + 1))
    stops = F.concat(F.transform("runs", lambda r: r["start"]), F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice("lines", a + 1, b - a)))
    text = F.when(F.col("runs").isNull(), row[text_col]).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"] + 1), F.lit(0))
    return joined.select(*((text if c == text_col else row[c]).alias(c) for c in docs.columns if c != "lines_removed"),
                         removed.alias("lines_removed"))
