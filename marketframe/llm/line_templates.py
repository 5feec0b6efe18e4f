"""Recurring lines, recognised as log templates with variable fields.

A tree of fixed depth parses lines: by number of words, then by their leading words, with
numbers as a wildcard.  In a leaf, a word that enough documents have at a position is
fixed, any other is a variable field.  Lines whose template recurs across documents are
boilerplate and leave the texts.  Long passages recur from two documents on; while few
documents have one, the first keeps it, so that copies of a document do not all lose it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored

_FIELD = "<*>"


def _general(word: Column) -> Column:
    return F.when(word.rlike("[0-9]"), F.lit(_FIELD)).otherwise(word)


def _words(line: Column | str) -> Column:
    """Words between any white space.  Splitting at one plain character is the fastest, so other space is replaced where it occurs."""
    line = F.col(line) if isinstance(line, str) else line
    odd = F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r")) | F.contains(line, F.lit("\v")) | F.contains(line, F.lit("\f"))
    return F.array_remove(F.split(F.when(odd, F.regexp_replace(line, r"\s", " ")).otherwise(line), " "), "")


def _once(**also: Column) -> list[Column]:
    """Documents of rows that share a ``group`` count once; rows without one have documents of their own."""
    return [F.when(F.col("group").isNull(), F.sum("n")).otherwise(F.max("n")).alias("n"), *[c.alias(k) for k, c in also.items()]]


def recurring_lines(docs: DataFrame, documents: int = 5, depth: int = 3, shortest: int = 1, fixed: float = 0.6,
                    long: int = 50) -> DataFrame:
    """Distinct lines (``line``, ``template``, ``kept_in``) whose template occurs in ``documents`` or more documents.

    For lines of ``long`` words or more, two documents are enough; if fewer than ``documents``
    have the template, ``kept_in`` is the smallest ``doc_id`` among them, otherwise null.
    Lines have ``shortest`` words or more, so blank ones stay; at least a share of ``fixed``
    words of a template is not variable, and a line that fits none recurs if it is repeated
    as it is.  A document counts once for a template, however many lines of it it has.
    """
    need = F.when(F.size("words") >= long, min(2, documents)).otherwise(documents)
    lines = (docs.select("doc_id", F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
             .withColumn("words", _words("line")).where(F.size("words") >= shortest)
             .select("doc_id", "line", need.alias("need"),
                     F.xxhash64(F.size("words"), F.transform(F.slice("words", 1, depth), _general)).alias("leaf")))
    # Small rows first: only leaves that several documents share go on with their text.
    key = F.xxhash64("line")
    leaves = (lines.groupBy("leaf", "need", "doc_id").agg(F.min(key).alias("low"), F.max(key).alias("high"))
              .groupBy("leaf", "need").agg(F.count(F.lit(1)).alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
              .where(F.col("n") >= F.col("need")).select("leaf", (F.col("low") != F.col("high")).alias("varied")))
    # Documents with the same lines in a leaf become one row, which keeps their number.
    shared = stored(lines.join(leaves, "leaf").groupBy("leaf", "need", "varied", "doc_id")
                    .agg(F.array_sort(F.collect_set("line")).alias("lines"))
                    .groupBy("leaf", "need", "varied", "lines").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")),
                    "shared-lines")
    each = shared.select("leaf", "need", "varied", "n", "first", F.when(F.size("lines") > 1, F.xxhash64("leaf", "lines")).alias("group"),
                         F.explode("lines").alias("line")).withColumn("key", key)
    mark = F.xxhash64("leaf", "at", _general(F.col("word")))
    common = (each.where("varied").select("leaf", "need", "n", "group", F.posexplode(_words("line")).alias("at", "word"))
              .where(~F.col("word").rlike("[0-9]")).select("need", "n", "group", mark.alias("mark"))
              .groupBy("mark", "need", "group").agg(*_once()).groupBy("mark", "need").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= F.col("need")).select("mark", F.lit(True).alias("known")))
    word = F.struct("at", F.when(F.col("known"), F.col("word")).otherwise(_FIELD).alias("word"))
    templates = (each.where("varied").select("leaf", "line", "key").distinct()
                 .select("leaf", "key", F.posexplode(_words("line")).alias("at", "word")).withColumn("mark", mark)
                 .join(common, "mark", "left").groupBy("key")
                 .agg(F.array_sort(F.collect_list(word)).alias("words"), F.count("known").alias("known"))
                 .where(F.col("known") >= F.ceil(F.size("words") * fixed))
                 .select("key", F.array_join(F.col("words.word"), " ").alias("template")))
    # A line that fits no template stands for itself.
    named = stored(each.join(templates, "key", "left").select(
        "line", "need", "n", "first", "group", F.coalesce("template", F.array_join(_words("line"), " ")).alias("template")), "line-templates")
    often = (named.groupBy("template", "need", "group").agg(*_once(first=F.min("first"))).groupBy("template", "need")
             .agg(F.sum("n").alias("n"), F.min("first").alias("first")).where(F.col("n") >= F.col("need"))
             .select("template", F.when(F.col("n") < documents, F.col("first")).alias("kept_in")))
    return named.select("line", "template").distinct().join(often, "template").select("line", "template", "kept_in")


def without_recurring_lines(docs: DataFrame, columns: Sequence[str] = ("doc_id",), **options: float) -> DataFrame:
    """``columns`` of every row, its ``text`` without recurring lines, ``n_lines`` and ``n_dropped``.

    Null texts become empty.  ``options`` are those of ``recurring_lines``.
    """
    dropped = stored(recurring_lines(docs, **options).select(F.xxhash64("line").alias("_line"), F.col("kept_in").alias("_in"))
                     .distinct(), "dropped-lines")
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(*columns, F.col("doc_id").alias("_id"), body.alias("_text"), F.xxhash64(body).alias("_key"))
    # Equal rows lose equal lines, so id and text identify what to drop.
    found = (rows.select("_id", "_key", F.explode(F.transform(F.split("_text", "\n"), lambda x: F.xxhash64(x))).alias("_line"))
             .join(dropped, "_line").where(F.col("_in").isNull() | ~F.col("_id").eqNullSafe(F.col("_in")))
             .groupBy("_id", "_key").agg(F.collect_set("_line").alias("_drop")))
    lines = F.split("_text", "\n")
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_drop", F.xxhash64(x))))
    return (rows.join(found.withColumnRenamed("_key", "_k").withColumnRenamed("_id", "_i"),
                      F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_key") == F.col("_k")), "left")
            .select(*columns, kept.alias("_kept"), F.size(lines).alias("n_lines"))
            .select(*columns, F.array_join("_kept", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("_kept")).alias("n_dropped")))
