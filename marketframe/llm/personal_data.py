"""Personal data in documents: fixed formats, then identifiers learnt from their context.

Four regular formats and long hexadecimal keys give the seeds.  The words before seeds become lexical patterns;
a graph of patterns and the values that follow them is scored in a few rounds, and
patterns that mostly introduce one kind of value find further ones that no format
matches.  Everything is DataFrame code; each text is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Kinds of ``found`` spans: secrets such as access tokens have no format of their own.
FOUND_KINDS = (*KINDS, "secret")
# Possessive quantifiers, and starts only where a run of characters starts, keep matching linear in the text.
_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_VALUES = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: Words that hold a digit or an at sign.
_CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: A word that is a key of 128 bits or more, whatever quotes or brackets surround it.
_KEY = r"(?i)^[^0-9a-z]*+(?=[0-9]*+[a-f])[0-9a-f]{32,}+[^0-9a-z]*+$"

#: Characters before a match that may hold its context.
_NEAR = 80


def _placed(text: Column, values: Column, pattern: str) -> Column:
    """The matches ``values`` as (start, end, value, before), in code points, end exclusive.

    ``before`` is the end of the text before the match.  The texts between matches give the positions.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("near"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>").alias("out"))

    def add(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        before = F.right(F.concat(s["near"], x["gap"]), F.lit(_NEAR))
        return F.struct(end.alias("at"), F.right(F.concat(before, x["value"]), F.lit(_NEAR)).alias("near"), F.array_append(
            s["out"], F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"),
                              before.alias("before"))).alias("out"))

    # A last gap follows the last match; it pairs with null and is left out.
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
                     lambda x: x["value"].isNotNull())
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, add, lambda s: s["out"])).otherwise(start["out"])


def _luhn(digits: Column) -> Column:
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP_VALUES)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _contexts(before: Column, words: int) -> Column:
    """What introduces a match, in lower case without punctuation: the last ``words`` words of the text before it,
    the last word alone if it starts the text or a line or follows an earlier value, and a name that
    the match is assigned to, with its sign.

    Earlier values, one or several in a row, count as the word 0.
    """
    text = F.regexp_replace(F.lower(before), r"(?:" + _CANDIDATE + r"\s*+)++", "0 ")
    found = F.regexp_extract_all(text, F.lit(r"[^\s\p{Punct}]++"), F.lit(0))
    whole = F.when(F.size(found) >= words, F.array_join(F.slice(found, -words, words), " "))
    opened = F.concat(F.when(F.length(before) < _NEAR, "\n").otherwise(""), text)
    label = F.regexp_extract(opened, r"(?:\n|(?<!\S)0 )[\s\p{Punct}]*+([^\s\p{Punct}]++)[\s\p{Punct}]*+$", 1)
    assigned = F.regexp_replace(F.regexp_extract(text, r"[^\s\p{Punct}]++\s*+[=:]\s*+$", 0), r"\s", "")
    return F.array_distinct(F.filter(F.array(whole, label, assigned), lambda x: x.isNotNull() & ~x.isin("", "0")))


def _with_context(found: Column, kind: Column | None, words: int) -> Column:
    """Matches with their kind and contexts; without a kind, only keys have one."""
    return F.transform(found, lambda x: F.struct(
        (F.when(x["value"].rlike(_KEY), "secret") if kind is None else kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.lower(x["value"]).alias("value"),
        _contexts(x["before"], words).alias("contexts")))


def _learnt(graph: DataFrame, rounds: int, confidence: float, seeds: int) -> DataFrame:
    """Contexts that mostly introduce one kind, from (context, value, kind or null) edges.

    A value that a format matched scores 1 for its kind; any other scores the mean
    confidence of the contexts it follows; a context's confidence is the mean score
    of its distinct values.  A context takes part once ``seeds`` of its values were matched
    by a format or found after a confident context, so each round can admit further ones.
    Hot contexts and values are summed before they are shuffled.
    """
    edges = stored(graph.groupBy("context", "value").agg(F.max("kind").alias("kind")), "context-values")
    sizes = stored(edges.groupBy("context").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= seeds), "context-sizes")
    matched = stored(edges.where("kind is not null").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("matched"))
                     .join(sizes, "context", "left_semi"), "contexts")
    unknown = stored(edges.where("kind is null").select("context", "value").join(sizes, "context", "left_semi"), "unknown-values")
    none = matched.select("context", "kind", F.lit(0.0).alias("extra"), F.lit(0).cast("long").alias("found")).limit(0)

    def score(extra: DataFrame) -> DataFrame:
        total = F.coalesce("matched", F.lit(0))
        return stored(matched.join(extra, ["context", "kind"], "full").join(sizes, "context").select(
            "context", "kind", ((total + F.coalesce("extra", F.lit(0.0))) / F.col("values")).alias("confidence"),
            (total + F.coalesce("found", F.lit(0))).alias("known")).where(F.col("known") >= seeds), "contexts")

    scored = score(none)
    for _ in range(rounds):
        values = (unknown.join(scored, "context").groupBy("value", "kind")
                  .agg(F.avg("confidence").alias("score"), F.max("confidence").alias("best")))
        scored = score(unknown.join(values, "value").groupBy("context", "kind").agg(
            F.sum("score").alias("extra"), F.count_if(F.col("best") >= confidence).alias("found")))
    return (scored.where(F.col("confidence") >= confidence)
            .groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")))


def personal_data(docs: DataFrame, columns: Sequence[str] = ("doc_id",), context_words: int = 2, rounds: int = 3,
                  confidence: float = 0.6, seeds: int = 3) -> DataFrame:
    """``columns`` of every row with ``base`` and ``found``, arrays of (kind, start, end) spans.

    ``base`` holds the matches of the four formats, ordered by kind and start; ``found``
    holds hexadecimal keys of 32 digits or more (``secret``) and further words after a learnt context: ``seeds`` or more distinct values of one
    kind, matched or found after other learnt contexts, follow it, with ``confidence`` or
    more among all its values.  Positions are code
    points, end exclusive.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    raw = docs.select(*columns, F.monotonically_increasing_id().alias("_row"), text.alias("_text"))
    # Most texts lack the one character that a format needs; only the others are searched.
    needs = {"email": F.contains("_text", F.lit("@")), "phone": F.contains("_text", F.lit("+")),
             "ip": F.col("_text").rlike("[0-9]"), "card": F.col("_text").rlike("[0-9]"), "word": F.col("_text").rlike("[0-9@]")}
    formats = _FORMATS | {"word": _CANDIDATE}
    names = [*columns, "_row", "_text"]
    matched = raw.select(*names, *[F.when(needs[k], F.regexp_extract_all("_text", F.lit(p), F.lit(0)))
                                   .otherwise(F.array().cast("array<string>")).alias(f"_{k}") for k, p in formats.items()])
    placed = matched.select(*names, *[_placed(F.col("_text"), F.col(f"_{k}"), p).alias(f"_{k}") for k, p in formats.items()])
    sure = {k: F.filter(f"_{k}", lambda x: _valid(k, x["value"])) for k in KINDS}
    every = F.concat(*[_with_context(sure[k], F.lit(k), context_words) for k in KINDS])
    words = _with_context(F.col("_word"), None, context_words)
    read = placed.select(*columns, "_row", every.alias("_base"), words.alias("_words"))
    free = F.filter("_words", lambda w: ~F.exists("_base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    rows = stored(read.select(*columns, "_row", "_base", free.alias("_free")), "personal-data")

    edges = (rows.select(F.explode(F.concat("_base", "_free")).alias("x"))
             .select(F.explode("x.contexts").alias("context"), "x.value", "x.kind"))
    learnt = _learnt(edges, rounds, confidence, seeds)
    new = (rows.select("_row", F.explode(F.filter("_free", lambda w: w["kind"].isNull())).alias("x"))
           .select("_row", F.explode("x.contexts").alias("context"), F.col("x.start").alias("start"), F.col("x.end").alias("end"))
           .join(learnt, "context")
           .groupBy("_row", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
           .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found")))
    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda b: F.struct(b["kind"].alias("kind"), b["start"].alias("start"), b["end"].alias("end")))

    keys = bare(F.filter("_free", lambda w: w["kind"].isNotNull()))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (rows.select(*columns, "_row", bare(F.col("_base")).alias("base"), keys.alias("_keys")).join(new, "_row", "left")
            .select(*columns, "base", F.array_sort(F.concat("_keys", F.coalesce("found", none))).alias("found")))
