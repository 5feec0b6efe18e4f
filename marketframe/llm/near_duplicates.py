"""Near duplicates: documents that share three quarters of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest hashes.
Documents with a common retained hash meet in that hash's inverted list, the union of
two sketches estimates their similarity, a bitmap bounds it from above, and whole shingle
sets confirm each link.

Three things keep large groups in bounds.  Documents with equal sets count as one.  Of
its retained hashes a document enters only the rarest lists, as many as any similar
document must share one of.  A few hashes tell which documents have company at all; the
lists of these come from their whole sketches, where a passage common to many documents
brings them together only if it makes up half of each.  And a list joins its members in steps:
first one of them is compared with all, then the closest candidates that would connect a
long list are confirmed, and only documents that are still in different components are
confirmed pair by pair.  So links within a large group are not all confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.storage import stored
from marketframe.llm.words import shingle_sets
from marketframe.session import limit_batches

#: Hashes that open inverted lists, and how many of them two similar documents surely share
#: (fewer than 8 of 32 at a similarity of 0.75 has a chance below one in 10^8).
_LISTED, _SHARED = 32, 8
#: Hashes in the sketch that estimates similarity, and how many of them similar documents surely share.
_SKETCH, _SKETCH_SHARED = 128, 67
#: Bits of the bitmap that bounds similarity from above.
_BITS = 2048
#: Members of a list that are compared in one piece.
_BLOCK = 1024
#: Members of a list whose pairs may all be confirmed at once.
_SHORT = 16


def _binary(values: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _lowest(size: int):
    """Size, digest and smallest hashes of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part["text"], size)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s[:_LISTED].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "low"])
    return run


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(_BITS, bool)
    bits[hashes % _BITS] = True
    return np.packbits(bits)


def _sets(size: int):
    """Whole shingle sets, sorted, with their sketches and bitmaps.

    Sketches and bitmaps, which only rule pairs out, need 32 bits of a hash; sets keep all 64.
    Rows that repeat a document lie in one task, which passes the first on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                new = []
                for x in part["doc_id"].to_pylist():
                    new.append(x not in seen)
                    seen.add(x)
                part = part.filter(pa.array(new, pa.bool_()))
                sets = shingle_sets(part["text"], size)
                short = [(s >> np.uint64(32)).astype(np.uint32) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), _binary([s[:_SKETCH] for s in short]),
                     _binary([_bitmap(s) for s in short]), pa.array([s[:_SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                     _binary(sets)], names=["id", "n_shingles", "sketch", "bitmap", "low", "set"])
    return run


def _estimates(table: np.ndarray, sizes: np.ndarray, a: int, others: np.ndarray, common: np.ndarray,
               similarity: float) -> np.ndarray:
    """Which of ``others`` may be as similar to ``a`` as asked, given their common sketch values.

    ``table`` has the sketches as rows, filled up with the highest value.  Below the lower of
    two sketches' last values both hold every hash, so the union there is a sample of the whole
    union.  The margin is five standard errors of such a sample.
    """
    last = table[:, -1]                                     # the highest value: the sketch is the whole set
    held = np.minimum(sizes, _SKETCH)
    in_other = np.where(last[others] <= last[a], held[others], (table[others] <= last[a]).sum(1))
    in_a = np.where(last[others] >= last[a], held[a], np.searchsorted(table[a], last[others], "right"))
    union = in_a + in_other - common
    whole = np.maximum(union, (sizes[a] + sizes[others]) / (1 + similarity))
    error = np.sqrt(similarity * (1 - similarity) / union * (1 - union / whole))
    return common >= (similarity - 5 * error) * union - 1e-9 - (error > 0)


def _pairs(similarity: float, step: str):
    """Candidate pairs within each run of rows with the same list and piece.

    ``step`` is "star" (the first row with all others), "forest" (for each that asks its closest
    candidate, and those that connect the components with each other) or "all".
    """
    star, forest = step == "star", step == "forest"

    def compare(rows: pa.Table) -> Iterator[tuple[int, int]]:
        ids, comps, outside = rows["id"].to_numpy(), rows["component"].to_numpy(), rows["outside"].to_numpy(zero_copy_only=False)
        if len(ids) < 2:
            return
        sizes = rows["n_shingles"].to_numpy()
        asks, answers = (rows[c].to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
        value = rows["value"][0].as_py()
        sketches = [np.frombuffer(x, np.uint32) for x in rows["sketch"].to_pylist()]
        table = np.full((len(ids), _SKETCH), 0xFFFFFFFF, np.uint32)
        for k, x in enumerate(sketches):
            table[k, :len(x)] = x
        bitmaps = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(len(ids), -1)
        lists = rows["lists"].to_pylist()
        bits = None
        if len(ids) > 4 and not star:
            every = np.concatenate(sketches)
            _, number, count = np.unique(every, return_inverse=True, return_counts=True)
            wanted = np.cumsum(count > 1) - 1
            owner = np.repeat(np.arange(len(ids)), [len(s) for s in sketches])
            shared = count[number] > 1
            column, owner = wanted[number[shared]], owner[shared]
            bits = np.zeros((len(ids), (int(column.max(initial=0)) >> 6) + 1), np.uint64)
            np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
        asking, groups = np.flatnonzero(asks), comps.copy()
        if forest:                                          # in one order, so lists with the same members choose the same pairs
            asking = asking[np.argsort(ids[asking])]
        for a in [0] if star else asking:
            fits = (sizes >= similarity * sizes[a] - 1e-9) & (sizes[a] >= similarity * sizes - 1e-9)
            if star:
                fits[0] = False
            else:                                           # of two that ask, the smaller id does so here
                fits &= answers & (comps != comps[a]) & (forest | ~outside | (ids > ids[a]))
            others = np.flatnonzero(fits)
            if not len(others):
                continue
            if bits is not None:
                common = np.bitwise_count(bits[others] & bits[a]).sum(1, dtype=np.int64)
            else:
                common = np.array([np.isin(sketches[b], sketches[a], assume_unique=True).sum() for b in others])
            some = common > 0
            others, common = others[some], common[some]
            if not len(others):
                continue
            others = others[_estimates(table, sizes, a, others, common, similarity)]
            # Each bit that differs stands for a shingle that only one of the two has.
            apart, both = np.bitwise_count(bitmaps[others] ^ bitmaps[a]).sum(1, dtype=np.int64), sizes[others] + sizes[a]
            close = both - apart >= similarity * (both + apart) - 1e-6
            others, bound = others[close], ((both - apart) / (both + apart))[close]
            if forest and len(others):
                others = others[np.lexsort((ids[others], -bound))]
                nearest = others[np.unique(groups[others], return_index=True)[1]]
                nearest = nearest[groups[nearest] != groups[a]]
                groups[np.isin(groups, groups[nearest])] = groups[a]
                others = np.union1d(nearest, others[:1])
            for b in others:
                # Two documents share several lists; the first one reports them.
                if step != "all" or min(set(lists[a]) & set(lists[b])) == value:
                    yield (int(ids[a]), int(ids[b])) if ids[a] < ids[b] else (int(ids[b]), int(ids[a]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            key = np.stack([rows[c].to_numpy() for c in ("value", "piece")])
            starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
            found = [p for i, j in zip(starts[:-1], starts[1:]) if j > i + 1 for p in compare(rows.slice(i, j - i))]
            held = rows.slice(starts[-1]).combine_chunks().to_batches()   # at most two blocks
            yield out(found)
        if held:
            yield out(list(compare(pa.Table.from_batches(held))))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    pairs = stored(pairs.distinct(), "candidate-pairs")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(b, a)
                same = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * same >= percent * (len(a) + len(b) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
    both = first.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    return stored(both.select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long"), "similar-pairs")


def _rarest_lists(hashes: DataFrame, retained: int, shared: int, percent: int) -> DataFrame:
    """The inverted lists that each document enters: ``id`` and ``m``, structs of the list's size and hash.

    ``hashes`` has id and the ``retained`` smallest hashes ``low``.  Similar documents have ``shared``
    of these in common (small sets: their share), so one of them is among the rarest of both.
    """
    values = hashes.select("id", F.size("low").alias("n"), F.explode("low").alias("value"))
    sizes = values.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    need = F.when(F.col("n") <= int(retained * percent / 100), F.ceil(F.col("n") * percent / 100)).otherwise(shared)
    return (values.join(sizes, "value").groupBy("id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("members", "value"))).alias("m"))          # at most as many as retained
            .select("id", F.slice("m", 1, F.greatest(F.lit(0), F.size("m") + 1 - need).cast("int")).alias("m"))
            .where(F.size("m") > 0))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    One row per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``.  A text with
    fewer than ``size`` words has its whole sequence as one shingle; texts without words
    link with nothing.  Rows that repeat a doc_id count as one document if their texts are
    equal; a row without doc_id is returned, not kept, and links with nothing.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(docs.mapInArrow(_lowest(size), "doc_id long, n_shingles long, set_id binary, low array<long>"), "smallest-hashes")
    linkable = rows.where("n_shingles > 0 and doc_id is not null")
    one = stored(linkable.groupBy("set_id").agg(F.min(F.struct("doc_id", "low")).alias("x"))
                 .select("set_id", F.col("x.doc_id").alias("id"), "x.low"), "distinct-sets")
    classes = one.select("set_id", "id")

    # Only documents in lists with others need more than their smallest hashes: their texts are read once more.
    # The build side is the ids, so texts are not sorted.
    needed = _rarest_lists(one, _LISTED, _SHARED, percent).select(F.col("id").alias("doc_id")).hint("shuffle_hash")
    sets = stored(docs.join(needed, "doc_id", "left_semi").mapInArrow(
        _sets(size), "id long, n_shingles long, sketch binary, bitmap binary, low array<long>, set binary"), "shingle-sets")
    listed = stored(_rarest_lists(sets, _SKETCH, _SKETCH_SHARED, percent), "inverted-lists")
    cards = sets.drop("low", "set")

    def candidates(members: DataFrame, step: str) -> DataFrame:
        """Pairs within lists; ``members`` has id, component and the lists m of a document.

        In a star, one document of each block asks.  Otherwise those outside the list's largest component
        do: they go to every block of members, and every member to each block of them.
        """
        entries = members.join(cards, "id").withColumn(
            "lists", F.transform("m", lambda x: x["value"]) if step == "all" else F.array().cast("array<long>")).select(
            "id", "component", "n_shingles", "lists", "sketch", "bitmap", F.explode("m").alias("x")).select("*", "x.*").drop("x")

        def blocks(count: str) -> Column:
            return F.ceil(F.col(count) / _BLOCK).cast("int")

        def block(count: str) -> Column:
            return F.pmod(F.xxhash64("id"), blocks(count)).cast("long")

        def place(piece: Column, asks: Column | bool, answers: bool) -> Column:
            return F.struct(piece.cast("long").alias("piece"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))

        if step == "star":
            entries = entries.select("*", F.lit(False).alias("outside"), F.lit(True).alias("asks"), F.lit(True).alias("answers"),
                                     block("members").alias("piece"))
        else:
            answering = F.transform(F.sequence(F.lit(0), blocks("outsiders") - 1),
                                    lambda k: place(block("members") * (1 << 31) + k, False, True))
            asking = F.transform(F.sequence(F.lit(0), blocks("members") - 1),
                                 lambda k: place(k.cast("long") * (1 << 31) + block("outsiders"), True, False))
            places = F.when(F.col("members") <= _BLOCK, F.array(place(F.lit(0), F.col("outside"), True))).otherwise(
                F.when(F.col("outside"), F.concat(answering, asking)).otherwise(answering))
            entries = entries.withColumn("_place", F.explode(places)).select("*", "_place.*").drop("_place", "outsiders")
        return (entries.drop("members").repartition("value", "piece")
                .sortWithinPartitions("value", "piece", F.xxhash64("value", "id"))
                .mapInArrow(_pairs(percent / 100, step), "a long, b long"))

    def divided(lists: DataFrame, found: DataFrame, longer_than: int) -> DataFrame:
        """Documents in lists of more than so many members whose members are in several components, with these lists."""
        known = (lists.select("id", "m").join(found.withColumnRenamed("node", "id"), "id", "left")
                 .select("id", F.coalesce("component", "id").alias("component"), F.explode("m").alias("x"))
                 .select("id", "component", "x.value"))
        parts = known.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = F.max(F.struct("n", "component"))
        open_lists = (parts.groupBy("value").agg(F.sum("n").alias("members"), largest.alias("largest"))
                      .where((F.col("members") > F.col("largest.n")) & (F.col("members") > longer_than)))
        return (known.join(open_lists, "value").groupBy("id", "component")
                .agg(F.collect_list(F.struct("value", "members", (F.col("members") - F.col("largest.n")).alias("outsiders"),
                                             (F.col("component") != F.col("largest.component")).alias("outside"))).alias("m")))

    def joined(found: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    # An eighth of the lists is enough to bring most of a group together.  A document's two longest
    # are always among them, as short texts may have none in that eighth.
    hubs = listed.select("id", F.col("id").alias("component"), F.filter(
        "m", lambda x, at: (F.pmod(x["value"], F.lit(8)) == 0) | (at >= F.size("m") - 2)).alias("m"))
    found = connected_components(_confirmed(candidates(hubs, "star"), sets, percent))
    found = joined(found, _confirmed(candidates(divided(hubs, found, _SHORT), "forest"), sets, percent))
    found = joined(found, _confirmed(candidates(divided(listed, found, 1), "all"), sets, percent))

    groups = classes.join(found, classes["id"] == found["node"], "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    alone = rows.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (linkable.select("doc_id", "n_shingles", "set_id").join(groups, "set_id")
            .select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
