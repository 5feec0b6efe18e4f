"""Document operators against brute-force versions, over small texts made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.llm import near_duplicates as near_duplicates_module
from marketframe.llm.benchmark_overlap import benchmark_overlap
from marketframe.llm.components import connected_components
from marketframe.llm.exact_duplicates import mark_copies
from marketframe.llm.line_templates import without_recurring_lines
from marketframe.llm.near_duplicates import near_duplicates
from marketframe.llm.personal_data import personal_data
from marketframe.llm.shards import balanced_shards, contiguous_cuts, smallest_capacity

_SCHEMA = "doc_id long, text string, kept string, keep_id long"   # two columns clash with results
_SPACES = r"[\x20\x09-\x0D]+"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "Über", "é", "x1", "12", "a.b", "and", "tion", "ing", "日本", "the,"]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 60))] for _ in range(60)]
    out = [None, None, "", " ", "\t\n", "one", "One", "one two", "x" * 5000, "long " * 20000, "same text", "same  text", "same\ttext"]
    for _ in range(240):
        copy = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(rng.choice([" ", "  ", "\n"]).join(copy))
    return list(enumerate(out)) + [(5, "one"), (5, "one")]         # repeated rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], _SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_equal_texts_are_grouped_and_one_row_stays(docs, texts, none):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(_SPACES, " ", t or "")].append(i)
    rows = mark_copies(docs.select("doc_id", "text")).collect()
    expected = Counter((i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    assert mark_copies(docs, ["doc_id", "text"], only_kept=True).count() == len(groups)
    assert mark_copies(none).count() == 0


def test_a_group_of_copies_may_span_partitions(spark):
    rows = spark.range(0, 20000, 1, 8).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string"))
                                              .otherwise("hot").alias("text"))
    found = mark_copies(rows).where("text_sha256 = sha2('hot', 256)")
    assert found.groupBy("keep_id", "group_size").count().collect() == [(1, 13333, 13333)]
    assert found.where("kept").select("doc_id").collect() == [(1,)]


@pytest.mark.parametrize("block", [1024, 4])                           # lists compared at once, and piece by piece
def test_near_duplicates_equal_all_pairs(docs, texts, none, monkeypatch, block):
    monkeypatch.setattr("marketframe.llm.near_duplicates._BLOCK", block)
    sets, parent = {}, {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(sets[i]), root(i), root(i) == i) for i in sets}
    assert near_duplicates(none).count() == 0


def test_documents_that_share_a_passage_are_not_near_duplicates(spark):
    """8,000 documents have 64 words in common and 100 of their own; every tenth has a copy with three words more."""
    own = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda k: F.xxhash64(F.col("id") % 8000, k).cast("string"))
    text = F.concat_ws(" ", F.lit(" ".join(f"c{k}" for k in range(64))), F.concat_ws(" ", own), F.when(F.col("id") >= 8000, "one two three"))
    rows = spark.range(0, 16000, 1, 8).where("id < 8000 or id % 10 = 0").select(F.col("id").alias("doc_id"), text.alias("text"))
    found = near_duplicates(rows)
    assert found.where("component_id <> doc_id % 8000").count() == 0
    assert found.where("kept").count() == 8000


@pytest.mark.parametrize("edits", [0, 4])                              # all alike, or many pairs just below the limit
def test_links_within_a_large_group_are_not_all_confirmed(spark, monkeypatch, edits):
    """600 short texts, made up from one, differ in their last word and in a few others."""
    confirmed, counts, rng = near_duplicates_module._confirmed, [], random.Random(1)

    def counted(*args):
        found = confirmed(*args)
        counts.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates_module, "_confirmed", counted)
    rows, sets = [], []
    for i in range(600):
        w = [f"w12x{k}" for k in range(40 + 60 * (edits > 0))] + [f"own{i}"]
        for k in rng.sample(range(len(w)), rng.randint(0, edits)):
            w[k] = f"new{rng.randrange(50)}"
        rows.append((i, " ".join(w)))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)})
    component = list(range(600))
    for a in range(600):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if component[a] != component[b] and 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(component))
    assert sum(counts) < 20 * 600                                      # of up to 179,700 links


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_benchmark_passages_equal_a_scan(spark, docs, texts, none):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts[40][1]), (2, texts[40][1]), (3, texts[90][1]), (4, "x1"), (5, "The OF"), (6, None), (7, "..."), (8, texts[200][1])]
    windows = defaultdict(set)
    for item, t in items:
        w = pattern.findall(_lower(t))
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k:k + 10])].add(str(item))
    expected = Counter()
    for i, t in texts:
        w, hit, found = pattern.findall(_lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected[(i, len(w), len(hit), tuple(sorted(found)), bool(hit))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1000, 20):                                        # at once, and block by block
        rows = benchmark_overlap(docs, benchmark, block=block).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows) == expected
    assert benchmark_overlap(none, benchmark).count() == 0
    assert not any(r.contaminated for r in benchmark_overlap(docs, benchmark.limit(0)).collect())


def test_shards_are_whole_near_equal_and_gapless(docs, texts, none):
    rows = balanced_shards(docs, 6).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    places, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.shard].append(r.slot)
        shards[r.text_crc32].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert all(len(s) == 1 for s in shards.values())
    assert balanced_shards(none, 6).count() == 0


def test_capacity_is_the_smallest_possible(spark):
    rng = random.Random(3)
    rows = [([rng.choice([rng.randint(8, 90), 8, 700]) for _ in range(rng.randint(1, 30))],) for _ in range(40)]

    def needed(sizes, capacity):
        n, load = 1, 0
        for x in sizes:
            n, load = (n, load + x) if load + x <= capacity else (n + 1, x)
        return n

    found = (spark.createDataFrame(rows, "z array<long>").select("z", smallest_capacity(F.col("z"), 5).alias("c"))
             .select("z", "c", contiguous_cuts(F.col("z"), F.col("c"), 5).alias("cuts")))
    for z, c, cuts in found.collect():
        assert c == next(x for x in range(max(z), sum(z) + 1) if needed(z, x) <= 5)
        edges = [0, *[k - 1 for k in cuts], len(z)]
        assert len(edges) <= 6 and max(sum(z[a:b]) for a, b in zip(edges, edges[1:])) <= c


_FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _identifiers(text):
    for kind, pattern in _FORMATS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 13 <= len(digits) <= 19 and checksum % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_identifiers_equal_a_plain_search(spark):
    # Made-up characters and identifiers, put together at random.
    rng = random.Random(5)
    parts = ["1", "2", "25", "6", ".", ".", "-", " ", "@", "a", "b.c", "_", "+", "+", "(", ")", "\n", "é", "😀", "4111111111111111",
             "1.2.3.4", "x@y.z", "555-1234567"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(600)]
    rows += [(1000, None), (1001, "9" * 900), (1002, "a." * 400 + "@b" + ".c" * 400), (1003, "+1" + " 2" * 400)]
    for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id", "text"]).collect():
        assert [tuple(x) for x in r.base] == list(_identifiers(r.text))


def test_contexts_find_further_identifiers(spark):
    rows = [(i, f"note. my badge: user{i}@example.com thanks") for i in range(8)]       # made-up addresses
    rows += [(20, "and my badge: zz-77 thanks"), (21, "room number 12 is free")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("found") > 0).collect()
    assert [(r.doc_id, [tuple(x) for x in r.found]) for r in found] == [(20, [("email", 14, 19)])]


def test_recurring_templates_leave_the_texts(spark):
    rows = [(i, f"own words of text {chr(97 + i)}{chr(98 + i)}\nLicensed to user {i} under terms\nall rights reserved") for i in range(8)]
    rows += [(50, None), (51, ""), (52, "own line only here")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), fixed=0.9).collect()}
    assert got[50] == ("", 1, 0) and got[51] == ("", 1, 0) and got[52] == ("own line only here", 1, 0)
    assert all("reserved" not in got[i][0] for i in range(8))
    looser = {r.doc_id: r.text for r in without_recurring_lines(
        spark.createDataFrame([(i, t.split("\n", 1)[1]) for i, t in rows[:8]], "doc_id long, text string")).collect()}
    assert set(looser.values()) == {""}


def test_a_document_counts_once_for_a_template(spark):
    # Made-up log lines: one document has many of a template, others share the first words only.
    log = "\n".join(f"the job ran {w} without any error" for w in ["north", "south", "east", "west", "up", "down"])
    rows = [(0, log)] + [(i, f"the job ran {a} {b} {c} {d}") for i, (a, b, c, d) in enumerate(
        [("in", "a", "hurry", "today"), ("on", "time", "for", "once"), ("by", "night", "as", "planned"), ("at", "noon", "or", "later")], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert without_recurring_lines(docs).agg(F.sum("n_dropped")).first()[0] == 0
    more = spark.createDataFrame([(i, f"the job ran {w} without any error") for i, w in enumerate("abcd", 10)], docs.schema)
    assert {r.doc_id: r.n_dropped for r in without_recurring_lines(docs.union(more)).collect() if r.n_dropped} == {
        0: 6, 10: 1, 11: 1, 12: 1, 13: 1}


def test_short_and_tabbed_lines_recur(spark):
    rows = [(i, f"own{chr(97 + i)}\n\nContents\n2024\n版权所有。\nname\tunit {i}\tprice\ttotal  sum") for i in range(5)]
    got = without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f"own{chr(97 + i)}\n" for i in range(5)}


def test_long_passages_recur_from_two_documents_on(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz")                   # 64 made-up words
    rows = [(1, f"one\n{passage}"), (2, f"two\n{passage}"), (3, f"three\n{passage} 3"), (4, "four\nshort line here"), (5, "five\nshort line here"),
            (6, f"six\n{passage} 6")]
    got = {r.doc_id: r.text for r in without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {2: "two", 6: "six"}


def test_labels_after_values_and_at_line_starts_are_contexts(spark):
    # Made-up contact blocks.
    rows = [(i, f"Fax: +49 30 12345{i:02}\nMail: user{i}@example.com") for i in range(8)]
    rows += [(20, "Tel: 030-1 Fax: 030-2"), (21, "Mail: someone7"), (22, "by fax 12 pages")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("found") > 0).collect()
    assert {r.doc_id: [tuple(x) for x in r.found] for r in found} == {20: [("phone", 16, 21)], 21: [("email", 6, 14)]}


def test_found_identifiers_admit_further_contexts(spark):
    # Made-up addresses and badges: no format matches what follows "staff id".
    rows = [(i, f"note. my badge: user{i}@example.com thanks") for i in range(8)]
    rows += [(10 + i, f"and my badge: zz-{i} thanks") for i in range(4)] + [(20 + i, f"the staff id zz-{i} is known") for i in range(4)]
    rows += [(30, "the staff id qq-9 is new"), (31, "take bus number zz-1 or"), (32, "take bus number 12 or"), (33, "take bus number 13 or")]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("found") > 0).collect()
    assert {r.doc_id for r in found} == {10, 11, 12, 13, 20, 21, 22, 23, 30}


def test_keys_are_secrets_and_teach_their_name(spark):
    # Made-up tokens: three long keys show what stands after "token =", so a short password there is found too.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    rows = [(k, f'some words {k} before token = "{key(k)}" and after') for k in range(4)]
    rows += [(10, "other words here token = hunter22 end"), (11, "a number 22 of no interest"), (12, "1" * 40)]
    found = {r.doc_id: r.found for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    values = {k: [text[k][s.start:s.end] for s in spans if s.kind == "secret"] for k, spans in found.items()}
    assert values == {**{k: [f'"{key(k)}"'] for k in range(4)}, 10: ["hunter22"], 11: [], 12: []}


def test_operators_take_empty_tables(spark, none):
    for operator in (personal_data, without_recurring_lines, near_duplicates, mark_copies):
        assert operator(none.select("doc_id", "text")).count() == 0
