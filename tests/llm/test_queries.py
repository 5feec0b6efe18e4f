"""Digest columns of the corpus queries and the whole pipeline, over a small table made up for these tests."""

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from marketframe.llm import queries


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = lambda seed, n: " ".join(hashlib.md5(f"{seed}.{k}".encode()).hexdigest()[:5] for k in range(n))
    good = [f"Report {k}. " + ". ".join(words(f"{k}/{s}", 12) for s in range(6)) + "." for k in range(60)]
    junk = ["!!! $$$ ### " * 30 + str(k) for k in range(60)]
    item = words("benchmark", 15)
    texts = good + junk + [good[0], good[1].replace("Report", "A report"), "Start here. " + item + ". " + words("rest", 40), None,
                           "mail ann@example.org or +44 20 7946 0000 from 10.0.0.1"]
    spark.createDataFrame([(k, t, "en", "web", "x", 1) for k, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, kept string, group_size int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_digests_follow_from_spans_and_items(spark, root):
    folder, texts = root
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    last = len(texts) - 1
    spans = [("email", r"\S+@\S+"), ("ip", r"10\S+"), ("phone", r"\+[0-9 ]+[0-9]")]
    listed = ",".join("%s:%d:%d" % (kind, *re.search(p, texts[last]).span()) for kind, p in spans)
    assert found[last].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and found[last].spans == listed
    assert (found[last].n_email, found[last].n_ip, found[last].n_card, found[last].n_phone) == (1, 1, 0, 1)
    assert found[last - 1].base_sha256 == hashlib.sha256(b"").hexdigest()
    passages = {r.doc_id: r for r in queries.benchmark_passages(spark, folder).collect()}
    assert [k for k, r in passages.items() if r.contaminated] == [last - 2]
    assert passages[last - 2].items_sha256 == hashlib.sha256(b"a").hexdigest() and passages[last - 2].n_hit == 15


def test_folds_follow_from_ids(spark, root):
    found = queries.document_quality(spark, root[0]).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in found)


def test_pipeline_keeps_clean_documents_only(spark, root):
    folder, texts = root
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) - {0, 1} <= ids and not ids & {*range(60, 120), 120, 121, 122}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == ids
