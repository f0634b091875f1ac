"""The archive, the source mix, the URL filter and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib

import corpus_pipeline
import pytest

from cellwatch.llm import mixing, url_templates, warc_archive


def test_archive_restores_every_record(spark, tmp_path):
    rows = [(5, "http://a/\r\nx", "same\r\n\r\nWARC/1.1\r\n"), (2, None, "same\r\n\r\nWARC/1.1\r\n"), (9, "http://b", None), (7, "http://c", ""), (1, "http://d", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    warc_archive.write_archive(pages, str(tmp_path / "warc"), "2031-03-03T00:00:00Z")
    stored = warc_archive.read_records(spark, str(tmp_path / "warc"))
    assert stored.where("payload is not null").count() == 3  # equal payloads are stored once
    got = {r["page_id"]: r for r in warc_archive.restore_records(stored).collect()}
    for page_id, _, payload in rows:
        data = (payload or "").encode()
        assert bytes(got[page_id]["payload"]) == data and got[page_id]["payload_bytes"] == len(data)
        assert got[page_id]["digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r["refers_to"] for i, r in got.items()} == {5: 2, 2: None, 9: 7, 7: None, 1: None}
    warc_archive.write_archive(pages.limit(0), str(tmp_path / "none"), "2031-03-03T00:00:00Z")
    assert warc_archive.read_records(spark, str(tmp_path / "none")).count() == 0


def test_large_pages_give_small_files_and_batches(spark, tmp_path):
    """Pages of several MB: no file or batch holds many of them."""
    pages = spark.range(40).selectExpr("id AS page_id", "'http://a' AS url", "repeat(concat('page ', id % 30, ' '), 500000) AS payload")
    warc_archive.write_archive(pages.coalesce(1), str(tmp_path / "warc"), "2031-03-03T00:00:00Z")
    files = spark.read.format("binaryFile").load(str(tmp_path / "warc/*.gz")).select("content").toArrow().to_batches()
    counts = [batch.num_rows for batch in warc_archive._read_files(iter(files))]
    assert sum(counts) == 40 and max(counts) <= 12 and sum(len(b) for b in files) >= 3
    restored = warc_archive.restore_records(warc_archive.read_records(spark, str(tmp_path / "warc")))
    got = restored.selectExpr("page_id", "sha1(payload) AS s", "refers_to").join(pages, "page_id").where("s = sha1(payload)")
    assert got.count() == 40 and got.where("refers_to = page_id - 30").count() == 10


def test_targets_fill_up_to_their_limits(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 200}
    sized = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    # a and the null source stop at twice their size; b and c share the rest 2 : 1
    assert got == {"a": 20, None: 400, "b": pytest.approx(1430), "c": pytest.approx(715)}


def test_mix_comes_near_its_targets(spark, folder):
    rows = [(i, "w " * (1 + i * 37 % 90), ("a", "b", "c")[i % 3] if i % 10 else None) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "a"), (3001, "w " * 5000, "b")], "doc_id long, text string, source string")
    where = folder(documents=docs)
    got = mixing.mix_documents(spark, where).collect()
    assert len(got) == 3002 and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert sorted(got) == sorted(mixing.mix_documents(spark, where).collect())


def test_odds_lean_towards_long_documents(spark, monkeypatch):
    """Unequal odds within a source, its target still met; the end is found through cells in cells."""
    monkeypatch.setattr(mixing, "SORTED_ROWS", 2)
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a' AS source", "if(id % 2 = 0, 5L, 50L) AS size")
    more = spark.range(4000).selectExpr("id + 4000 AS doc_id", "'b' AS source", "10L AS size")
    sized = docs.union(more)
    plan = mixing.mixing_plan(sized, share=0.5, weights=(1, 1))
    got = mixing.with_copies(sized, plan).where("source = 'a'").collect()
    share = {n: sum(r["copies"] for r in got if r["size"] == n) / 2000 for n in (5, 50)}
    assert sum(r["copies"] * r["size"] for r in got) == pytest.approx(got[0]["target"], abs=50)
    assert 1.5 < share[50] / share[5] < 8
    assert got == mixing.with_copies(sized.repartition(7), plan).where("source = 'a'").orderBy("doc_id").collect()


def test_url_parts_and_rules(spark):
    urls = {
        1: ("HTTP://WWW.Example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("http://blog.example.com/en/2", "blog.example.com", "/en/2", "example.com/en/", "block"),
        3: ("http://shop.com", "shop.com", "", None, "allow"),
        4: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        5: ("no scheme/x", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("http://x.net?a=/es/", "x.net", "", None, "allow"),
        8: ("http://x.net/es/8", "x.net", "/es/8", "net/es/", "block"),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_ruled_urls(spark):
    known = [(i, f"http://x.net/es/{i}") for i in range(60)]
    pages = spark.createDataFrame([*known, (100, "http://x.net/es"), (101, "http://x.net/en/5")], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(pages).where("rule is null").collect()}
    assert got == {100: "block", 101: "allow"}


@pytest.mark.parametrize("known", [60, 20_000])
def test_unruled_sections_stay_allowed_on_hosts_of_any_size(spark, known):
    """Beside many blocked urls, neither a rare section nor unique names are blocked."""
    blocked = spark.range(known).selectExpr("id AS page_id", "concat('http://', if(id % 2 = 0, 'x', 'y'), '.net/es/', id) AS url")
    names = spark.range(200).selectExpr("-1 - id AS page_id", "concat('http://y.net/', translate(id, '0123456789', 'abcdefghij')) AS url")
    rare = spark.createDataFrame([(-1000, "http://x.net/en/5"), (-1001, "http://x.net/es")], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_templates.judge_urls(blocked.union(names).union(rare)).where("rule is null").collect()}
    assert len(got) == 202 and [i for i, verdict in got.items() if verdict == "block"] == [-1001]


def test_pipeline_keeps_columns_and_runs_on_empty_tables(spark, odd_docs, no_docs, folder):
    labels = spark.createDataFrame([], "doc_id long, quality int")


    where = folder(labels=labels, documents=odd_docs)
    for docs, rows in ((odd_docs, True), (no_docs, False)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.materialize(stage(spark, docs, where), "stage")
            assert docs.columns == columns, name
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, where).count() > 0) == rows
