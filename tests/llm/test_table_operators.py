"""Embedding links and web archives against brute force, on rows made up for the tests."""

import numpy as np

from ledgerlens.llm import embeddings, warc
from ledgerlens.session import fresh_dir


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 40)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 48))
    rows = [(i, (centres[i % 12] + random.normal(size=48) * 0.2).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(5)]
    bad = [(300, None), (301, []), (302, [0.0] * 48), (303, [float("nan")] * 48), (304, [None] * 48), (305, [1.0])]
    vectors = np.array([x for _, x in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.95
    ids = np.array([i for i, _ in rows])
    labels = ids.copy()
    for _ in range(len(labels)):
        labels = np.array([labels[row | own].min() for row, own in zip(linked, np.eye(len(ids), dtype=bool), strict=True)])
    wanted = {i: (int(row.sum()) - 1, int(label)) for i, row, label in zip(ids.tolist(), linked, labels, strict=True)}
    wanted |= {i: (0, i) for i, _ in bad}
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = {row["id"]: (row["n_links"], row["component"]) for row in embeddings.near_duplicates(table).collect()}
    assert found == wanted
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_archives_round_trip_and_repeat(spark):
    rows = [(i, f"http://example.com/{i}", f"<p>{i % 7}é</p>" * 50) for i in range(40)] + [(90, None, None), (91, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [fresh_dir(spark, "archives") for _ in range(2)]
    sums = [
        {(x["file"], x["sha256"]) for x in warc.write_archives(pages, folder, roll_bytes=2000, shards=3).collect()}
        for folder in folders
    ]
    assert sums[0] == sums[1] and len(sums[0]) > 3
    newest = {html or "": page for page, _, html in rows}
    found = {row["page_id"]: row for row in warc.read_archives(spark, folders[0]).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, original = (html or "").encode(), newest[html or ""]
        row = found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert row["refers_to"] == (None if original == page else original)
        assert row["payload"] == (payload if original == page else None)


def test_repeated_page_ids_lose_no_payload(spark):
    rows = [(5, "a", "first"), (5, "a", "second"), (9, "b", "first"), (None, "c", "first"), (9, "b", "first")]
    folder = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, shards=2)
    read = warc.read_archives(spark, folder)
    assert read.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = [(x["page_id"], x["refers_to"], x["payload"] and bytes(x["payload"])) for x in read.collect()]
    assert sorted(found, key=str) == sorted(
        [(5, 9, None), (5, None, b"second"), (9, None, b"first"), (9, None, b"first"), (None, None, b"first")], key=str
    )
