"""Queries over a folder of small tables, on rows made up for the tests."""

import hashlib

from ledgerlens.llm import queries
from ledgerlens.session import fresh_dir


def test_personal_data_counts_each_kind(spark):
    # Invented addresses and numbers.
    texts = [
        "mail a@b.example.com or c@d.example.com from 10.0.0.1",
        "card 4111111111111111, call +1 (212) 555-0000",
        "plain words",
        "",
        None,
    ]
    folder = fresh_dir(spark, "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {row["doc_id"]: row for row in queries.document_personal_data(spark, folder).collect()}
    counts = {i: tuple(row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")) for i, row in found.items()}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 1), 2: (0,) * 4, 3: (0,) * 4, 4: (0,) * 4}
    assert found[0]["spans"] == "email:5:20,email:24:39,ip:45:53"
    assert found[0]["base_sha256"] == hashlib.sha256(found[0]["spans"].encode()).hexdigest()
