"""Writing web pages to sharded WARC archives, repeatably, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import batches_of, filesystem, written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive file is closed once it has this many compressed bytes.
ROLL_BYTES = 16_000_000


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None, url: str | None) -> str:
    """The same page gets the same record id in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url}')}>"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the WARC record of a page; a revisit has headers only."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page, url),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "Content-Type": "text/html; charset=utf-8",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "X-Page-ID": "" if page is None else page,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-ID": refers_to}
        payload = b""
    fields["Content-Length"] = len(payload)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", compresslevel=4, mtime=0)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a larger id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = written(pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size")), "digests")
    newest = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    repeated = newest.where("copies > 1").drop("copies")
    found = digests.where(F.col("size") >= least_bytes).join(repeated, "digest").where("page_id < refers_to")
    return found.select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    roll_bytes: int = ROLL_BYTES,
    shards: int | None = None,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the manifest.

    Pages are range-sorted by page_id; each range is one shard, whose files roll by compressed
    size. Of pages with an equal payload of at least ``least_revisit_bytes``, the one with the
    largest id is a response and the others revisit it. Null html is an empty payload.

    A file is written under the name of its attempt and then renamed, so a task that runs again
    replaces its files and a reader never sees half of one. The manifest (file, records, bytes,
    sha256) lists what counts; it lies beside the archives in ``manifest/``. The same pages give
    the same bytes. Rows without a page_id come first; rows that repeat a page_id each get a record.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    revisits = _revisits(rows, least_revisit_bytes).select(
        "page_id", F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"
    )
    # A revisit's target travels as a row of its own, with the payload's digest for a url, which sorts
    # right before the page.
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).union(revisits)
    ranges = [shards] if shards else []
    sorted_rows = both.repartitionByRange(*ranges, "page_id").sortWithinPartitions(
        "page_id", F.desc_nulls_last("refers_to"), "url", "html"
    )
    sorted_rows = sorted_rows.withColumn("shard", F.spark_partition_id())
    schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def shard_files(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = filesystem(folder)
        attempt, number, held, records, target = uuid.uuid4().hex, 0, io.BytesIO(), 0, {}
        shard, current = 0, None

        def commit() -> tuple:
            name, data = f"pages-{shard:06d}-{number:06d}.warc.gz", held.getvalue()
            with store.open_output_stream(f"{root}/.{name}.{attempt}") as file:
                file.write(data)
            store.move(f"{root}/.{name}.{attempt}", f"{root}/{name}")
            return name, records, len(data), hashlib.sha256(data).hexdigest()

        for batch in source:
            for page, url, html, refers_to, shard in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                if page != current:
                    current, target = page, {}
                if refers_to is not None:
                    target[url] = refers_to
                    continue
                payload = (html or "").encode()
                original = target.get(hashlib.sha256(payload).hexdigest()) if target else None
                held.write(record(page, url, payload, payload_digest(payload), original, date))
                records += 1
                if held.tell() >= roll_bytes:
                    yield commit()
                    number, held, records = number + 1, io.BytesIO(), 0
        if records:
            yield commit()

    store, root = filesystem(folder)
    store.create_dir(root, recursive=True)
    manifest = sorted_rows.mapInArrow(
        lambda source: batches_of(shard_files(source), schema), "file string, records long, bytes long, sha256 string"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record in an archive file."""
    with gzip.open(io.BytesIO(data)) as file:
        while file.readline():  # the version line
            fields = {}
            while (line := file.readline().decode().rstrip("\r\n")) != "":
                name, _, value = line.partition(": ")
                fields[name] = value
            yield fields, file.read(int(fields["Content-Length"]))
            file.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest lists.

    Returns (page_id, url, record_id, record_type, refers_to, payload_bytes, payload_digest, payload);
    the payload of a revisit is null, its length and digest are those of the page it refers to.
    A response whose payload does not match its digest stops the job.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_id", pa.string()), ("record_type", pa.string())]
        + [("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def records(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = filesystem(folder)
        for batch in source:
            for name, checksum in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    data = file.read()
                if hashlib.sha256(data).hexdigest() != checksum:
                    raise ValueError(f"{name} differs from its manifest")
                for fields, block in parse_records(data):
                    kind = fields["WARC-Type"]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and payload_digest(block) != digest:
                        raise ValueError(f"{name}: {fields['WARC-Record-ID']} differs from its digest")
                    page, original = fields["X-Page-ID"], fields.get("X-Refers-To-Page-ID")
                    yield (
                        int(page) if page else None,
                        fields["WARC-Target-URI"],
                        fields["WARC-Record-ID"],
                        kind,
                        int(original) if original else None,
                        len(block) if kind == "response" else int(fields["X-Payload-Length"]),
                        digest,
                        block if kind == "response" else None,
                    )

    # The list of files is small, but each stands for much work: a stated number keeps it spread over tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.read.parquet(f"{folder}/manifest").select("file", "sha256").repartition(tasks)
    return files.mapInArrow(
        lambda source: batches_of(records(source), schema, 256),
        "page_id long, url string, record_id string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )
