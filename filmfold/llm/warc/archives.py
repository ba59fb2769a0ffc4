"""Write pages to WARC archives and read archives into a DataFrame with one row per payload chunk.

Payloads are streamed between Spark and the files in chunks, so neither the writer nor the reader
buffers a whole record, and an archive may contain records larger than executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmfold.llm.common.files import Batches, open_file, write_parts
from filmfold.llm.warc.records import read_records, write_records
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint
from filmfold.scale.workers import distribute_library

CHUNK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
# Estimated bytes per chunk for the non-content columns, used when sizing a batch.
CHUNK_OVERHEAD = 1 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "content": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "intact": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and return the file manifest.

    The payload is the UTF-8 encoded html, of any length; null html gives an empty payload.
    Identical payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the one with the
    smallest page_id is written as a response record and the rest as revisit records. Null ids sort
    last, and ties are broken by url. Rows that match on all three columns produce the same record,
    written once per row. A null url is written as ``about:blank``, and line breaks in a url are
    percent-encoded. Other columns are ignored, and empty input produces no archive. ``folder`` must
    be a new directory.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        "page_id", _target_uri(F.col("url")).alias("url"), payload.alias("payload")
    )
    records = records.withColumns(
        {"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    capture_key = F.struct(F.isnull("page_id").alias("unnumbered"), "page_id", "url")
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(capture_key).alias("original"), F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
        .drop("n_records")
    )
    is_revisit = F.coalesce(F.col("original") != capture_key, F.lit(False))
    warc_records = skew_join(records, originals, "digest", "left").select(
        _record_headers(capture_key, is_revisit, captured_at)
        .cast("binary")
        .alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    chunks = _split_payloads(warc_records, chunk_bytes)
    return write_parts(chunks, folder, ".warc.gz", _write_archive, "n_records long")


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``path``, one row per payload chunk.

    Each row is identified by ``record_id`` and ``chunk_number``, and located by ``archive`` and
    ``record_number``. It holds up to ``chunk_bytes`` of payload in ``content``, with the running
    size and SHA-256 of the payload. The ``is_last`` row therefore describes the full payload, and
    is the only one with ``headers`` (lowercase names), ``http_head`` and ``intact`` populated. An
    empty payload produces one empty chunk.

    A record is not intact if it is truncated or does not match its declared digest. Bytes between
    records are skipped. Corrupt compressed data ends the archive with a row that is not intact and
    has no record id.
    """
    if chunk_bytes < 1:
        raise ValueError(f"chunk_bytes must be positive, not {chunk_bytes}.")
    distribute_library(spark)
    archive_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_fn = partial(_read_archives, chunk_bytes=chunk_bytes)
    return archive_files.select("path").mapInArrow(
        read_fn, from_arrow_schema(CHUNK_SCHEMA)
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving revisits to the referenced payload's size and digest.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to (the page_id of
    the referenced record), record_id, url, n_chunks and intact. Payload size and digest are null
    for a revisit whose referenced record is not in ``chunks``.
    """
    headers = F.col("headers")
    records = checkpoint(
        chunks.where("is_last").select(
            "record_id",
            "intact",
            F.struct(
                headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
                F.col("bytes_so_far").alias("size"),
                F.col("digest_so_far").alias("digest"),
            ).alias("own"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-refers-to"].alias("referred_id"),
            (F.col("chunk_number") + 1).alias("n_chunks"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    referenced = (
        records.groupBy(F.col("record_id").alias("referred_id"))
        .agg(F.max("own").alias("referred"))
        .join(revisits.select("referred_id").distinct(), "referred_id", "left_semi")
    )
    resolved = skew_join(revisits, referenced, "referred_id", "left")
    payload = F.when(is_revisit, F.col("referred")).otherwise(F.col("own"))
    return resolved.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        F.col("own.page_id").alias("page_id"),
        payload["size"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "record_type",
        F.col("referred.page_id").alias("refers_to"),
        "record_id",
        "url",
        "n_chunks",
        "intact",
    )


def _target_uri(url: Column) -> Column:
    url = F.coalesce(url.cast("string"), F.lit("about:blank"))
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(capture_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response record without a lookup."""
    name_hash = F.md5(
        F.concat_ws("\n", "digest", capture_key["url"], capture_key["page_id"])
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record_headers(
    capture_key: Column, is_revisit: Column, captured_at: str
) -> Column:
    """Build the WARC and HTTP headers that precede the payload."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture_key),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_bytes,
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with one line per non-null field, terminated by a blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _split_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode payloads into chunks. With no later shuffle, they stay contiguous and in order."""
    last_byte = F.greatest(F.length("payload"), F.lit(1))

    def build_chunk(start: Column) -> Column:
        return F.struct(
            F.when(start == 1, F.col("head")).alias("head"),
            F.substring("payload", start, chunk_bytes).alias("content"),
            (last_byte - start < chunk_bytes).alias("is_last"),
        )

    start_positions = F.sequence(F.lit(1), last_byte, F.lit(chunk_bytes))
    return records.select(F.inline(F.transform(start_positions, build_chunk)))


def _write_archive(batches: Batches, sink: pa.NativeFile) -> dict[str, int]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    return {"n_records": write_records(chunks, sink)}


def _read_archives(batches: Batches, chunk_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for row in _chunk_rows(batches, chunk_bytes):
        rows.append(row)
        buffered_bytes += len(row["content"]) + CHUNK_OVERHEAD
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _chunk_rows(batches: Batches, chunk_bytes: int) -> Iterator[dict]:
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(archive) as file:
            for chunk in read_records(file, chunk_bytes):
                yield {"archive": archive, **chunk._asdict()}
