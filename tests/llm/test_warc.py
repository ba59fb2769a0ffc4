import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from pathlib import Path

import pytest

from filmfold.llm.queries import ARCHIVED_PAGES_SQL, warc_round_trip
from filmfold.llm.warc.archives import describe_records, read_chunks, write_archives
from filmfold.llm.warc.records import read_records
from tests.llm.support import add_conflicting_columns, run_reference_sql, table
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"


def build_warc_record(payload: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"Content-Length: {len(payload)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    assert rows(warc_round_trip(spark, str(sample_dir))) == run_reference_sql(
        sample_dir, ARCHIVED_PAGES_SQL
    )


@pytest.mark.usefixtures("either_layout")
def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    payloads = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n" * 20,
        *["é" * 50] * 4,
    ]
    pages = [
        (200 - n, f"http://example.org/{n}", payloads[n % len(payloads)])
        for n in range(150)
    ]
    table(spark, pages, PAGE_SCHEMA).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert rows(warc_round_trip(spark, str(tmp_path))) == run_reference_sql(
        tmp_path, ARCHIVED_PAGES_SQL
    )


def test_large_payload_is_read_in_chunks_with_cumulative_digests(spark, tmp_path):
    html = "".join(random.Random(1).choices("aé€\n", k=30_000))
    archive_dir = str(tmp_path / "with space")
    write_archives(
        table(spark, [(1, "http://example.org", html)], PAGE_SCHEMA),
        archive_dir,
        chunk_bytes=777,
    )
    chunks = read_chunks(spark, archive_dir, 4_096).orderBy("chunk_number").collect()
    accumulated = b""
    for index, chunk in enumerate(chunks):
        accumulated += chunk.content
        assert len(chunk.content) <= 4_096
        assert (chunk.record_id, chunk.chunk_number) == (chunks[0].record_id, index)
        assert (chunk.bytes_so_far, chunk.is_last) == (
            len(accumulated),
            chunk is chunks[-1],
        )
        assert chunk.digest_so_far == hashlib.sha256(accumulated).hexdigest()
    assert accumulated.decode() == html
    (archive,) = Path(archive_dir).glob("*.warc.gz")
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"\r\n\r\n" + accumulated + b"\r\n\r\n")


def test_reader_streams_large_record_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(build_warc_record(bytes(64 << 20)), 1))
    tracemalloc.start()
    cumulative_sizes = [chunk.bytes_so_far for chunk in read_records(archive, 1 << 16)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cumulative_sizes[-1] == 64 << 20
    assert peak_bytes < 4 << 20


def test_reader_flags_corrupt_records_and_continues():
    def read_intact_flags(content):
        return [
            chunk.intact
            for chunk in read_records(io.BytesIO(content), 4)
            if chunk.is_last
        ]

    # The records are deliberately corrupted for this test.
    sha1 = base64.b32encode(hashlib.sha1(b"right").digest()).decode()
    digest_header = f"WARC-Payload-Digest: sha1:{sha1}"
    valid = build_warc_record(b"right", digest_header)
    corrupt = build_warc_record(b"wrong", digest_header)
    assert read_intact_flags(valid + b"junk\n" + corrupt + valid + valid[:-6]) == [
        True,
        False,
        True,
        False,
    ]
    assert read_intact_flags(gzip.compress(valid) + gzip.compress(valid)[:12]) == [
        True,
        False,
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    html = "<p>" * 40
    pages = [
        (None, "a", html),
        (7, "b", html),
        (7, "b", html),
        (7, "c", html),
        (8, None, None),
    ]
    pages.append((9, "x\r\nContent-Length: 0", "short"))
    write_archives(
        add_conflicting_columns(table(spark, pages, PAGE_SCHEMA)), str(tmp_path / "odd")
    )
    records_df = describe_records(read_chunks(spark, str(tmp_path / "odd")))
    assert rows(
        records_df, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "a", "revisit", 7, 120),
        *[(7, "b", "response", None, 120)] * 2,
        (7, "c", "revisit", 7, 120),
        (8, "about:blank", "response", None, 0),
        (9, "x%0D%0AContent-Length: 0", "response", None, 5),
    ]
    assert write_archives(
        table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert describe_records(read_chunks(spark, str(tmp_path / "none"))).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_archives(table(spark, pages, PAGE_SCHEMA), str(tmp_path / "odd"))
