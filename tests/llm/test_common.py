from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmfold.llm.common.files import write_parts
from filmfold.llm.common.texts import (
    CHARACTER_BOUNDARY,
    ROW_BYTES,
    hash_words,
    chunk_texts,
    map_words,
    iter_slices,
    split_words,
)
from filmfold.llm.common.workers import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_text_workers,
)
from filmfold.llm.queries import document_languages, secret_scan, token_round_trip
from tests.llm.support import ascii_lower, words_of

TEXTS = st.lists(st.none() | st.text("aA\x00é€ \t\n\x1c", max_size=40), max_size=8)


@given(TEXTS)
def test_splits_and_hashes_words(texts):
    words, counts = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    word_hashes = set(zip(words.to_pylist(), hash_words(words).tolist()))
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len({value for _, value in word_hashes})
    )


@given(TEXTS, st.integers(1, 400))
def test_slices_cover_all_rows_within_byte_limit(texts, max_bytes):
    batches = [
        texts[row_slice]
        for row_slice in iter_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    for batch in batches:
        n_bytes = sum(len((text or "").encode()) + ROW_BYTES for text in batch)
        assert n_bytes <= max_bytes or len(batch) == 1


@given(TEXTS, st.integers(1, 20))
def test_chunks_are_bounded_and_reassemble_to_original_texts(texts, chunk_bytes):
    array = pa.array(["skipped", *texts, "skipped"], pa.string())[1:-1]
    chunks, offsets = chunk_texts(array, CHARACTER_BOUNDARY, chunk_bytes)
    chunks = chunks.fill_null("").to_pylist()
    assert ["".join(chunks[start:end]) for start, end in pairwise(offsets)] == [
        text or "" for text in texts
    ]
    assert all(len(chunk.encode()) <= chunk_bytes + 3 for chunk in chunks)


@given(TEXTS, st.integers(1, 200))
def test_chunking_preserves_word_boundaries(texts, max_bytes):
    def split_and_hash(batch):
        words, n_words = split_words(batch)
        return hash_words(words), n_words

    array = pa.array(texts, pa.string())
    assert all(
        map(
            np.array_equal,
            map_words(split_and_hash, array, max_bytes),
            split_and_hash(array),
        )
    )


def test_default_batch_size_limit_applies_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    configure_text_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    configure_text_workers(spark)
    texts = spark.range(1_000, numPartitions=1).selectExpr("repeat('a', 10000) AS text")
    assert (
        max(texts.mapInArrow(get_batch_sizes, "n_bytes long").collect()).n_bytes
        < 1.1 * BATCH_BYTES
    )


def test_failed_task_commits_no_part_file(spark, tmp_path):
    def write_partition(batches, sink):
        sink.write(b"ids")
        if next(batches)["id"][0].as_py() < 0:
            raise OSError("lost")
        return {"n": 1}

    def write_row(row_id, dir_name):
        df = spark.range(row_id, row_id + 1, numPartitions=1)
        return write_parts(
            df, str(tmp_path / dir_name), ".bin", write_partition, "n long"
        )

    with pytest.raises(Exception, match="lost"):
        write_row(-1, "failed")
    with pytest.raises(Exception, match="already exists"):
        write_row(1, "failed")
    committed_file = tmp_path / "whole" / write_row(1, "whole").first().file
    assert list(tmp_path.glob("*/part-*")) == [committed_file]
    assert committed_file.read_bytes() == b"ids"


@pytest.mark.parametrize("query", [secret_scan, token_round_trip, document_languages])
def test_queries_tolerate_invalid_utf8(spark, tmp_path, query):
    # The corrupt data is synthetic.
    invalid_utf8_sql = (
        "SELECT 0L AS doc_id, 'token: ' || string(X'FFC3') AS text, 'en' AS lang"
    )
    spark.sql(invalid_utf8_sql).write.parquet(str(tmp_path / "documents.parquet"))
    assert len(query(spark, str(tmp_path)).collect()) == 1
