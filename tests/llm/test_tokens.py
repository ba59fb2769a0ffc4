import io
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmfold.llm.queries import EOS_TOKEN_ID, token_round_trip, tokenizer_file
from filmfold.llm.tokens import encoding, simple8b
from filmfold.llm.tokens.shard_format import SEGMENT_IDS, ShardReader, ShardWriter
from filmfold.llm.tokens.shards import read_tokens, write_tokens
from tests.llm.support import add_conflicting_columns, read_sample_rows, table
from tests.support import rows

RUNS = st.lists(st.tuples(st.integers(0, 60), st.integers(1, 300)), max_size=8)
TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\v\r\x00\x1c\x85 ̸́'Σİ<1", "'s", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def by_word(tokenizer):
    return encoding.WordEncoder(tokenizer.to_str())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


def test_sample_round_trip_matches_tokenizer_output(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = encode_with_eos(tokenizer, doc["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert rows(token_round_trip(spark, str(sample_dir))) == expected


@settings(deadline=None)
@given(RUNS, st.sampled_from([1, 7, 256, 1_024]))
def test_simple8b_blocks_round_trip(runs, block_size):
    values = np.array(
        [(1 << bits) - 1 for bits, count in runs for _ in range(count)], np.uint64
    )
    words, offsets = simple8b.pack(values, block_size)
    assert simple8b.unpack(words).tolist() == values.tolist()
    for block in range(len(offsets) - 1)[:5]:
        decoded = simple8b.unpack(words[offsets[block] : offsets[block + 1]])
        assert decoded.tolist() == values[block * block_size :][:block_size].tolist()


def test_each_simple8b_selector_packs_one_full_word():
    for selector, (count, width) in enumerate(zip(simple8b.COUNTS, simple8b.WIDTHS)):
        words, _ = simple8b.pack(
            np.full(count, (1 << int(width)) - 1, np.uint64), 1_024
        )
        assert words.tolist() == [selector << 60 | (1 << int(count * width)) - 1]
    with pytest.raises(ValueError, match="60 bits"):
        simple8b.pack(np.array([1 << 60], np.uint64), 8)


def test_shard_supports_range_reads_and_escapes_rare_ids():
    rng = np.random.default_rng(1)
    ids = (40_000 + np.minimum(rng.zipf(1.3, 2 * SEGMENT_IDS + 77), 9_000)).astype(
        np.uint32
    )
    ids[::501] = rng.integers(0, 1 << 32, len(ids[::501]))
    sink = io.BytesIO()
    writer = ShardWriter(sink)
    writer.add(pa.array([3, None]), ids, np.array([5, len(ids) - 5]))
    assert writer.finish() == {"n_documents": 2, "n_ids": len(ids)}
    assert sink.tell() < 1.6 * len(ids)

    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    assert reader.doc_ids.to_pylist() == [3, None]
    spans = [
        (0, len(ids)),
        (1_023, 1_025),
        (2_048, 2_048),
        (SEGMENT_IDS - 9, len(ids) - 1),
    ]
    for start, stop in spans:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(sink.getvalue()[:-1]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, by_word, texts):
    ids, lengths = by_word.encode(pa.array(texts))
    ids_per_text = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert ids_per_text == [encode_with_eos(tokenizer, text)[:-1] for text in texts]


def test_word_cache_eviction_preserves_token_ids(tokenizer, by_word, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 40)
    for text in ("one two three four five", "three unheard words", "one"):
        assert (
            by_word.encode(pa.array([text]))[0].tolist()
            == encode_with_eos(tokenizer, text)[:-1]
        )


def test_chunking_long_texts_preserves_token_ids(tokenizer, by_word, monkeypatch):
    monkeypatch.setattr(encoding, "TEXT_BATCH_BYTES", 7)
    texts = ["It's  a\tlonger text,\r\nof 12 wörter " * 5, "", "unbroken" * 9]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = by_word.encode(pa.array(texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, output):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs_df = table(spark, [(2, "two  spaces"), (1, "kept in order")]).coalesce(1)
    with pytest.raises(ValueError, match="independently"):
        write_tokens(docs_df, output, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    write_tokens(docs_df, output, tokenizer_path, EOS_TOKEN_ID, sort=False)
    first_row = read_tokens(spark, output).orderBy("start").first()
    assert (first_row.doc_id, first_row.ids) == (
        2,
        encode_with_eos(Tokenizer.from_file(tokenizer_path), "two  spaces"),
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path, tokenizer):
    docs = [
        (-1, None),
        (0, ""),
        (3, "again"),
        (3, "again"),
        (4, "very long " * 600_000),
    ]
    docs += [*((n, f"text {n}") for n in range(5, 60)), (None, "no id")]
    input_df = add_conflicting_columns(table(spark, docs[::-1]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        files_df = write_tokens(
            input_df,
            str(tmp_path / "odd"),
            tokenizer_file(),
            EOS_TOKEN_ID,
            by_word=True,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files_df.count() > 1
    start = 0
    for row, (doc_id, text) in zip(
        read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect(),
        docs,
        strict=True,
    ):
        if doc_id == 4:
            ids = [
                *encode_with_eos(tokenizer, "very long")[:-1] * 600_000,
                EOS_TOKEN_ID,
            ]
        else:
            ids = encode_with_eos(tokenizer, text)
        assert tuple(row) == (doc_id, start, len(ids), ids)
        start += len(ids)
    write_tokens(
        table(spark, []), str(tmp_path / "none"), tokenizer_file(), EOS_TOKEN_ID
    )
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []
