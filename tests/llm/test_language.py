import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmfold.llm.language import identifier
from filmfold.llm.language.ftrl import Ftrl, find_best_temperature, softmax
from filmfold.llm.language.identifier import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from filmfold.llm.language.ngrams import N_FEATURES, count_ngrams, tf_idf
from filmfold.llm.queries import document_languages, held_out, read_table
from tests.llm.support import add_conflicting_columns, read_sample_rows, table
from tests.support import rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    result = document_languages(spark, str(sample_dir)).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    masked_columns = {
        "lang": F.when(held_out(), "xx").otherwise(F.col("lang")),
        "source": F.lit(""),
    }
    masked_df = (
        read_table(spark, data_dir, "documents")
        .withColumns(masked_columns)
        .repartition(5)
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = rows(document_languages(spark, data_dir))
    assert rows(document_languages(spark, str(tmp_path))) == expected


def test_scores_are_calibrated_on_short_held_out_texts(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(identifier, "TEXTS_PER_LEARNER", 200)
    documents = read_table(spark, str(sample_dir), "documents")
    model = fit_language_model(documents.filter(~held_out()))
    held_out_docs = documents.filter(held_out() & (F.length("text") > 500)).collect()
    snippets = [
        (doc.text[start : start + 10], doc.lang)
        for doc in held_out_docs
        for start in range(0, 400, 40)
    ]
    predictions = model.predict(pa.array([text for text, _ in snippets])).to_pylist()
    accuracy = np.mean(
        [pred["lang_pred"] == lang for pred, (_, lang) in zip(predictions, snippets)]
    )
    assert accuracy > 0.9
    assert np.mean([pred["score"] for pred in predictions]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_ngrams_are_counted_per_text():
    texts = {"Ab, 12 AB!": " ab ab ", "": "", "1 2": "", "Éé\nя": " éé я ", "b": " b "}
    counts = count_ngrams(pa.array(list(texts)))
    for row, normalized in enumerate(texts.values()):
        ngrams = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(ngrams.values())


def test_idf_includes_documents_outside_training_sample(spark):
    docs = table(
        spark,
        [(n, f"{'q' if n < 30 else 'z'} {n}", "xx") for n in range(100)],
        LABELLED_SCHEMA,
    )
    idf = fit_language_model(docs, sample_rows=5).idf[
        count_ngrams(pa.array(["q"])).features
    ]
    assert (idf.min(), idf.max()) == (1, pytest.approx(1 + math.log(101 / 31)))


def test_learns_language_with_only_duplicate_texts(spark):
    docs = [
        (n, text, lang) for text, lang in zip("abcdef", "uvwxyz") for n in range(300)
    ]
    model = fit_language_model(table(spark, docs, LABELLED_SCHEMA), sample_rows=6)
    assert model.languages == tuple("uvwxyz")


def test_l1_penalty_produces_sparse_weights():
    texts = pa.array(["the cat", "the hat", "der hut", "der mut"] * 8)
    vectors = tf_idf(count_ngrams(texts), np.ones(N_FEATURES))
    labels = np.array([0, 0, 1, 1] * 8)
    learners = Ftrl(l1=0.0), Ftrl(l1=1.0)
    dense, sparse = (
        learner.weights(*learner.learn(vectors, labels, 2)) for learner in learners
    )
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense)
    assert np.array_equal(vectors.times(sparse).argmax(axis=1), labels)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((4_000, 1))).sum(axis=1)
    assert find_best_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "the other thing", "en"),
        *[(1, "это другая вещь", "ru")] * 2,
        (2, None, "de"),
    ]
    docs += [(3, "", "de"), (4, "12 ?", "de"), (5, "вещь", None)]
    docs.append((6, "1 " * 400_000 + "thing", None))
    docs_df = add_conflicting_columns(table(spark, docs, LABELLED_SCHEMA))
    model = fit_language_model(docs_df)
    predictions = rows(identify_language(docs_df, model), "doc_id", "language.*")
    assert [row[1] for row in predictions] == [
        "en",
        "ru",
        "ru",
        "und",
        "und",
        "und",
        "ru",
        "en",
    ]
    assert [row[2] for row in predictions[3:6]] == [0, 0, 0]

    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert set(rows(identify_language(docs_df, empty_model), "language.*")) == {
        ("und", 0)
    }
    for filtered_df in (
        filter_by_language_score(docs_df, model),
        filter_by_language_score(docs_df, empty_model),
    ):
        assert filtered_df.columns == docs_df.columns
        assert rows(filtered_df, "doc_id") == [(None,), (1,), (1,), (5,), (6,)]
    assert identify_language(table(spark, []), model).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abÉ語\U0001f600 1\n"), max_size=6),
    st.integers(1, 150),
)
def test_ngram_counts_are_independent_of_chunk_size(texts, max_bytes):
    array = pa.array(texts, pa.string())
    assert all(map(np.array_equal, count_ngrams(array, max_bytes), count_ngrams(array)))


def test_peak_memory_does_not_grow_with_text_length():
    def measure_peak_bytes(n_words):
        text = pa.array(["wörter" * n_words])
        tracemalloc.start()
        try:
            assert count_ngrams(text).values.sum(dtype=float) == 3 * (6 * n_words + 1)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    count_ngrams(pa.array(["fills the table of symbols"]))
    assert measure_peak_bytes(2_000_000) < 1.1 * measure_peak_bytes(300_000)
