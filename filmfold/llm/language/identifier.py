"""Train a language identifier on labelled documents and apply it to a corpus.

Document frequencies are computed over all labelled documents. The classifier is fitted on a bounded
sample: each task trains on one shard, and the optimizer states are averaged. Only the model, whose
size is fixed by the feature and language counts, and the calibration scores reach the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmfold.llm.common.columns import uniform, sanitize_utf8
from filmfold.llm.common.files import Batches
from filmfold.llm.common.texts import map_slices, iter_slices
from filmfold.llm.common.workers import configure_text_workers
from filmfold.llm.language.ftrl import Ftrl, find_best_temperature, softmax
from filmfold.llm.language.ngrams import (
    N_FEATURES,
    SparseRows,
    count_ngrams,
    stack_rows,
    tf_idf,
)
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, measure

UNDETERMINED = "und"
# Augment each sampled text with excerpts of these lengths so the model handles short texts.
EXCERPT_CHARACTERS = (12, 30, 90)
# Hold out every Nth sampled text for calibration.
CALIBRATE_EVERY = 8
TEXTS_PER_LEARNER = 800


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated linear classifier. ``weights`` has one row per entry in ``languages``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language (``lang_pred``) and probability (``score``)."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows = tf_idf(count_ngrams(texts), self.idf)
            has_features = np.diff(rows.bounds) > 0
            probs = softmax(rows.times(self.weights)[has_features] / self.temperature)
            predictions[has_features] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_features] = probs.max(axis=1)
        columns = {"lang_pred": pa.array(predictions, pa.string()), "score": scores}
        return pa.record_batch(columns).to_struct_array()


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 6_000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a model on the (text, lang) rows with a non-null language and at least one letter.

    The classifier uses a hash-based stratified sample of distinct, untruncated texts. Each language
    is capped at an equal share of ``sample_rows``, rounded up. If there are no valid rows, the
    model has no languages.
    """
    configure_text_workers(labelled_df.sparkSession)
    valid_df = labelled_df.select(sanitize_utf8("text"), sanitize_utf8("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    n_distinct = F.count_distinct(F.xxhash64("text")).alias("n_distinct")
    counts_df = valid_df.groupBy("lang").agg(F.count("*").alias("n_texts"), n_distinct)
    language_counts = measure(counts_df, n_texts=F.sum("n_texts"))
    frequencies = _document_frequencies(valid_df)
    idf = (
        1 + np.log((1 + (language_counts.figures["n_texts"] or 0)) / (1 + frequencies))
    ).astype(np.float32)
    sample = measure(
        _sample_texts(valid_df, language_counts, sample_rows),
        languages=F.collect_set("lang"),
    )
    languages = tuple(sorted(sample.figures["languages"]))
    n_learners = max(1, math.ceil(sample.n_rows / TEXTS_PER_LEARNER))
    train_df = sample.frame.filter("NOT calibrates")
    weights = _fit_weights(train_df, languages, idf, learner, n_learners)
    model = LanguageModel(languages, idf, weights, temperature=1.0)
    return replace(
        model, temperature=_fit_temperature(sample.frame.filter("calibrates"), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, a struct of ``lang_pred`` and its probability ``score``, from ``text``.

    Texts are never truncated. The result is "und" with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties resolve to the language that sorts first. Rows
    are processed independently. An existing ``language`` column is overwritten, and all other
    columns are preserved.
    """
    configure_text_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return map_slices(broadcast_model.value.predict, texts)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it at every reference.
    predict_udf = predict_language.asNondeterministic()
    return docs.withColumn("language", predict_udf(sanitize_utf8("text")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language probability is at least ``min_score``, preserving all columns.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    score = F.col("language.score")
    return scored_df.filter((score > 0) & (score >= min_score)).select("row.*")


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the documents containing each feature, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(N_FEATURES, np.int64)
        for texts in (batch["text"] for batch in batches):
            for row_slice in iter_slices(texts):
                np.add.at(totals, count_ngrams(texts[row_slice]).features, 1)
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "n_texts": totals[seen_features]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "feature long, n_texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["n_texts"].to_numpy(), N_FEATURES
    )


def _sample_texts(
    docs: DataFrame, language_counts: SizedFrame, sample_rows: int
) -> DataFrame:
    """Sample distinct texts per language by lowest ``draw``; ``calibrates`` flags held-out rows."""
    rows_per_language = sample_rows / max(language_counts.n_rows, 1)
    hashed_df = skew_join(docs, language_counts, "lang").select(
        "text", "lang", (uniform("text", "lang") * F.col("n_distinct")).alias("draw")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # ``draw`` approximates the rank, so pre-filtering on it leaves few extra rows to sort.
    candidates_df = hashed_df.filter(
        F.col("draw") < rows_per_language + 5 * math.sqrt(rows_per_language) + 20
    )
    ranked_df = candidates_df.distinct().withColumn("place", rank)
    sample_df = ranked_df.filter(F.col("place") <= math.ceil(rows_per_language))
    return sample_df.withColumn("calibrates", F.col("place") % CALIBRATE_EVERY == 0)


def _fit_weights(
    train_df: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    learner: Ftrl,
    n_learners: int,
) -> np.ndarray:
    def train_shard(texts: pa.Table) -> pa.Table:
        examples = _build_training_examples(
            texts.sort_by("draw").to_batches(), languages, idf
        )
        z, sqrt_n = learner.learn(*examples, len(languages))
        flat_indices = np.flatnonzero(sqrt_n)
        return pa.table(
            {
                "cell": flat_indices,
                "pull": z.flat[flat_indices],
                "root": sqrt_n.flat[flat_indices],
            }
        )

    shards = train_df.withColumn(
        "part", F.pmod(F.xxhash64("draw"), F.lit(n_learners))
    ).groupBy("part")
    states_df = shards.applyInArrow(train_shard, "cell long, pull float, root float")
    flat_indices, *sums = map(
        np.asarray, states_df.groupBy("cell").sum("pull", "root").toArrow().columns
    )
    means = (
        np.bincount(flat_indices, total / n_learners, len(languages) * N_FEATURES)
        for total in sums
    )
    return learner.weights(*means).astype(np.float32).reshape(-1, N_FEATURES)


def _fit_temperature(calibration_df: DataFrame, model: LanguageModel) -> float:
    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows, labels = _build_training_examples([batch], model.languages, model.idf)
            yield pa.record_batch(
                {"scores": rows.times(model.weights).tolist(), "label": labels}
            )

    scored = calibration_df.mapInArrow(
        score_partition, "scores array<double>, label long"
    ).toArrow()
    return find_best_temperature(
        np.array(scored["scores"].to_pylist()), scored["label"].to_numpy()
    )


def _build_training_examples(
    batches: Iterable[pa.RecordBatch], languages: tuple[str, ...], idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return TF-IDF vectors and labels for the full texts and their excerpts."""
    matrices, labels = [], []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts = batch["text"][row_slice].to_pylist()
            excerpts = (
                [_excerpt(text, length) for text in texts]
                for length in EXCERPT_CHARACTERS
            )
            for variant_texts in (texts, *excerpts):
                matrices.append(tf_idf(count_ngrams(pa.array(variant_texts)), idf))
                labels += map(languages.index, batch["lang"][row_slice].to_pylist())
    stacked = stack_rows(matrices)
    nonempty_indices = np.flatnonzero(np.diff(stacked.bounds))
    return stacked.take(nonempty_indices), np.array(labels)[nonempty_indices]


def _excerpt(text: str, length: int) -> str:
    start = zlib.crc32(text.encode(), length) % max(len(text) - length + 1, 1)
    return text[start : start + length]
