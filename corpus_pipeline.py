"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the same schema, including any extra columns. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.decontamination.overlap import decontaminate
from filmfold.llm.language.identifier import (
    fit_language_model,
    filter_by_language_score,
)
from filmfold.llm.minhash.dedup import drop_near_duplicates
from filmfold.llm.mixing.mixer import MixSettings, apply_mix, plan_mix
from filmfold.llm.mixing.targets import round_robin_weights
from filmfold.llm.queries import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    held_out,
    read_table,
    tokenizer_file,
)
from filmfold.llm.tokens.shards import token_checksums, write_tokens
from filmfold.sources.folders import new_folder
from filmfold.sources.tables import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language above 50% probability.

    The model is trained on the labelled documents. Unlabelled documents can still pass the filter.
    """
    return filter_by_language_score(docs, fit_language_model(docs.filter(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them.

    Documents without a source are treated as a separate source. Those without words are dropped.
    """
    plan = plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), MixSettings(whole_documents=True)
    )
    return apply_mix(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids, preserving the mix order, and return the token checksums.

    Files are written under the shared directory to a new path, returned in the ``folder`` column.
    """
    output_dir = new_folder(spark, "tokens")
    write_tokens(
        docs, output_dir, tokenizer_file(), EOS_TOKEN_ID, by_word=True, sort=False
    )
    return token_checksums(spark, output_dir).withColumn("folder", F.lit(output_dir))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mix", mix_sources),
    ("token_output", encode_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet for the next stage.

    A rerun with the same ``output`` directory resumes after the last completed stage.
    """
    output = output or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
