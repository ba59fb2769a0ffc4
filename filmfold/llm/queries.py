"""Queries that run each corpus operator on full tables, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``embeddings`` and ``benchmark``.
Queries that write files use ``output``, which defaults to a new subfolder of the shared folder.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.decontamination.overlap import with_overlap
from filmfold.llm.embeddings.dedup import find_near_duplicate_vectors
from filmfold.llm.extraction.main_text import extract_main_text
from filmfold.llm.language.identifier import fit_language_model, identify_language
from filmfold.llm.licenses.scan import scan_licenses
from filmfold.llm.minhash.dedup import find_near_duplicates
from filmfold.llm.mixing.mixer import plan_mix, summarize_usage
from filmfold.llm.mixing.targets import round_robin_weights
from filmfold.llm.secrets.scan import FIXED_KINDS, scan_secrets
from filmfold.llm.secrets.word_lists import vocabulary_words
from filmfold.llm.tokens.shards import token_checksums, write_tokens
from filmfold.llm.warc.archives import describe_records, read_chunks, write_archives
from filmfold.sources.folders import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Unoptimized DuckDB SQL reference implementations of two of the queries.
ARCHIVED_PAGES_SQL = (files(__package__) / "sql/archived_pages.sql").read_text("utf-8")
NEAR_DUPLICATES_SQL = (files(__package__) / "sql/exact_near_duplicates.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path to the tokenizer definition in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> Column:
    """Flag the third of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its Dice coefficient and all detected licenses."""
    matches = F.col("license_matches")
    license_names = F.array_sort(F.array_distinct(matches["license"]))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.get(matches, 0)["license"].alias("license"),
        F.get(matches, 0)["dice"].alias("dice"),
        F.size(license_names).cast("long").alias("n_licenses"),
        F.array_join(license_names, ",").alias("licenses"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read back and describe the records."""
    folder = output or new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return describe_records(read_chunks(spark, folder))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize word usage per document for a mix 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return summarize_usage(plan_mix(documents, round_robin_weights(SOURCE_WEIGHTS)))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether to keep the document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset and checksum."""
    folder = output or new_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_tokens(documents, folder, tokenizer_file(), EOS_TOKEN_ID, by_word=True)
    return token_checksums(spark, folder)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its FIXED_KINDS findings."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    documents = read_table(spark, data_dir, "documents")
    return scan_secrets(documents, vocabulary_words(tokenizer_file())).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        F.array_max(secrets["log10_guesses"]).alias("max_log10_guesses"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and contamination status."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        "overlap.longest_match",
        "overlap.longest_match_at",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    predictions = identify_language(documents, model)
    return predictions.select("doc_id", held_out().alias("held_out"), "language.*")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether to keep the vector."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
