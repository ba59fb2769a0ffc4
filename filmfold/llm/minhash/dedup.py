"""Cluster documents by word shingle similarity and keep one document per cluster.

Exact duplicates are collapsed up front. The corpus is scanned twice: once to compute the sketches,
and once to build the full shingle sets of texts that have a candidate match.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.workers import configure_text_workers
from filmfold.llm.minhash.candidates import build_candidate_groups, build_lsh_keys
from filmfold.llm.minhash.sketches import Banding, shingle_set, sketch
from filmfold.llm.minhash.verification import verify_candidates
from filmfold.scale.components import connected_components
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, checkpoint, measure


@dataclass(frozen=True)
class DedupSettings:
    """Similarity threshold and candidate generation settings for near-duplicate detection."""

    min_similarity: float = 0.75
    banding: Banding = Banding()
    # Limits memory use per verification task. Does not affect the result.
    tile_shingles: int = 1 << 20


def find_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size forms a single shingle. Two documents are connected if they share an LSH key and
    the Jaccard similarity of their full shingle sets meets the threshold. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true when it equals the row's id.

    Null or blank texts have no shingles and no edges. Every row is returned and evaluated on its
    own text, so duplicate rows get the same result. Null ids sort last. Other columns are ignored,
    and empty input produces an empty result.
    """
    doc_digests, clusters = _find_groups(docs, settings)
    component_id = F.coalesce("component_id", "doc_id")
    return skew_join(doc_digests, clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate cluster, preserving all columns.

    Uses the same clusters as ``find_near_duplicates`` and keeps the row with the smallest id. If
    several rows in a cluster share that id, only one is kept. Texts with no words are always kept.
    """
    _, clusters = _find_groups(docs, settings)
    keyed_docs = docs.select(_digest(), F.struct("*").alias("row"))
    joined = skew_join(keyed_docs, clusters, "digest", "left")
    is_canonical = F.col("leads") & F.col("component_id").eqNullSafe(
        F.col("row.doc_id")
    )
    canonical = joined.filter(is_canonical).groupBy("digest")
    canonical = canonical.agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return (
        joined.filter(F.isnull("leads"))
        .select("row.*")
        .union(canonical.select("row.*"))
    )


def _digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")


def _find_groups(
    docs: DataFrame, settings: DedupSettings
) -> tuple[DataFrame, SizedFrame]:
    """Return all rows (doc_id, digest, n_shingles) and the texts in multi-row clusters."""
    if not 0 < settings.min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    configure_text_workers(docs.sparkSession)
    text = F.col("text").cast("string")
    sketched = docs.select(
        "doc_id", _digest(), sketch(text, settings.banding).alias("sketch")
    )
    doc_sketches = checkpoint(sketched.select("doc_id", "digest", "sketch.*"))
    texts = checkpoint(
        doc_sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "halves")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = checkpoint(
        build_candidate_groups(build_lsh_keys(texts, settings.banding))
    )

    candidate_nodes = checkpoint(
        texts.join(members.select("node").distinct(), "node", "left_semi")
    )
    candidate_docs = skew_join(
        docs.select(_digest(), "text"), candidate_nodes.select("digest"), "digest"
    )
    shingle_sets = measure(
        candidate_docs.dropDuplicates(["digest"])
        .join(candidate_nodes, "digest")
        .select("node", "halves", shingle_set(text, settings.banding).alias("shingles"))
    )
    threshold = Fraction(settings.min_similarity).limit_denominator(10_000)
    edges = verify_candidates(members, shingle_sets, threshold, settings.tile_shingles)
    return doc_sketches.drop("halves"), _assign_component_ids(
        texts.drop("halves"), connected_components(edges)
    )


def _assign_component_ids(texts: DataFrame, components: SizedFrame) -> SizedFrame:
    """Return each clustered text's digest and component_id. ``leads`` flags the canonical text."""
    clustered = checkpoint(
        skew_join(texts, components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    canonical = clustered.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return measure(
        skew_join(clustered, canonical, "component").select(
            "digest",
            F.col("leader.first_id").alias("component_id"),
            (F.col("leader.digest") == F.col("digest")).alias("leads"),
        )
    )
