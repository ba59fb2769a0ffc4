import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmfold.llm.mixing.mixer import MixSettings, apply_mix, plan_mix, summarize_usage
from filmfold.llm.mixing.targets import weights_by_name, round_robin_weights
from filmfold.llm.mixing.tree import (
    explode_draws_to_blocks,
    sample_hypergeometric,
    split_quotas,
)
from filmfold.llm.queries import source_mix
from tests.llm.support import (
    CROSS_JOIN_PATTERN,
    PYTHON_OPERATOR_PATTERN,
    add_conflicting_columns,
    read_sample_rows,
    table,
    words_of,
)
from tests.support import get_physical_plan, recorded_plans, rows

DOC_SCHEMA = "doc_id long, text string, source string"
ROUND_ROBIN_WEIGHTS = round_robin_weights((5, 2, 1))


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(usage_rows, docs):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in docs:
        source_sizes[source] += len(words_of(text))
    targets = compute_expected_targets(source_sizes)
    expected_doc_sizes = Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in docs
    )
    assert Counter((row.doc_id, row.size) for row in usage_rows) == expected_doc_sizes
    for row in usage_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=1.5)


def generate_skewed_docs():
    rng = random.Random(3)
    sources = ["hot"] * 12 + ["b", "Z", "é", "\U0001f600", "～", None]
    return [(n, "word\t" * rng.randint(1, 60), rng.choice(sources)) for n in range(400)]


def test_sample_meets_targets_without_python_udfs_or_cross_joins(spark, sample_dir):
    with recorded_plans() as plans:
        result = source_mix(spark, str(sample_dir))
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_sample_rows(sample_dir, "documents")
    ]
    assert_meets_targets(result.collect(), docs)
    for plan in (*plans, get_physical_plan(result)):
        assert not PYTHON_OPERATOR_PATTERN.search(
            plan
        ) and not CROSS_JOIN_PATTERN.search(plan)


def test_edge_case_mix_plan_is_independent_of_row_order_and_partitioning(
    spark, request
):
    docs = [
        *generate_skewed_docs(),
        (None, "no id", "b"),
        (500, None, "b"),
        (501, " ", "wordless"),
    ]
    docs += [(502, "long " * 50_000, "hot"), *[(503, "said twice", "Z")] * 2]
    settings = MixSettings(block_words=64, min_shards=5)
    baseline_df = summarize_usage(
        plan_mix(
            add_conflicting_columns(table(spark, docs, DOC_SCHEMA)),
            ROUND_ROBIN_WEIGHTS,
            settings,
        )
    )
    assert_meets_targets(baseline_df.collect(), docs)
    request.getfixturevalue("no_broadcast")
    repartitioned_df = summarize_usage(
        plan_mix(
            table(spark, docs[::-1], DOC_SCHEMA).repartition(7),
            ROUND_ROBIN_WEIGHTS,
            settings,
        )
    )
    assert rows(repartitioned_df) == rows(baseline_df)


@pytest.mark.parametrize("whole", [False, True])
def test_mixed_rows_match_mix_plan(spark, whole):
    docs_df = add_conflicting_columns(table(spark, generate_skewed_docs(), DOC_SCHEMA))
    settings = MixSettings(
        volume=0.8, whole_documents=whole, block_words=64, min_shards=3
    )
    plan = plan_mix(docs_df, weights_by_name({"hot": 1, None: 1}), settings)
    mixed_df = apply_mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    word_counts, shards = Counter(), defaultdict(list)
    for row in mixed_df.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    ).collect():
        word_counts[row.doc_id] += len(words_of(row.text))
        shards[row.doc_id].append(row.part)
    planned_rows = [row for row in summarize_usage(plan).collect() if row.taken]
    assert {row.source for row in planned_rows} == {"hot", None}
    assert {row.doc_id: (row.taken, row.shards) for row in planned_rows} == {
        doc_id: (word_counts[doc_id], shards[doc_id]) for doc_id in word_counts
    }
    assert all(row.taken % row.size == 0 for row in planned_rows) == whole


def test_meets_targets_when_sources_exceed_tree_capacity(spark):
    docs = [(n, "word " * (1 + n % 7), f"site{n % 1_500}") for n in range(2_000)]
    assert_meets_targets(
        summarize_usage(
            plan_mix(table(spark, docs, DOC_SCHEMA), ROUND_ROBIN_WEIGHTS)
        ).collect(),
        docs,
    )


def test_empty_input_produces_empty_mix(spark):
    docs_df = table(spark, [], DOC_SCHEMA)
    plan = plan_mix(docs_df, ROUND_ROBIN_WEIGHTS)
    assert summarize_usage(plan).collect() == apply_mix(docs_df, plan).collect() == []


def test_tree_assigns_each_block_once_to_balanced_shards(spark):
    quotas = {1: 5_000, 2: 1_700, 3: 1, 4: 0, 5: 302}
    leaves = split_quotas(
        table(spark, quotas.items(), "source_key long, quota long"), 100, seed=1
    )
    blocks = rows(explode_draws_to_blocks(leaves, seed=1))
    assert [block[:2] for block in blocks] == [
        (k, n) for k in quotas for n in range(quotas[k])
    ]
    assert set(Counter(shard for *_, shard in blocks).values()) == {70, 71}
    largest_source_counts = Counter(
        shard for key, _, shard in blocks if key == 1
    ).values()
    variance = sum((count - 50) ** 2 for count in largest_source_counts) / 100
    assert variance == pytest.approx(70 * (5 / 7) * (2 / 7), rel=0.4)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(n_samples, *params):
        sample_col = sample_hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )
        return [row[0] for row in spark.range(n_samples).select(sample_col).collect()]

    counts = Counter(draw_samples(20_000, 20, 14, 9))
    for outcome in range(10):
        probability = (
            math.comb(14, outcome) * math.comb(6, 9 - outcome) / math.comb(20, 9)
        )
        assert counts[outcome] / 20_000 == pytest.approx(
            probability, abs=0.01 if probability else 0
        )
    large_population_samples = draw_samples(8, 10**10, 3 * 10**9, 5 * 10**9)
    assert (
        5_000
        < max(abs(outcome - 15 * 10**8) for outcome in large_population_samples)
        < 100_000
    )
