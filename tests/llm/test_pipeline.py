import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from filmfold.sources.tables import Table
from tests.llm.support import CONFLICTING_COLUMNS, read_sample_rows
from tests.support import rows, stop_at_write


def write_corpus(folder: Path, sample_dir: Path, documents: list[dict]) -> str:
    schema = pq.read_schema(sample_dir / "documents.parquet")
    table = pa.Table.from_pylist(documents, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(sample_dir / "benchmark.parquet"), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, data_root, tmp_path, output):
    sample_dir = data_root / "sf0.001"
    documents = read_sample_rows(sample_dir, "documents")
    largest_vocab_doc = max(documents, key=lambda doc: len(set(doc["text"].split())))
    clean_text = " ".join(
        random.Random(1).choices(largest_vocab_doc["text"].split(), k=30_000)
    )
    benchmark_text = read_sample_rows(sample_dir, "benchmark")[0]["text"]
    injected_texts = dict(
        enumerate(
            [
                None,
                "",
                "1 2 3",
                clean_text,
                clean_text,
                f"{clean_text} a",
                benchmark_text,
            ],
            900,
        )
    )
    documents += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] * 2
    data_dir = write_corpus(tmp_path, sample_dir, documents)

    with stop_at_write(3):
        corpus_pipeline.run_pipeline(spark, data_dir, output)
    tokens_df = corpus_pipeline.run_pipeline(spark, data_dir, output)
    tables = [
        Table(spark, f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert tables[0].next_number() == 2
    columns = pq.read_schema(tmp_path / "documents.parquet").names
    assert all(table.read().columns == columns for table in tables)

    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [n for (n,) in rows(t.read(), "doc_id")] for t in tables
    )
    assert [n for n in filtered_ids if n >= 900] == sorted([903, 904, 905, 906] * 2)
    assert {
        doc["doc_id"] for doc in documents if (doc.get("n_chars") or 0) > 100
    } <= set(filtered_ids)
    assert [n for n in deduplicated_ids if n >= 900] == [903, 906]
    assert [n for n in decontaminated_ids if n >= 900] == [903]
    assert (
        set(mixed_ids)
        < set(decontaminated_ids)
        < set(deduplicated_ids)
        < set(filtered_ids)
    )
    assert max(map(mixed_ids.count, mixed_ids)) == 2
    assert set(rows(tables[3].read())) < set(rows(tables[2].read()))

    token_rows = tokens_df.orderBy("start").collect()
    assert (
        sorted(row.doc_id for row in token_rows)
        == mixed_ids
        != [row.doc_id for row in token_rows]
    )
    assert [row.start for row in token_rows[1:]] == [
        row.start + row.n_tokens for row in token_rows[:-1]
    ]


def test_empty_corpus_produces_empty_output(spark, data_root, tmp_path):
    data_dir = write_corpus(tmp_path, data_root / "sf0.001", [])
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []
