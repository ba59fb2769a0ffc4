from pathlib import Path
from unittest import mock

import pytest

from filmfold.sources import folders, tables
from filmfold.sources.inputs import read_lines
from filmfold.sources.replay import replay_as_text_files
from filmfold.sources.tables import KeyedTable, Table
from tests.samples import EDGE_CASE_MOVIE_LINES
from tests.support import frame, rows, stop_at_write, write_inputs


def test_interrupted_replace_preserves_existing_rows(spark, output):
    table = Table(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with stop_at_write(1):
        table.replace(spark.range(5))
    assert rows(Table(spark, output).read()) == [(0,), (1,)]

    table.replace(spark.range(0))
    empty_df = Table(spark, output).read()
    assert (empty_df.columns, empty_df.count()) == (["id"], 0)


def test_append_is_idempotent_per_label(spark, output):
    table = Table(spark, output)
    table.append(spark.range(1), "first")
    table.append(spark.range(1, 2), "second")
    assert rows(table.append(spark.range(9), "first")) == [(0,)]
    assert rows(table.read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upserts_are_idempotent_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, output, ["key"])
    for step in (0, 1, 2, 3, 4, 5, 1):
        updates_df = frame(
            spark, [("shared", step), (f"own {step}", step)], "key STRING, value INT"
        )
        table.upsert(updates_df, f"step-{step}")
    assert dict(rows(table.read())) == {"shared": 5} | {
        f"own {step}": step for step in range(6)
    }
    assert len(Table(spark, output).current_folders()) == 2


def test_retire_deletes_only_superseded_folders_owned_by_process(spark, output):
    external_snapshot_dir = Path(output, "00000001.all.snapshot")
    spark.range(9).write.parquet(str(external_snapshot_dir))
    table = Table(spark, output)
    table.replace(spark.range(2))
    table.replace(spark.range(1))
    table.retire()
    assert sorted(path.name[7] for path in Path(output).iterdir()) == ["1", "3"]
    assert not folders.delete_owned_folder(spark, output)
    assert rows(table.read()) == [(0,)]


def test_lines_round_trip_through_text_files(spark, tmp_path):
    lines = [*EDGE_CASE_MOVIE_LINES, ' "quoted, with a comma" ', "\\n", ""]
    files = replay_as_text_files(
        spark, write_inputs(tmp_path, movie_lines=lines), "movie_lines"
    )
    assert rows(read_lines(spark, files)) == [(line,) for line in sorted(lines)]


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert folders.new_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(mock_spark)
