"""Tests that reading a compacted change log gives the same result as replaying every run."""

import random

import pytest
from pyspark.errors import AnalysisException

from milepost import files
from milepost.changelog import ChangeLog
from milepost.limits import CHANGES_PER_COMPACTION
from tests.builders import rows


@pytest.fixture
def table(spark, tmp_path):
    return ChangeLog(spark, str(tmp_path / "table"), "file_path string, size int")


def _scanned_partitions(table: ChangeLog, run_id: int) -> list[str]:
    input_files = table.read(run_id).inputFiles()
    return sorted(
        {path.partition("/table/")[2].rpartition("/")[0] for path in input_files}
    )


def test_reads_every_run_from_few_partitions_after_interrupted_compaction(
    spark, table, set_limit, monkeypatch
):
    def interrupt_one_compaction(spark, path: str, new_path: str) -> None:
        if new_path.endswith("_folds/2/00000006"):
            raise InterruptedError
        original_rename(spark, path, new_path)

    set_limit(CHANGES_PER_COMPACTION, 2)
    original_rename = files.rename
    rng = random.Random(3)
    expected_states = [{}]
    monkeypatch.setattr(files, "rename", interrupt_one_compaction)
    for run_id in range(1, 10):
        upserted_key, deleted_key = rng.sample("abcd", 2)
        expected_states.append(
            {
                key: size
                for key, size in expected_states[-1].items()
                if key != deleted_key
            }
        )
        expected_states[-1][upserted_key] = run_id
        values = (
            f"('{upserted_key}', {run_id}, 'added'), ('{deleted_key}', NULL, 'removed')"
        )
        changes_df = spark.sql(f"VALUES {values} AS changes(file_path, size, change)")
        if run_id == 6:
            pytest.raises(InterruptedError, table.apply, changes_df)
        else:
            table.apply(changes_df)
        assert table.last_run() == run_id

    assert [dict(rows(table.read(run_id))) for run_id in range(10)] == expected_states
    assert _scanned_partitions(table, 7) == [
        "00000005",
        "00000006",
        "00000007",
        "_folds/4/00000004",
    ]
    assert _scanned_partitions(table, 9) == ["00000009", "_folds/8/00000008"]
    assert table.changes().count() == 18


def test_read_raises_for_missing_table_or_run(table):
    with pytest.raises(AnalysisException):
        table.read()
    with pytest.raises(LookupError):
        table.read(1)
