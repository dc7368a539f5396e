"""Tests that counts and output files are unchanged when tasks fail after processing their input and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext

from snapsync.llm.language import fit_language_model
from snapsync.llm.sharding import equal_shards, write_shards
from snapsync.llm.warc import read_warc, write_warc
from tests.support import collect_sorted, settings


@pytest.fixture
def steady(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield spark.range(0, 600, 1, 2).selectExpr(
            "id", "concat('page ', id) AS text", "string(id % 2) AS lang"
        )


@pytest.fixture
def failing(steady):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_task_retry_does_not_double_count_training_rows(steady, failing):
    assert np.array_equal(
        fit_language_model(failing).log_probabilities,
        fit_language_model(steady).log_probabilities,
    )


def test_task_retry_writes_each_warc_record_once(spark, steady, failing, tmp_path):
    write_warc(
        failing,
        str(tmp_path / "warc"),
        id_column="id",
        url="lang",
        payload="text",
        records_per_file=100,
    )
    assert collect_sorted(
        read_warc(spark, str(tmp_path / "warc")).selectExpr("string(payload)")
    ) == collect_sorted(steady, "text")


def test_task_retry_preserves_shard_and_slot_assignments(steady, failing, tmp_path):
    retried_df = write_shards(
        failing, str(tmp_path / "retried"), equal_shards(3), key="id"
    )
    assert collect_sorted(retried_df) == collect_sorted(
        write_shards(steady, str(tmp_path / "steady"), equal_shards(3), key="id")
    )
