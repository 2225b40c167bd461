"""Tests that runs resume after the last completed stage, unless their input has changed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from orderstrata.llm.stages import run_stages

EVEN_ID_STAGE = ("even", lambda df: df.where("id % 2 = 0"))
SMALL_ID_STAGE = ("small", lambda df: df.where("id < 5"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs stages on ten rows and reports (rows_in, rows_out, reused) for each stage."""
    for name in ("docs", "side"):
        spark.range(10, numPartitions=1).write.parquet(str(tmp_path / name))

    def run_and_report(*stages):
        docs, side_input_df = (
            spark.read.parquet(str(tmp_path / name)) for name in ("docs", "side")
        )
        report_df = run_stages(docs, stages, str(tmp_path / "out"), [side_input_df])
        return report_df.select("rows_in", "rows_out", "reused").collect()

    return run_and_report


def test_resume_reruns_only_failed_stage(run):
    with pytest.raises(PySparkException):
        run(
            EVEN_ID_STAGE,
            ("small", lambda df: df.select(raise_error("staged").cast("long"))),
        )
    assert run(EVEN_ID_STAGE, SMALL_ID_STAGE) == [(10, 5, True), (5, 3, False)]
    assert run(EVEN_ID_STAGE, SMALL_ID_STAGE) == [(10, 5, True), (5, 3, True)]


def test_stage_reruns_when_upstream_stages_change(run):
    run(EVEN_ID_STAGE, SMALL_ID_STAGE)
    assert run(("none", lambda df: df.limit(0)), SMALL_ID_STAGE) == [
        (10, 0, False),
        (0, 0, False),
    ]


def test_new_file_in_any_input_invalidates_checkpoints(spark, run, tmp_path):
    run(EVEN_ID_STAGE)
    for name, expected in (("side", (10, 5, False)), ("docs", (11, 6, False))):
        spark.range(1).write.mode("append").parquet(str(tmp_path / name))
        assert run(EVEN_ID_STAGE) == [expected]
