"""Tests that scratch tables are cleaned up once they are no longer needed."""

from docsync.session import run_in_parallel
from docsync.workspace import stage, stage_outcome
from tests.support import setting


def test_stage_outcome_removes_intermediate_tables_and_restores_config(spark, tmp_path):
    def stage_range(num_rows):
        return stage_outcome(
            spark, lambda: stage(stage(spark.range(num_rows)).distinct())
        )

    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            assert [
                df.count() for df in run_in_parallel(spark, stage_range, [1, 2, 3])
            ] == [1, 2, 3]
    assert len(list(tmp_path.iterdir())) == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
