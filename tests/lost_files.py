"""Run plans, delete the shuffle files backing their results, and verify that Spark recovers.

Arguments: a dataset directory, an empty working directory, and the plan names.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from stayweave.plans.catalog import PLANS
from tests.comparing import assert_rows_equal


def check_recovery_from_file_loss(
    data_dir: str, work_dir: Path, plan_name: str
) -> None:
    local_dir = work_dir / "executor"
    os.environ["SPARK_LOCAL_DIRS"] = str(local_dir)
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.checkpoint.dir", str(work_dir / "shared"))
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        result_df = PLANS[plan_name](spark, data_dir)
        expected = result_df.collect()
        shuffle_files = list(local_dir.rglob("shuffle_*"))
        assert shuffle_files
        for file in shuffle_files:
            file.unlink(missing_ok=True)
        assert_rows_equal(result_df, expected)
        assert any(local_dir.rglob("shuffle_*"))
    finally:
        spark.stop()


if __name__ == "__main__":
    for plan in sys.argv[3:]:
        check_recovery_from_file_loss(sys.argv[1], Path(sys.argv[2]), plan)
