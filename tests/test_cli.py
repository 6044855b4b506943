"""The command line runs batch and streaming jobs and writes their results."""

from __future__ import annotations

import os

from kelp.__main__ import batch_jobs, main
from kelp.sources import read_log, table_path, write_log_segments


def test_run_and_stream(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    assert "running_balances" in batch_jobs() and len(batch_jobs()) > 50
    assert main(["run", "word_count", tables, f"{scratch_dir}/counts"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/counts").count() > 0
    write_log_segments(read_log(spark, table_path(tables, "bank_transactions")),
                       f"{scratch_dir}/log", 2)
    args = ["stream", "running_balances", f"{scratch_dir}/log", f"{scratch_dir}/out",
            f"{scratch_dir}/checkpoints"]
    assert main(args) == 0
    assert main(args) == 0  # resuming with nothing new changes nothing
    from kelp import streaming

    updates = streaming.read_running_balances(spark, f"{scratch_dir}/out")
    assert updates.count() == updates.select("seq").distinct().count() > 0
