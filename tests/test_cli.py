"""The command line runs a named job and writes its result."""

from marketlens.__main__ import JOBS, main


def test_cli_writes_the_job_result(spark, sf0001, scratch_dir, capsys):
    assert main(["--list"]) == 0
    assert "compute_daily_measures" in capsys.readouterr().out.split()
    out = f"{scratch_dir}/measures"
    assert main(["current_trend", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == JOBS["current_trend"](spark, sf0001).count()


def test_cli_carries_out_requests(spark, sf0001, scratch_dir):
    spark.createDataFrame([("NO-SUCH",)], "symbol string").write.parquet(f"{scratch_dir}/requests")
    assert main(["delete_assets", sf0001, f"{scratch_dir}/out", "--store", f"{scratch_dir}/store", "--requests", f"{scratch_dir}/requests"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == [("NO-SUCH", "unknown")]
