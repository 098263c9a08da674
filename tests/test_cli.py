import os
import tempfile

from cartera.__main__ import JOBS, main


def test_cli_writes_the_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "racha")
    main(["longest_streak", "--tables", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["identificacion", "racha", "fecha_inicio", "fecha_fin", "nivel"]
    assert written.count() == JOBS["longest_streak"](spark, sf001).count()
