import pytest

from tidepool.__main__ import main


def test_run_writes_and_refuses_to_replace_without_flag(spark, sf, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["run", "first_crossing", "--tables", sf, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "first_crossing", "--tables", sf, "--out", out])
    assert main(["run", "first_crossing", "--tables", sf, "--out", out, "--replace"]) == 0
    assert main(["run", "no_such_job", "--tables", sf, "--out", out]) == 2
