import pytest

from stintwise.llm.__main__ import JOBS, main
from stintwise.sources.tables import read_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_all_output_rows(spark, small_dir, tmp_path):
    out_dir = str(tmp_path / "verdicts")
    main(["url_verdicts", "--data-dir", small_dir, "--out-dir", out_dir])
    assert (
        spark.read.parquet(out_dir).count()
        == read_table(spark, small_dir, "pages").count()
    )
