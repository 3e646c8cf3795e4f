"""Test the command-line interface for corpus jobs."""

import pytest

from firmlake.llm import cli
from tests.llm.made_up import make_df


def test_job_writes_output(spark, tmp_path):
    # The page is synthetic test data.
    pages_df = make_df(
        spark, [(1, "/a", "<p>A story")], "page_id long, url string, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    cli.main(["page-texts", str(tmp_path), f"{tmp_path}/texts"])

    assert spark.read.parquet(f"{tmp_path}/texts").collect() == [
        (1, "/a", "A story", 7)
    ]


def test_rejects_existing_output_path_before_running_job(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.run_job(lambda *_: pytest.fail("the job ran"), ["anywhere", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
