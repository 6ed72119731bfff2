"""Tests for listing and running corpus queries from the command line."""

import pytest

from starmart.llm.__main__ import main
from starmart.llm.queries import QUERIES


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["benchmark_contamination", sample_dir, f"{tmp_path}/found"])
    assert not spark.read.parquet(f"{tmp_path}/found").isEmpty()
