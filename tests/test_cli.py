"""The command line lists jobs and runs one."""

import os

from reviewlens.__main__ import main
from reviewlens.jobs import all_jobs
from tests.conftest import data_root


def test_list_and_run(spark, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "reviews_per_business" in listed and "closure_model_training" in listed
    assert len(all_jobs()) >= 70
    assert main(["run", "bar_total", os.path.join(data_root(), "sf0.001"), "--show", "1"]) == 0
    assert "count" in capsys.readouterr().out
    assert main(["run", "no_such_job", "x"]) == 2
