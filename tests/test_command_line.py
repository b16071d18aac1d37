"""Tests for the ``python -m tablework`` CLI."""

import pytest

from tablework.__main__ import main
from tablework.storage.store import Store


def test_lists_jobs(capsys):
    main([])
    assert "Rank the commonest call types." in capsys.readouterr().out


def test_runs_job_with_parameters_and_writes_result(spark, small, tmp_path, capsys):
    main(["top_call_types", "--data", small, "--set", "k=2", "--target", str(tmp_path)])
    assert "Medical Incident" in capsys.readouterr().out
    assert Store(spark, str(tmp_path)).read("top_call_types").count() == 2


def test_passes_target_to_job_that_writes_tables(spark, small, tmp_path):
    main(["url_fetch", "--data", small, "--target", str(tmp_path)])
    assert "downloads" in Store(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing"], "unknown job"),
        (["call_years"], "--data is required"),
        (
            ["top_call_types", "--data", "folder", "--set", "n=2"],
            "has no parameter n; it takes: k",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
