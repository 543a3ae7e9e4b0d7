import pytest

from tillhouse import cli


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in cli.all_jobs())


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "rates")
    options = [
        "--data-dir",
        small_dir,
        "--calendar",
        "2025-03-01..2025-03-03",
        "--save",
        output_path,
    ]
    assert cli.main(["int_fx_daily_rates", *options]) == 0
    assert spark.read.parquet(output_path).select("rate_date").distinct().count() == 3


def test_option_accepts_multiple_values(spark, small_dir, capsys):
    cli.main(
        [
            "check_accepted_values",
            "--data-dir",
            small_dir,
            "--values",
            "placed",
            "delivered",
        ]
    )
    stdout = capsys.readouterr().out
    assert "shipped" in stdout
    assert "placed" not in stdout


@pytest.mark.parametrize(
    ("clock", "exit_code"), [("2025-01-01T00:00:00", 0), ("2027-01-01T00:00:00", 1)]
)
def test_fail_if_condition_sets_exit_code(spark, small_dir, clock, exit_code):
    options = [
        "--data-dir",
        small_dir,
        "--as-of",
        clock,
        "--fail-if",
        "status = 'error'",
    ]
    assert cli.main(["source_freshness", *options]) == exit_code


def test_option_rejects_invalid_choice(small_dir):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["merge_order_updates", "--data-dir", small_dir, "--period", "week"])
