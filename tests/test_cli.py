"""Tests for running jobs by name with parameters from a settings file."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from mostrador import cli
from mostrador.jobs import JOBS
from mostrador.session import CHECKPOINT_DIR, shared_folder, stage, stage_final_result
from mostrador.settings import Settings
from mostrador.sinks.published import PublishedTable
from mostrador.streaming.runner import StreamTrigger
from tests.compare import assert_matches_statement, sorted_tuples

REPO_ROOT = Path(__file__).parents[1]
EXAMPLE_SETTINGS = Settings.from_file(REPO_ROOT / "settings.example.toml")

# Parameters that vary per invocation and so are not stored in a settings file.
PER_CALL_ARGUMENTS = {
    "import_table": {"export": "rules.csv", "table": "reglas_segmento"},
    "import_customer_terms": {"export": "terms.csv"},
    "custom_dataset_refresh": {"name": "one", "statement": "SELECT 1"},
    "compact_table": {"name": "live_payments"},
    "buyers_between": {"first": date(2026, 1, 1), "last": date(2026, 1, 31)},
}


@pytest.fixture
def run(spark, awkward, target, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, conf: spark)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"source = '{awkward}'\ntarget = '{target}'\nactive_years = [2025]\n"
    )
    return lambda *args: cli.main([*args, "--settings", str(settings_path)])


def test_cli_option_overrides_settings_file(spark, run, target):
    run("active_sales_refresh", "--set", "active_years=[2024]")
    published = PublishedTable(spark, target, "active_sales").read()
    assert sorted_tuples(published.select("sale_year").distinct()) == [(2024,)]


def test_report_is_published_under_job_name(spark, run, awkward, target, capsys):
    run("kpi_sales_month", "--show", "2")
    published = PublishedTable(spark, target, "kpi_sales_month").read()
    assert_matches_statement(published, awkward, "kpi_sales_month")
    assert "avg_ticket" in capsys.readouterr().out


def test_unknown_parameter_aborts_run(run, target, capsys):
    with pytest.raises(SystemExit):
        run("kpi_top_products", "--set", "tpo=3")
    assert "tpo" in capsys.readouterr().err
    assert not Path(target).exists()


def test_each_job_receives_only_options_it_accepts(spark, run, target):
    run("calendar_refresh", "kpi_top_products", "--set", "top=3")
    assert PublishedTable(spark, target, "calendar").current() is not None
    assert PublishedTable(spark, target, "kpi_top_products").current().rows_loaded == 3


def test_missing_argument_aborts_before_any_job_starts(run, target, capsys):
    with pytest.raises(SystemExit):
        run("calendar_refresh", "load_warehouse")
    assert "load_warehouse: missing a required argument" in capsys.readouterr().err
    assert not Path(target).exists()


def test_example_settings_are_valid_for_every_job():
    arguments = {
        name: cli.build_job_arguments(
            job, EXAMPLE_SETTINGS, PER_CALL_ARGUMENTS.get(name, {})
        )
        for name, job in JOBS.items()
    }
    assert arguments["stream_channel_daily"]["pace"] == StreamTrigger("1 minute", 1000)
    assert arguments["extract_sources"]["database"].reads == 16


def test_readme_lists_every_job():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_stage_final_result_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(shared_folder(spark))
    existing_stages = set(checkpoint_dir.glob("stage-*"))
    result = stage_final_result(
        spark, lambda: stage(stage(spark.range(3)).filter("id > 0"))
    )
    assert sorted_tuples(result) == [(1,), (2,)]
    assert len(set(checkpoint_dir.glob("stage-*")) - existing_stages) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
