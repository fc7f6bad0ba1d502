"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from opslake import cli
from opslake.reports import jobs
from opslake.sources.tables import Table
from opslake.streaming.jobs import log_shipping
from opslake.streaming.runner import Pacing
from tests.comparison import assert_rows


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == cli.get_all_jobs().keys()


def test_describe_prints_job_options(capsys):
    cli.main(["describe", "compact_table"])
    assert capsys.readouterr().out.endswith("\n\n  key (required)\n  mode = None\n")


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.get_all_jobs() if f"`{name}`" not in readme] == []


def test_parse_options_casts_to_parameter_types():
    assignments = ["archive=2", "first_phrase=7=7", "second_phrase=null"]
    assert cli.parse_options(jobs.error_log_search, assignments) == dict(
        archive=2, first_phrase="7=7", second_phrase=None
    )
    assert cli.parse_options(jobs.restore_chain, ["as_of=2025-03-01"]) == {
        "as_of": datetime(2025, 3, 1)
    }
    stream_options = cli.parse_options(
        log_shipping, ['pacing={"latency": "5 seconds"}']
    )
    assert stream_options == {"pacing": Pacing("5 seconds")}
    with pytest.raises(ValueError, match="needs the options"):
        cli.parse_options(cli.get_all_jobs()["compact_table"], [])
    with pytest.raises(ValueError, match="no option"):
        cli.parse_options(jobs.restore_chain, ["spark=1"])


def test_run_writes_result_to_parquet(spark, usual_data, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "autogrowth_report",
            usual_data,
            'databases=["auto2"]',
            "--out",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path),
        jobs.autogrowth_report(spark, usual_data, ["auto2"]),
    )


def test_now_option_defaults_to_current_time(spark, small_data, tmp_path):
    def get_max_open_seconds(*now_args):
        output_path = str(tmp_path / str(len(now_args)))
        cli.main(
            ["run", "open_transactions", small_data, *now_args, "--out", output_path]
        )
        return spark.read.parquet(output_path).agg({"open_seconds": "max"}).first()[0]

    assert (
        get_max_open_seconds("--now", "2025-03-16")
        <= 15 * 86_400
        < get_max_open_seconds()
    )


def test_job_error_prints_message_and_exits_nonzero(spark, small_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", "login_scripts", small_data, "login=nobody"])
    assert exc_info.value.code == 1 and "nobody" in capsys.readouterr().err


def test_load_check_compact_and_edit_table(spark, tmp_path):
    def run_job(job, *options):
        output_path = str(tmp_path / f"result {len(list(tmp_path.iterdir()))}")
        cli.main(["run", job, str(tmp_path / "table"), *options, "--out", output_path])
        return spark.read.parquet(output_path)

    (tmp_path / "lines").write_text("id,name\n1,a\n9,long\n")
    source_options = [
        f"path={tmp_path}/lines",
        "schema=id int, name string",
        "field_separator=,",
    ]
    for _ in range(2):
        assert_rows(
            run_job("import_text", *source_options, "first_row=2").select("outcome"),
            [("loaded",)] * 2,
        )
    exports = [
        run_job("export_text", f"folder={tmp_path}", f"top={top}") for top in (3, 9)
    ]
    assert [export.first().rows for export in exports] == [3, 4]
    assert_rows(
        run_job("check_table", 'key=["id"]', 'max_lengths={"name": 3}'),
        [("rows_read", 4), ("null_key", 0), ("duplicate_key", 2), ("too_long", 2)],
    )
    for _ in range(2):
        assert_rows(run_job("compact_table", "key=id"), [(1, 0, 0.0, "NONE")])
    assert Table(spark, tmp_path / "table").notes() == {"compacted": "rebuild"}
    assert run_job("unused_folders", "keep_versions=1").count() == 2
    assert_rows(run_job("update_rows", 'assignments={"name": "upper(name)"}'), [(5, 4)])
    assert_rows(run_job("delete_rows", "where=id = 9"), [(6, 2)])
    assert_rows(Table(spark, tmp_path / "table").read(), [(1, "A")] * 2)


def test_range_partition_edit_analyze_and_cluster_table(spark, tmp_path):
    def run_job(name, table_dir, *options):
        job = cli.get_all_jobs()[name]
        return job(spark, f"{tmp_path}/{table_dir}", **cli.parse_options(job, options))

    Table(spark, tmp_path / "first").create(
        spark.range(100).selectExpr("id", "'a' AS name")
    )
    ranges_df = run_job(
        "split_into_ranges",
        "first",
        f"target_dir={tmp_path}/live",
        "key=id",
        "width=50",
    )
    assert_rows(ranges_df, [(0, 50), (1, 50)])
    run_job("update_statistics", "live")
    rename_option = """assignments={"name": "'Bo'"}"""
    assert_rows(
        run_job("update_rows", "live", rename_option, "keys=[98,null]"), [(2, 2)]
    )
    assert_rows(run_job("edit_history", "live"), [(1, None, 2, 1, 1)])
    stats_df = run_job("update_statistics", "live").select(
        "row_count", "distinct_estimate"
    )
    assert_rows(stats_df, [(100, 100), (100, 2)])
    run_job(
        "cluster_table",
        "live",
        f"target_dir={tmp_path}/tiled",
        'keys=["name"]',
        "files=4",
    )
    assert_rows(
        run_job("look_up_rows", "tiled", 'wanted={"name": "BO"}'),
        [(98, "Bo"), (99, "Bo")],
    )
