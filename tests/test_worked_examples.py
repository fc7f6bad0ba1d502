"""Check job output against hand-computed expected results."""

import pytest

from opslake.cli import get_export_jobs
from tests.background import run_cases
from tests.comparison import assert_rows
from tests.datasets import append_export_file, write_empty_exports
from tests.worked_examples import catalogs, telemetry, upkeep

EXAMPLES = catalogs.EXAMPLES | telemetry.EXAMPLES | upkeep.EXAMPLES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def check_example(name):
        example = EXAMPLES[name]
        data_dir = write_empty_exports(base_dir / name)
        for export, rows in example.given.items():
            input_rows = [{"server_name": "s", **row} for row in rows]
            append_export_file(data_dir, export, input_rows * (2 if export.time else 1))
        result_df = get_export_jobs()[name](spark, data_dir, **example.options)
        assert_rows(result_df.select(*example.shown.split()), example.expected)

    return run_cases(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()
