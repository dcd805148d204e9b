"""Physical plans: no Python over respondent rows, pruned scans, split windows, bounded broadcasts."""

import re

import pytest

from surveyspark.plans import jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["subgroup_estimates", "frequency_table", "area_estimates", "roc_auc",
                                  "assign_respondent_codes", "composition_bias"])
def test_no_row_level_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from surveyspark.plans.study import Study

    plan = _plan(Study(spark, sf001).clean.select("response_id", "wave_id", "completed_at"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "responses" in line][0]
    assert "comment" not in scan and "income" not in scan


def test_group_windows_are_split_into_blocks(spark, sf001):
    plan = _plan(jobs.assign_respondent_codes(spark, sf001))
    # Blocks come from a range-partitioned, checkpointed copy of the rows.
    assert "Scan ExistingRDD" in plan and "_block" in plan
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line and "completed_at" in line]
    assert windows and all("_block" in w for w in windows)


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.ingest_responses(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_raking_python_runs_on_cells_only(spark, sf001):
    from surveyspark.operators import weighting
    from surveyspark.plans.study import Study

    s = Study(spark, sf001)
    cells = weighting.raking_cells(s.clean, ["wave_id"], s.core_variables)
    plan = _plan(weighting.rake_cells(cells, s.core_margins, ["wave_id"]))
    lines = plan.splitlines()
    found = [i for i, line in enumerate(lines) if "FlatMapGroupsInPandas" in line]
    assert found
    for i in found:
        assert "HashAggregate" in "\n".join(lines[i + 1:i + 8])


def test_quality_checks_read_the_respondents_twice(spark, sf001):
    """Once into answer patterns, which are written, and once into weighting cells, which are kept."""
    plan = _plan(jobs.delivery_qa(spark, sf001))
    scans = {re.sub(r"#\d+L?", "", columns) for columns in re.findall(r"FileScan parquet \[([^\]]*response_id[^\]]*)\]", plan)}
    assert len(scans) == 1 and "answers-" in plan


@pytest.mark.parametrize("name", ["composition_bias", "source_composition_bias"])
def test_composition_reads_responses_once(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001)).split("Initial Plan")[0]
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "responses" in line]) == 1
