"""Check that report query plans avoid operators that only work on small data."""

import inspect

import pytest

from tests.support import session_settings
from tillbook.cli import discover_jobs


def is_report(job):
    parameters = inspect.signature(job).parameters
    required = [name for name, p in parameters.items() if p.default is p.empty]
    return required == ["spark", "data_dir"] and not {"out_dir", "new_accounts"} & set(
        parameters
    )


REPORT_JOBS = {
    f"{area}-{name}": job
    for area in ("bank", "shop", "quality")
    for name, job in discover_jobs(area).items()
    if is_report(job)
}


@pytest.mark.parametrize("report", REPORT_JOBS.values(), ids=REPORT_JOBS)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, awkward_dir, report
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            report(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
        )
    assert not [
        node for node in ("Cartesian", "Broadcast", "EvalPython") if node in plan
    ]
