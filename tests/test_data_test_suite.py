"""The data test suite's verdict rows agree with the individual checks they summarise."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import quality


def test_suite_rows_match_each_check_on_odd_tables(spark, odd_dir):
    w = jobs.warehouse(spark, odd_dir)
    found = jobs.run_data_tests(spark, odd_dir).collect()
    suite = {r.test_name: r for r in found}
    assert len(suite) == len(found), "test names repeat"

    for name in ("check_unique", "check_not_null", "check_accepted_values", "check_relationships",
                 "check_scd2_overlap", "check_time_budget", "check_forbidden_rows"):
        expected = getattr(quality, name)(w).count()
        assert suite[name].failing_rows == expected, name
        assert suite[name].status == ("pass" if expected == 0 else "fail"), name

    # Not-null tests on the models: brute-force NULL count per column.
    models = {"conform_trips": w.conformed_trips, "fct_trip": w.fct_trip, "status_intervals": w.status_intervals,
              "fct_shift": w.fct_shift, "dim_zone": w.dim_zone}
    checked = 0
    for model, df in models.items():
        prefix = f"not_null_{model}_"
        for test_name in (n for n in suite if n.startswith(prefix)):
            expected = df.where(F.col(test_name[len(prefix):]).isNull()).count()
            assert suite[test_name].failing_rows == expected, test_name
            assert suite[test_name].test_kind == "rows"
            checked += 1
    assert checked >= 12

    for name in ("check_freshness", "check_row_count", "check_violation_limit"):
        assert suite[name].test_kind == "verdict"
    assert suite["check_row_count"].status == "pass"
