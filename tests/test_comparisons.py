"""Model comparisons, fleet models, holdout evaluation and checks of deliveries."""

from __future__ import annotations

import pytest

from fleetwear.plans import  intake, monitoring
from fleetwear.schema import MEASURES
from fleetwear.sources.text import parse_reading_lines, read_text_lines, write_readings_file
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("place", ["sf0.001", "odd"])
def test_checks_of_deliveries_match_sql(spark, data_root, place):
    folder = f"{data_root}/{place}"
    assert_same(monitoring.service_drift(spark, folder), duck(folder), monitoring.SERVICE_DRIFT_SQL, rel=1e-6)
    assert_same(intake.quarantine_summary(spark, folder), duck(folder), intake.QUARANTINE_SUMMARY_SQL)


def test_readings_survive_the_way_through_text(spark, tmp_path):
    # Made-up values: missing, tiny, huge and with many digits.
    values = [None, float("nan"), 1e-300, 1.5e22, 0.1 + 0.2, -2.0, 12345678.9]
    rows = [(1, t + 1, *[v] * len(MEASURES)) for t, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "unit long, time long, " + ", ".join(f"{c} double" for c in MEASURES))
    write_readings_file(readings, f"{tmp_path}/readings")
    lines = read_text_lines(spark, f"{tmp_path}/readings", line_end="\n")
    found = parse_reading_lines(lines, [], "NaN").orderBy("time").collect()
    assert [r["s7"] for r in found] == [None, None, *values[2:]]


def test_a_higher_limit_only_removes_anomalies(spark, sf0001):
    low, high = (monitoring.detect_anomalies(spark, sf0001, x) for x in (3.0, 5.0))
    assert high.exceptAll(low).count() == 0 and 0 < high.count() < low.count()
