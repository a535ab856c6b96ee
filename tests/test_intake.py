"""Intake queries against independent DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from fleetwear.plans import intake
from tests.oracle import assert_same, duck

CASES = [
    (intake.parse_service_lines, intake.PARSE_SERVICE_LINES_SQL),
    (intake.quarantine_service_lines, intake.QUARANTINE_SERVICE_LINES_SQL),
    (intake.parse_label_lines, intake.PARSE_LABEL_LINES_SQL),
    (intake.clean_service_readings, intake.CLEAN_SERVICE_READINGS_SQL),
    (intake.label_coverage, intake.LABEL_COVERAGE_SQL),
    (intake.ingest_service_files, intake.INGEST_SERVICE_FILES_SQL),
    (intake.label_service_histories, intake.LABEL_SERVICE_HISTORIES_SQL),
    (intake.apply_saved_scaler, intake.APPLY_SAVED_SCALER_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck(folder), sql)
