"""More reports against their SQL restatements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from marketlens.operators.sql_restatements import RESTATED
from marketlens.plans import jobs
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(RESTATED))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_restated_sql(spark, request, name, folder):
    base_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base_dir), base_dir, RESTATED[name])
