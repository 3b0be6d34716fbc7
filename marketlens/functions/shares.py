"""Which tests a rate counts, and among which tests.

Every rate of the reports is such a pair of conditions.  Reports differ in how
they group the tests, never in what a blocked or dropped call is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions import flags

#: ``(counted, among)``: conditions on a test.
Share = tuple[Column, Column]


def _of_type(*types: int) -> Column:
    return F.col("test_type_id").isin(*types)


def blocked_calls() -> Share:
    return _of_type(flags.CALL) & flags.is_false(flags.ACCESS), _of_type(flags.CALL)


def dropped_calls() -> Share:
    """Among all calls but those that connected and then gave no result."""
    unsettled = flags.is_true(flags.ACCESS) & F.col(flags.TASK).isNull()
    return _of_type(flags.CALL) & flags.is_false(flags.TASK), _of_type(flags.CALL) & ~unsettled


def calls_carried_by(bearer: str) -> Share:
    """Connected calls on one voice bearer, among all calls."""
    carried = flags.is_true(flags.ACCESS) & (F.col("call_network_type") == bearer)
    return _of_type(flags.CALL) & carried, _of_type(flags.CALL)


def data_tests_on(network: str) -> Share:
    data = _of_type(*flags.DATA_TYPES)
    return data & (F.col("best_network_type") == network), data


def outcomes(test_type: int, flag: str, wanted: bool) -> Share:
    """Tests whose flag is as wanted, among those that have it."""
    known = _of_type(test_type) & F.col(flag).isNotNull()
    return known & (F.col(flag) == wanted), known
