"""Extracts of all periods at once against one extract per period, on the odd tables."""

import pytest

from cohortlens.operators import periods as P
from cohortlens.sources.tables import load_tables
from tests.conftest import sf

PERIODS = [(0, "2017-01-01", "2018-01-01"), (1, "2017-01-01", "2018-01-16"), (2, "2017-06-10", "2017-09-01"),
           (3, "2016-01-01", "2019-01-01"), (4, "2030-01-01", "2031-01-01")]


@pytest.mark.parametrize("kind", ["customer", "payment"])
def test_periods_built_from_slices(spark, kind):
    t = load_tables(spark, sf("odd"))
    calendar = spark.createDataFrame(PERIODS, "period int, period_start string, period_end string")
    together, alone = (P.period_snapshots, P.customer_extract_period) if kind == "customer" else (P.payment_snapshots, P.payment_extract_period)
    found, wanted = {}, {}
    for row in together(t, calendar).collect():
        found.setdefault(row["period"], []).append(tuple(row)[1:])
    for period, start, end in PERIODS:
        if rows := [tuple(r) for r in alone(t, start, end).collect()]:
            wanted[period] = rows
    assert found.keys() == wanted.keys() == {0, 1, 2, 3}
    width = 2 if kind == "payment" else 1
    for period, rows in wanted.items():
        assert len(found[period]) == len(rows)
        for a, b in zip(*(sorted(r, key=lambda r: repr(r[:width])) for r in (found[period], rows))):
            assert a == pytest.approx(b, rel=1e-12) if all(isinstance(v, (int, float)) for v in a) else all(
                x == y or x == pytest.approx(y, rel=1e-12) for x, y in zip(a, b)), (period, a, b)
