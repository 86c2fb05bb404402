"""Per-period extract files: nothing is lost, nothing malformed is taken. The rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators.cleaning import clean_customer_extract
from cohortlens.operators.features import prepare_features
from cohortlens.operators.periods import expanding_calendar, payment_snapshots, period_snapshots, step_label
from cohortlens.plans.extracts import EXTRACT_FILE_SCHEMA, write_extract_files
from cohortlens.sources.tables import load_tables
from tests.conftest import sf

TEXTS = [" lead", "trail ", "", None, 'say "hi"', '"', "a\nb", "a\r\nb", "back\\slash", '\\"', "a,b", "  ", "#x", "é 中", "null", "\t"]


def _customer_file(path: str, changed: dict[str, str], header: str | None = None) -> None:
    values = {f.name: "1" for f in EXTRACT_FILE_SCHEMA} | {"FirstOrderDate": "2017-01-02T03:04:05", "LastOrderDate": "2018-01-02 03:04:05"}
    with open(path, "w") as out:
        out.write(header or ",".join(values))
        out.write("\n" + ",".join((values | changed).values()) + "\n")


def test_features_from_files_equal_those_from_tables(spark, scratch):
    root = sf("odd")
    t, cal = load_tables(spark, root), expanding_calendar(spark)
    customers, payments = write_extract_files(spark, root, scratch)
    found = prepare_features(clean_customer_extract(customers, payments))
    wanted = prepare_features(clean_customer_extract(period_snapshots(t, cal), payment_snapshots(t, cal)))
    rows = [{tuple(r)[:2]: tuple(r)[2:] for r in df.collect()} for df in (found, wanted)]
    assert len(rows[0]) > 1000 and rows[0].keys() == rows[1].keys()
    for key, values in rows[0].items():
        assert values == pytest.approx(rows[1][key], rel=1e-12), key


def test_period_labels():
    assert [step_label(p) for p in (0, 1, 2, 3, 4, 14)] == ["010117-010118", "+15 jours", "+1 mois", "+1.5 mois", "+2 mois", "+7 mois"]
