"""Small source tables built row by row for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from cohortlens.sources.schemas import SOURCE_SCHEMAS
from cohortlens.sources.tables import SourceTables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, name: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bundle(spark, **tables: list[dict]) -> SourceTables:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return SourceTables(spark, None, frames)
