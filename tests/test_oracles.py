"""Each job that states its answer in SQL gives the same rows as DuckDB,
on the sf0.01 tables and on the small tables with NULLs, repeats and
repeated keys."""
import importlib

import pytest

from oracle import assert_same, duck

MODULES = ["kestrel.plans.weather", "kestrel.plans.climate", "kestrel.plans.verses", "kestrel.plans.songs", "kestrel.plans.lyrics",
           "kestrel.plans.reports",
           "kestrel.plans.typed_lines", "kestrel.plans.warehouse", "kestrel.streaming.words",
           "kestrel.streaming.sensors", "kestrel.streaming.event_time"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                key = attr[:-4]
                sql = getattr(mod, key.upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, attr), sql, id=f"{name.split('.')[-1]}.{key}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
