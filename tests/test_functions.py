"""Column functions against plain Python: the normal tail, whole days and the hash draw."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from liftmart.functions.days import whole_days, whole_days_sql
from liftmart.functions.hashing import unit_draw, unit_draw_sql
from liftmart.functions.normal import erfc_expansion, two_sided_p, two_sided_p_sql

Z_VALUES = [0.0, 0.3, -1.283288, 1.96, 2.5, -3.7, 5.0, 8.0]


def test_normal_tail_in_spark_duckdb_and_python(spark):
    df = spark.createDataFrame([(z,) for z in Z_VALUES] + [(None,)], "z double")
    spark_p = [r[0] for r in df.select(two_sided_p("z")).collect()]
    con = duckdb.connect()
    duck_p = [r[0] for r in con.execute(
        f"SELECT {two_sided_p_sql('z')} FROM (VALUES {', '.join(f'({z})' for z in Z_VALUES)}) t(z)").fetchall()]
    for z, a, b in zip(Z_VALUES, spark_p, duck_p):
        exact = math.erfc(abs(z) / math.sqrt(2.0))
        assert math.isclose(a, exact, rel_tol=1e-12) and math.isclose(b, exact, rel_tol=1e-12)
        assert math.isclose(erfc_expansion(abs(z) / math.sqrt(2.0)), exact, rel_tol=1e-12)
    assert spark_p[-1] is None


def test_whole_days_floor(spark):
    T = dt.datetime
    pairs = [(T(2023, 1, 1), T(2023, 1, 31, 2)), (T(2023, 1, 1, 1), T(2023, 1, 1)), (T(2023, 1, 1), T(2023, 1, 1)),
             (T(2023, 3, 1), T(2023, 1, 1, 12))]
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    ours = [r[0] for r in df.select(whole_days("s", "e")).collect()]
    assert ours == [30, -1, 0, -59]
    con = duckdb.connect()
    values = ", ".join(f"(TIMESTAMP '{s}', TIMESTAMP '{e}')" for s, e in pairs)
    duck = [r[0] for r in con.execute(f"SELECT {whole_days_sql('s', 'e')} FROM (VALUES {values}) t(s, e)").fetchall()]
    assert duck == ours


def test_hash_draw_matches_duckdb(spark):
    keys = ["a", "customer-1", "", "ÿ"]
    ours = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(unit_draw("salt:", "k")).collect()]
    con = duckdb.connect()
    values = ", ".join(f"('{k}')" for k in keys)
    duck = [r[0] for r in con.execute(f"SELECT {unit_draw_sql('salt:', 'k')} FROM (VALUES {values}) t(k)").fetchall()]
    assert ours == duck and all(0.0 <= v < 1.0 for v in ours)
