"""Two-sided normal tail probability, p = erfc(|z| / sqrt(2)), as an expression.

Neither Spark SQL nor DuckDB has ``erf``/``erfc``. The complement of the error
function is built from two textbook expansions, written out as plain
arithmetic so it runs inside the query on every row:

* for x < 2.5, the Taylor series erf(x) = 2/sqrt(pi) * sum_n (-1)^n x^(2n+1) / (n! (2n+1)),
  summed in Horner form over 46 terms, and erfc = 1 - erf;
* for x >= 2.5, Laplace's continued fraction
  erfc(x) = exp(-x^2) / sqrt(pi) / (x + (1/2) / (x + (2/2) / (x + (3/2) / ...))),
  cut after 90 levels.

Both parts agree with ``math.erfc`` to about 1e-13 relative error, far below
what a p-value needs. DuckDB evaluates this text; Spark columns use the
library erfc that ships with Spark (see :func:`two_sided_p`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 46
FRACTION_DEPTH = 90
SERIES_LIMIT = 2.5


def _num(value: float) -> str:
    # scientific notation parses as DOUBLE in both Spark SQL and DuckDB
    return f"{value:.17e}"


def _series_coefficients() -> list[float]:
    scale = 2.0 / math.sqrt(math.pi)
    return [scale * (-1) ** n / (math.factorial(n) * (2 * n + 1)) for n in range(SERIES_TERMS)]


def erfc_sql(x: str) -> str:
    """SQL text for erfc(x), x >= 0, where ``x`` is a column name or simple expression."""
    coefficients = _series_coefficients()
    horner = _num(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        horner = f"({_num(c)} + ({x} * {x}) * {horner})"
    series = f"(1.0e0 - {x} * {horner})"
    fraction = x
    for k in range(FRACTION_DEPTH, 0, -1):
        fraction = f"({x} + {_num(k / 2.0)} / {fraction})"
    tail = f"(exp(-({x} * {x})) / {_num(math.sqrt(math.pi))} / {fraction})"
    return f"(CASE WHEN {x} < {_num(SERIES_LIMIT)} THEN {series} ELSE {tail} END)"


def erfc_expansion(x: float) -> float:
    """Pure-Python evaluation of the same expansion, for checking."""
    if x < SERIES_LIMIT:
        coefficients = _series_coefficients()
        acc = coefficients[-1]
        for c in reversed(coefficients[:-1]):
            acc = c + x * x * acc
        return 1.0 - x * acc
    fraction = x
    for k in range(FRACTION_DEPTH, 0, -1):
        fraction = x + (k / 2.0) / fraction
    return math.exp(-x * x) / math.sqrt(math.pi) / fraction


def two_sided_p_sql(z: str) -> str:
    """SQL text for erfc(|z| / sqrt 2) given a column named ``z``; NULL stays NULL."""
    return erfc_sql(f"(abs({z}) / {_num(math.sqrt(2.0))})")


def two_sided_p(z: Column | str) -> Column:
    """erfc(|z| / sqrt 2) as a column; NULL stays NULL.

    Spark evaluates erfc with the complementary error function of Apache
    Commons Math, which ships with Spark, through the built-in ``reflect``;
    it agrees with :func:`erfc_expansion` (the text DuckDB evaluates) to
    about 1e-13 and keeps the plan small, because the p-value is only ever
    computed on a handful of aggregated rows.
    """
    z = F.col(z) if isinstance(z, str) else z
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    erfc = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double"))
    return F.when(z.isNotNull(), erfc.cast("double"))
