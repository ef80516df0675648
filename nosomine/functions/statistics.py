"""Statistical expressions. Arguments are column names or SQL expressions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_LOG_FACTORIALS = np.array([math.lgamma(n + 1) for n in range(256)])


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    return F.expr(f"try_divide(100D * ({part}), {total})")


def collocation_score(n_bigram: str, n_first: str, n_second: str, total: str) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio for dependence between a bigram's words."""

    def log_likelihood(hits: str, trials: str, rate: str) -> str:
        return (
            f"(({hits}) * ln(greatest({rate}, 1e-10))"
            f" + (({trials}) - ({hits})) * ln(greatest(1 - {rate}, 1e-10)))"
        )

    rest_hits = f"{n_second} - {n_bigram}"
    n_rest = f"{total} - {n_first}"
    p = f"{n_second} / {total}"
    return F.expr(f"""IF({total} IN ({n_first}, {n_second}), 0D,
               2 * ({log_likelihood(n_bigram, n_first, f"{n_bigram} / {n_first}")}
                    + {log_likelihood(rest_hits, n_rest, f"({rest_hits}) / ({n_rest})")}
                    - {log_likelihood(n_bigram, n_first, p)}
                    - {log_likelihood(rest_hits, n_rest, p)}))""")


def hypergeometric_neg_log10_p(
    hits: str, draws: str, marked: str, population: str
) -> Column:
    """Return ``-log10`` of the p-value ``P(X >= hits)``, for hits above the expected count."""
    return F.arrow_udf(upper_tail_surprise, DoubleType())(
        hits, draws, marked, population
    )


def upper_tail_surprise(
    hits: pa.Array, draws: pa.Array, marked: pa.Array, population: pa.Array
) -> pa.Array:
    """Compute ``-log10`` of the hypergeometric upper-tail probability for an Arrow batch.

    The tail is summed relative to its first term, which is kept in log space to avoid underflow.
    """
    k, a, b, n = (
        column.to_numpy().astype(float) for column in (hits, draws, marked, population)
    )
    log_first = _log_choose(b, k) + _log_choose(n - b, a - k) - _log_choose(n, a)
    term, total = np.ones(len(k)), np.ones(len(k))
    rows = np.arange(len(k))
    while len(rows):
        n_neither = n[rows] - a[rows] - b[rows] + k[rows]
        term[rows] *= (
            (a[rows] - k[rows])
            * (b[rows] - k[rows])
            / ((k[rows] + 1) * (n_neither + 1))
        )
        total[rows] += term[rows]
        k[rows] += 1
        rows = rows[term[rows] > total[rows] * 1e-17]
    return pa.array(np.maximum(-(log_first + np.log(total)) / math.log(10), 0.0))


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    """Compute ``log(n!)`` using a lookup table, falling back to Stirling's series.

    The series is accurate to double precision for values beyond the table.
    """
    size = len(_LOG_FACTORIALS)
    x = np.maximum(n, size)
    series = (
        x * np.log(x) - x + np.log(2 * np.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3)
    )
    return np.where(
        n < size, _LOG_FACTORIALS[np.minimum(n, size - 1).astype(int)], series
    )
