"""The Beta cumulative distribution function (CDF) as a Spark expression.

See Abramowitz and Stegun, "Handbook of Mathematical Functions", 6.1.41 and 26.5.8.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stirling's series is accurate to ten digits at or above this value.
STIRLING_THRESHOLD = 8


def beta_cdf(x: str, a: str, b: str) -> Column:
    """Return the CDF of Beta(a, b) at x, given three columns with a, b > 0 and 0 <= x <= 1.

    Below the mean, the continued fraction converges in a number of terms that grows with the square
    root of the smaller shape parameter. Above it, use the symmetry I(x; a, b) = 1 - I(1 - x; b, a).
    """
    return F.expr(f"""CASE WHEN {x} <= 0 THEN 0 WHEN {x} >= 1 THEN 1
        WHEN {x} < ({a} + 1) / ({a} + {b} + 2) THEN {_incomplete_beta_sql(x, a, b)}
        ELSE 1 - {_incomplete_beta_sql(f"(1 - {x})", b, a)} END""")


def _incomplete_beta_sql(x: str, a: str, b: str) -> str:
    odd_term = (
        f"-({a} + m) * ({a} + {b} + m) * {x} / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    )
    even_term = (
        f"(m + 1) * ({b} - m - 1) * {x} / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    )
    fraction = f"""aggregate(sequence(int(20 + sqrt(least({a}, {b}))), 0), 1D,
        (rest, m) -> 1 + {odd_term} / (1 + {even_term} / rest))"""
    log_beta = (
        f"{_log_gamma_sql(a)} + {_log_gamma_sql(b)} - {_log_gamma_sql(f'({a} + {b})')}"
    )
    return f"exp({a} * ln({x}) + {b} * log1p(-{x}) - ({log_beta})) / ({a} * {fraction})"


def _log_gamma_sql(value: str) -> str:
    z = f"({value} + {STIRLING_THRESHOLD})"
    series = f"1 / (12 * {z}) - pow({z}, -3) / 360 + pow({z}, -5) / 1260 - pow({z}, -7) / 1680"
    rising_factorial = " * ".join(f"({value} + {n})" for n in range(STIRLING_THRESHOLD))
    return f"(({z} - 0.5) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
