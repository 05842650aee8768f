"""Test statistics as column expressions.

Tail probabilities come from Apache Commons Math, which ships with Spark, via
``reflect``; they run on the executors like any other expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom:
    the regularized incomplete beta ``I(df / (df + t^2); df/2, 1/2)``."""
    x = df / (df + t * t)
    p = _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)


def chi2_1df_upper_p(chi2: Column) -> Column:
    """Upper tail probability of the chi-square distribution with one degree of
    freedom: ``erfc(sqrt(chi2 / 2))``."""
    p = _reflect("org.apache.commons.math3.special.Erf", "erfc", F.sqrt(chi2 / 2.0))
    return F.when(chi2.isNotNull(), p)


def welch(
    n_c: Column, m_c: Column, v_c: Column, n_t: Column, m_t: Column, v_t: Column
) -> dict[str, Column]:
    """Welch's two-sample t (test minus control), Welch–Satterthwaite degrees of
    freedom and two-sided p, from group sizes, means and sample variances.

    NULL when either group has fewer than two values or both variances are 0.
    """
    se_c = v_c / n_c
    se_t = v_t / n_t
    se2 = se_c + se_t
    ok = (n_c >= 2) & (n_t >= 2) & (se2 > 0)
    t = F.when(ok, (m_t - m_c) / F.sqrt(se2))
    df = F.when(
        ok, se2 * se2 / (se_t * se_t / (n_t - 1) + se_c * se_c / (n_c - 1))
    )
    return {"t": t, "df": df, "p_value": student_t_two_sided_p(t, df)}
