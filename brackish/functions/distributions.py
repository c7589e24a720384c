"""Distribution functions and published critical values for the unit-root and residual tests."""

from __future__ import annotations

import math

# MacKinnon (2010) response-surface coefficients for the Dickey-Fuller t statistic with a constant
# and one series: critical value at T observations = b0 + b1/T + b2/T^2 + b3/T^3, for 1%, 5%, 10%.
DF_CONSTANT_CRITICAL = {"1%": (-3.43035, -6.5393, -16.786, -79.433),
                        "5%": (-2.86154, -2.8903, -4.234, -40.040),
                        "10%": (-2.56677, -1.5384, -2.809, 0.0)}

# MacKinnon (1994) approximate p-value of the Dickey-Fuller t statistic with a constant: the normal
# CDF of a polynomial in tau, with separate coefficients below and above tau_star.
DF_CONSTANT_PVALUE = {"tau_max": 2.74, "tau_min": -18.83, "tau_star": -1.61,
                      "small": (2.1659, 1.4412, 0.038269),
                      "large": (1.7339, 0.93202, -0.12745, -0.010368)}

# Kwiatkowski, Phillips, Schmidt and Shin (1992) critical values of the level-stationarity statistic.
KPSS_LEVEL_CRITICAL = {"10%": 0.347, "5%": 0.463, "2.5%": 0.574, "1%": 0.739}


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def df_critical(nobs: int, level: str) -> float:
    b = DF_CONSTANT_CRITICAL[level]
    return b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3


def df_pvalue(tau: float) -> float:
    c = DF_CONSTANT_PVALUE
    if tau > c["tau_max"]:
        return 1.0
    if tau < c["tau_min"]:
        return 0.0
    coefs = c["small"] if tau <= c["tau_star"] else c["large"]
    return normal_cdf(sum(k * tau ** i for i, k in enumerate(coefs)))


def kpss_pvalue(stat: float) -> float:
    """Interpolated in the critical-value table, clipped to [0.01, 0.10] as tables allow."""
    pts = [(0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01)]
    if stat <= pts[0][0]:
        return 0.10
    if stat >= pts[-1][0]:
        return 0.01
    for (x0, p0), (x1, p1) in zip(pts, pts[1:]):
        if x0 <= stat <= x1:
            return p0 + (p1 - p0) * (stat - x0) / (x1 - x0)
    return 0.01


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution: the regularized upper incomplete gamma Q(df/2, x/2)."""
    if x <= 0:
        return 1.0
    a, z = df / 2.0, x / 2.0
    if z < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(500):
            n += 1
            term *= z / n
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - math.lgamma(a)))
    # Continued fraction (Lentz) for the upper tail.
    tiny = 1e-300
    b = z + 1 - a
    c, d = 1 / tiny, 1 / b
    h = d
    for i in range(1, 500):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h
