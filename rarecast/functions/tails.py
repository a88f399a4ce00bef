"""Tail probabilities of the chi-square and Student's t distributions, used to compute p-values."""

import math

# Above this many degrees of freedom, use a corrected normal approximation to Student's t distribution.
NORMAL_DOF = 1e6


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X >= statistic). For integer degrees of freedom, the incomplete gamma function is a finite sum."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    p_value = math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0
    for k in range(dof // 2):
        power = k + dof % 2 / 2
        p_value += math.exp(
            power * math.log(half_stat) - half_stat - math.lgamma(power + 1)
        )
    return min(p_value, 1.0)


def student_two_sided_tail(t_value: float, dof: float) -> float:
    """Return the two-sided p-value P(|T| >= |t_value|)."""
    t_squared = t_value * t_value
    if math.isinf(t_squared):
        return 0.0
    if dof > NORMAL_DOF:
        return math.erfc(math.sqrt((dof - 0.5) * math.log1p(t_squared / dof) / 2))
    x = t_squared / (dof + t_squared)
    one_minus_x = dof / (dof + t_squared)
    if t_squared < min(dof, 9):
        return 1 - _incomplete_beta(0.5, dof / 2, x, one_minus_x)
    return _incomplete_beta(dof / 2, 0.5, one_minus_x, x)


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Compute the regularised incomplete beta function I_x(a, b) using a series of positive terms."""
    if x == 0:
        return 0.0
    total, term, k = 0.0, 1.0, 0
    while total + term > total:
        total += term
        term *= x * (a + b + k) / (a + 1 + k)
        k += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total * math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / a
