"""Tail probabilities for significance tests.

Spark SQL has no incomplete beta or gamma function, but it ships Apache Commons Math, which ``reflect`` can call.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"

# P-values below this threshold have lost most of their precision and are reported as 0.
_MIN_P_VALUE = 1e-300

# Above this many degrees of freedom the beta function's argument is too close to 1 to be accurate.
_NORMAL_APPROX_DOF = 1e6


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for a Student's t statistic."""
    t_squared = t * t
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, F.lit(0.5)
    )
    # The leading term of Hill's transformation to a normal deviate (Algorithm 395, 1970); its error is O(1/dof^2).
    z_squared = (dof - 0.5) * F.log1p(t_squared / dof)
    return F.when(
        dof > _NORMAL_APPROX_DOF, chi_square_upper(z_squared, F.lit(1))
    ).otherwise(_flush_to_zero(exact))


def chi_square_upper(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value for a chi-square statistic."""
    return _flush_to_zero(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method_name), *double_args
    )
    return F.when(sum(double_args).isNotNull(), result.cast("double"))


def _flush_to_zero(p_value: Column) -> Column:
    return F.when(p_value < _MIN_P_VALUE, 0.0).otherwise(p_value)
