"""Conversion of test results to their catalogue units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import stripped
from assaylake.sources.catalogue import ARBITRARY_UNIT
from assaylake.warehouse.thresholds import compute_exact_thresholds, grade
from assaylake.warehouse.views import with_catalogue

# Base-10 exponent of each SI prefix. Micro has three spellings.
SI_PREFIX_EXPONENTS = {
    "k": 3,
    "": 0,
    "d": -1,
    "c": -2,
    "m": -3,
    "µ": -6,
    "μ": -6,
    "u": -6,
    "n": -9,
    "p": -12,
}

# Placeholder values for an unknown unit.
UNKNOWN_UNITS = ("", "?")

# Unit errors are flagged only for tests whose p95/p5 ratio is at most this value, so that the
# ranges for adjacent units are well separated.
MAX_USUAL_SPAN = 30

_PREFIX_PATTERN = f"([{''.join(SI_PREFIX_EXPONENTS)}]?)"
_CONCENTRATION_PATTERN = rf"\A{_PREFIX_PATTERN}(g|mol|U)/{_PREFIX_PATTERN}[Ll]\z"


def _base_unit(unit: Column) -> Column:
    return F.nullif(F.regexp_extract(unit, _CONCENTRATION_PATTERN, 2), F.lit(""))


def _unit_exponent(unit: Column) -> Column:
    exponents = F.map_from_arrays(
        F.lit(list(SI_PREFIX_EXPONENTS)), F.lit(list(SI_PREFIX_EXPONENTS.values()))
    )
    amount_exp, volume_exp = (
        exponents[F.regexp_extract(unit, _CONCENTRATION_PATTERN, group)]
        for group in (1, 3)
    )
    return amount_exp - volume_exp


def _apply_declared_conversion(df: DataFrame) -> DataFrame:
    source_unit = stripped("unite_saisie")
    target_unit = stripped("unite")
    value = F.col("valeur")
    is_convertible = _base_unit(source_unit) == _base_unit(target_unit)
    exponent_diff = _unit_exponent(source_unit) - _unit_exponent(target_unit)
    shift = F.col("shift")
    origin = (
        F.when(source_unit.isNull() | source_unit.isin(*UNKNOWN_UNITS), "non_declaree")
        .when(shift == 0, "inchangee")
        .when(shift.isNotNull(), "declaree")
        .when(target_unit == ARBITRARY_UNIT, "sans_cible")
        .otherwise("incompatible")
    )
    # Dividing by 1000 gives the nearest double; multiplying by 0.001 may not.
    scale = F.pow(10.0, F.abs(shift))
    scaled_value = (
        F.when(shift < 0, value / scale).when(shift > 0, value * scale).otherwise(value)
    )
    with_shift_df = df.withColumn(
        "shift",
        F.when(source_unit == target_unit, 0).when(is_convertible, exponent_diff),
    )
    return with_shift_df.withColumns(
        {
            "valeur": scaled_value,
            "facteur": F.pow(10.0, F.zeroifnull(shift)),
            "origine": origin,
        }
    )


def _suspected_factor() -> Column:
    """Return the power of 1000 (the usual unit step) that scales an outlier into [p5, p95]."""
    has_narrow_range = _base_unit(stripped("unite")).isNotNull() & F.expr(
        f"p95 <= {MAX_USUAL_SPAN} * p5"
    )
    is_outlier = F.expr(
        "origine = 'non_declaree' AND valeur > 0 AND valeur NOT BETWEEN p5 AND p95"
    )
    factor = F.expr("pow(1000, rint(log(1000, try_divide(mediane, valeur))))")
    is_plausible = factor.between(1e-6, 1e6) & (factor * F.col("valeur")).between(
        F.col("p5"), F.col("p95")
    )
    return F.when(has_narrow_range & is_outlier & is_plausible, factor)


def convert_units(results_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Convert `valeur` from the declared `unite_saisie` to the catalogue `unite` using `facteur`.

    Values are converted only where `origine` is 'declaree'. Otherwise `origine` gives the reason:

    - 'inchangee': the declared unit already matches the catalogue unit.
    - 'incompatible': the units measure different quantities, such as moles and grams.
    - 'sans_cible': the catalogue defines no unit for the test.
    - 'non_declaree': no unit was declared. If a factor of a thousand or a million would bring the
      value into the test's usual range, it is reported in `facteur_suspecte` for manual review.
    """
    converted_df = _apply_declared_conversion(with_catalogue(results_df, catalogue_df))
    thresholds = compute_exact_thresholds(
        converted_df.filter("origine != 'incompatible'")
    )
    suspected_factor = _suspected_factor().alias("facteur_suspecte")
    return grade(converted_df, thresholds).select(
        *results_df.columns, "unite", "facteur", "origine", suspected_factor
    )
