"""Column expressions for patient age bands and for classifying results against test thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinical statuses, in report order.
NORMAL = "Normal"
BORDERLINE_LOW = "Limite Basse"
BORDERLINE_HIGH = "Limite Haute"
SEVERE_LOW = "Anomalie Severe (Bas)"
SEVERE_HIGH = "Anomalie Severe (Haut)"
UNCLASSIFIED = "Non classe"
STATUS_ORDER = (
    NORMAL,
    BORDERLINE_LOW,
    BORDERLINE_HIGH,
    SEVERE_LOW,
    SEVERE_HIGH,
    UNCLASSIFIED,
)

# Age bands mapped to their exclusive upper bounds.
AGE_BANDS = {
    "Enfant (< 18)": 18,
    "Adulte (18-39)": 40,
    "Adulte (40-59)": 60,
    "Senior (60-74)": 75,
}
LAST_AGE_BAND = "Grand senior (75+)"


def age_band() -> Column:
    """Return the age band for `age`. Null ages fall into the last band."""
    age = F.col("age")
    band_cases = [
        F.when(age < upper_bound, band) for band, upper_bound in AGE_BANDS.items()
    ]
    return F.coalesce(*band_cases, F.lit(LAST_AGE_BAND))


def clinical_status() -> Column:
    """Classify `valeur` against `p5`, `p10`, `p90` and `p95` using strict inequalities."""
    value = F.col("valeur")
    return (
        F.when(F.isnull("p5"), UNCLASSIFIED)
        .when(value < F.col("p5"), SEVERE_LOW)
        .when(value < F.col("p10"), BORDERLINE_LOW)
        .when(value > F.col("p95"), SEVERE_HIGH)
        .when(value > F.col("p90"), BORDERLINE_HIGH)
        .otherwise(NORMAL)
    )


def has_status(*statuses: str) -> Column:
    """Check whether `statut_clinique` is one of the given statuses."""
    return F.col("statut_clinique").isin(*statuses)


def is_severe() -> Column:
    """Check whether `statut_clinique` is severely low or severely high."""
    return has_status(SEVERE_LOW, SEVERE_HIGH)


def status_rank() -> Column:
    """Return the 1-based position of `statut_clinique` in report order."""
    return F.array_position(F.lit(list(STATUS_ORDER)), F.col("statut_clinique")).cast(
        "int"
    )


def z_score() -> Column:
    """Return the z-score of `valeur` to 2 decimals, or 0 if the standard deviation is 0 or null.

    Uses `rint` because `round` allocates a decimal per row. Adding 0.0 normalizes negative zero.
    """
    stddev = F.col("ecart_type")
    hundredths = F.rint((F.col("valeur") - F.col("moyenne")) / stddev * 100)
    return F.when(stddev > 0, hundredths / 100 + 0.0).otherwise(0.0)
