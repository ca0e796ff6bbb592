"""The catalogue of official tests."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.sources import files
from assaylake.sources.tables import SCHEMAS, create_local_dataframe

ARBITRARY_UNIT = "u.a."

# Standard blood panel, mapping test to category. When matches tie, the first test listed is used.
STANDARD_PANEL = {
    "Creatinine Jaffe Cinétique": "Biochimie",
    "Potassium Sanguin": "Ionométrie",
    "Sodium Sanguin": "Ionométrie",
    "Protéines Totales": "Biochimie",
    "Crp": "Inflammation",
    "Calcium": "Biochimie",
    "Chlore": "Ionométrie",
    "Urée Sanguin": "Biochimie",
    "Glucose": "Biochimie",
    "% Pnn": "Hématologie",
    "Bilirubine Totale": "Hépatologie",
    "Asat": "Hépatologie",
    "Alat": "Hépatologie",
    "Ggt": "Hépatologie",
}


def read_catalogue(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the laboratory's catalogue from Parquet, or use the standard panel if `path` is unset."""
    schema = SCHEMAS["test_catalogue"]
    if path:
        return spark.read.schema(schema).parquet(
            files.require_path(spark, path, "the catalogue")
        )
    ranked_panel = enumerate(STANDARD_PANEL.items(), start=1)
    rows = [
        (name, category, ARBITRARY_UNIT, rank)
        for rank, (name, category) in ranked_panel
    ]
    return create_local_dataframe(spark, schema, rows)
