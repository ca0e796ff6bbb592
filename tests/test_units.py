from pyspark.sql import functions as F

from assaylake.cleaning.units import convert_units
from assaylake.queries import intake
from assaylake.sources.tables import read_history, read_table
from tests.awkward import CATALOGUE
from tests.support import assert_same_rows, write_rows


def test_converts_declared_units(spark, tmp_path):
    cases = [
        ("Glucose", 90.0, "mg/dL", 0.9, "declaree"),
        ("Glucose", 1.1, "g/L", 1.1, "inchangee"),
        ("Glucose", 1.2, " g/l\xa0", 1.2, "inchangee"),
        ("Kelium Sérique", 4200.0, "µmol/l", 4.2, "declaree"),
        ("Okat", 0.5, " U/mL ", 500.0, "declaree"),
        ("Glucose", 5.0, "mmol/L", 5.0, "incompatible"),
        ("Glucose", 6.0, "mg/24h", 6.0, "incompatible"),
        ("% Vlx", 40.0, "%", 40.0, "inchangee"),
        ("Autre", 7.0, "mg/L", 7.0, "sans_cible"),
        ("Glucose", 800.0, "?", 800.0, "non_declaree"),
        ("Glucose", 900.0, None, 900.0, "non_declaree"),
    ]
    rows = [
        dict(zip(("nom_test", "valeur", "unite_saisie"), case, strict=False))
        for case in cases
    ]
    write_rows(tmp_path / "lab_history.parquet", "lab_archive", rows)
    write_rows(tmp_path / "test_catalogue.parquet", "test_catalogue", CATALOGUE)
    converted_df = intake.convert_result_units(spark, str(tmp_path))
    assert_same_rows(
        converted_df.select("valeur", "origine"), [case[3:] for case in cases]
    )


def test_undeclared_1000x_unit_errors_are_flagged_but_not_corrected(spark, medium_dir):
    # Inject unit errors by rescaling about 2% of glucose results from g/L to mg/L.
    has_unit_error = F.expr(
        "nom_test = 'Glucose' AND pmod(hash(id_patient, valeur), 50) = 0"
    )
    input_value = F.col("valeur") * F.when(has_unit_error, 1000).otherwise(1)
    input_df = read_table(
        spark, medium_dir, "lab_history", "unite_saisie string"
    ).withColumns(
        {"slipped": has_unit_error, "written": input_value, "valeur": input_value}
    )
    converted_df = convert_units(
        input_df, read_table(spark, medium_dir, "test_catalogue")
    )
    error_rows = converted_df.filter("slipped").collect()
    assert sum(row.facteur_suspecte == 0.001 for row in error_rows) > 0.8 * len(
        error_rows
    )
    assert (
        converted_df.filter("NOT slipped AND facteur_suspecte > 0").count()
        < input_df.count() / 2000
    )
    assert converted_df.filter("valeur != written").isEmpty()


def test_results_without_declared_units_are_unchanged(spark, data_dir):
    history_df = read_history(spark, data_dir)
    assert_same_rows(
        intake.convert_result_units(spark, data_dir).select(history_df.columns),
        history_df,
    )


def test_converted_and_unchanged_archive_results_have_similar_medians(
    spark, medium_dir
):
    converted_df = intake.convert_archive_units(spark, medium_dir)
    assert converted_df.count() == read_table(spark, medium_dir, "lab_archive").count()
    pivoted = converted_df.groupBy("nom_test").pivot(
        "origine", ["declaree", "inchangee"]
    )
    medians = pivoted.agg(F.median("valeur")).dropna().collect()
    assert len(medians) > 10 and all(
        0.5 < row.declaree / row.inchangee < 2 for row in medians
    )
