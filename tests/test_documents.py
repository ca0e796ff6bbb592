import json
from datetime import datetime

from assaylake.plans.documents import write_recommendations, write_reports
from assaylake.queries import catalogue, overview
from assaylake.sources.tables import read_history, read_table
from tests.support import assert_same_rows, read_rows, run_sql, write_rows


def test_metrics_are_written_as_one_json_file_without_patient_ids(
    spark, awkward_dir, tmp_path
):
    for filename, query in {
        "executive.json": overview.executive_report_context,
        "catalogue.json": catalogue.catalogue_documentation_context,
    }.items():
        metrics_df = query(spark, awkward_dir, str(tmp_path))
        text = (tmp_path / filename).read_text(encoding="utf-8")
        assert_same_rows(metrics_df, json.loads(text))
        assert "PAT_" not in text


def test_narrative_reports_include_computed_metrics(spark, sample_dir, tmp_path):
    sections = overview.narrative_report_text(
        spark, sample_dir, str(tmp_path)
    ).collect()
    reports = {
        path.stem: path.read_text(encoding="utf-8") for path in tmp_path.glob("*.md")
    }
    assert all(
        f"## {row.titre}\n\n{row.texte}" in reports[row.document] for row in sections
    )

    count_text = f"{len(read_rows(sample_dir, 'lab_history')):,} analyses".replace(
        ",", " "
    )
    assert count_text in reports["rapport_executif"]
    for stats in run_sql(
        sample_dir, catalogue.CATALOGUE_DOCUMENTATION_CONTEXT_SQL
    ).to_pylist():
        median = f"{stats['mediane']:.2f}".replace(".", ",")
        assert (
            f"{stats['nom_test']} a une médiane de {median} {stats['unite']}"
            in reports["catalogue"]
        )


def test_empty_warehouse_reports_no_data(spark, awkward_dir, tmp_path):
    empty_df = read_history(spark, awkward_dir).filter("valeur IS NULL")
    catalogue_df = read_table(spark, awkward_dir, "test_catalogue")
    sections = write_reports(empty_df, catalogue_df, str(tmp_path)).collect()
    assert ["aucun" in row.texte.lower() for row in sections] == [True, True]
    assert write_recommendations(empty_df, catalogue_df, str(tmp_path)).isEmpty()


def test_recommendations_include_supporting_metrics(spark, awkward_dir, tmp_path):
    volumes = {
        (8, "Glucose"): 1_200,
        (3, "Autre"): 1_200,
        (12, "Glucose"): 400,
        (5, "Autre"): 400,
    }
    rows = [
        {
            "nom_test": test_name,
            "service": "URGENCE",
            "date_prelevement": datetime(2022 + n % 2, month, 1),
        }
        for (month, test_name), count in volumes.items()
        for n in range(count)
    ]
    write_rows(tmp_path / "lab_history.parquet", "lab_history", rows)
    write_rows(
        tmp_path / "test_catalogue.parquet",
        "test_catalogue",
        read_rows(awkward_dir, "test_catalogue"),
    )
    recommendations = overview.steering_recommendations(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    assert [row[:4] for row in recommendations] == [
        ("hors_catalogue", None, 1_600, 50.0),
        ("service_non_renseigne", None, 0, 0.0),
        ("mois_plein", "Mars", 1_200, 37.5),
        ("mois_creux", "Mai", 400, 12.5),
    ]
    assert (
        "Mars est le mois le plus chargé, avec 1 200 analyses, soit 37,5%"
        in recommendations[2][4]
    )
    reports = {
        path.stem: path.read_text(encoding="utf-8")
        for path in tmp_path.glob("out/*.md")
    }
    assert all(
        row.recommandation in reports["rapport_executif"] for row in recommendations
    )
    assert all(
        part in reports["catalogue"] for part in ("50,0%", "\n3. ", "Audit trimestriel")
    )
