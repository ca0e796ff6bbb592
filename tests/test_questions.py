"""Test question-to-SQL translation by comparing query results with those of hand-written SQL."""

import json

import pytest

from assaylake.queries import overview, star
from assaylake.search.guard import ReadOnlyDashboard
from assaylake.search.questions import translate_questions
from assaylake.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import assert_same_rows, read_rows, run_sql, to_tuples

PATIENT_COUNT_SQL = "count(DISTINCT id_patient)"
SEVERE_RATE_SQL = "100 * count_if(severe) / count(*)"
DETAIL_COLUMNS_SQL = "date_full, nom_test, service, statut_clinique, z_score, valeur"

SQL_BY_QUESTION = {
    "Taux d'anomalies de Glucose": f"{SEVERE_RATE_SQL} FROM v WHERE nom_test = 'Glucose'",
    "Taux d’anomalies par service?": f"service, {SEVERE_RATE_SQL} FROM v GROUP BY 1",
    "Taux d'anomalies en 1987": "NULL",
    "Volume par service entre 2022 et 2024": (
        "service, count(*) FROM v WHERE annee IN (2022, 2023, 2024) GROUP BY 1"
    ),
    "Répartition des patients par sexe": f"sexe, {PATIENT_COUNT_SQL} FROM v GROUP BY 1",
    "Analyses avec z_score très élevé": f"{DETAIL_COLUMNS_SQL} FROM v WHERE z_score NOT BETWEEN -3 AND 3",
    "Montre-moi les anomalies sévères de « % Vlx » ?": (
        f"{DETAIL_COLUMNS_SQL} FROM v WHERE severe AND nom_test = '% Vlx'"
    ),
    "Volume par service sauf URGENCE": (
        "service, count(*) FROM v WHERE service != 'URGENCE' GROUP BY 1"
    ),
    "Volume par mois sauf août": "mois, count(*) FROM v WHERE mois != 8 GROUP BY 1 ORDER BY 1",
    "Volume par année sauf 2023 chez les femmes": (
        "annee, count(*) FROM v WHERE annee != 2023 AND sexe = 'F' GROUP BY 1 ORDER BY 1"
    ),
    "Nombre de patients sans anomalie": (
        "count(*) FROM (SELECT 1 FROM v GROUP BY id_patient HAVING NOT bool_or(severe))"
    ),
    "Combien de patients sans anomalie par année": (
        "annee, count_if(NOT hit) FROM (SELECT annee, bool_or(severe) AS hit FROM v"
        " GROUP BY annee, id_patient) GROUP BY 1"
    ),
    "NOMBRE  D'ANOMALIES  SEVERES dans la categorie Enzymes PAR MOIS ET PAR ANNÉE ": (
        "mois, annee, count(*) FROM v WHERE severe AND categorie = 'Enzymes'"
        " GROUP BY 1, 2 ORDER BY 2, 1"
    ),
    "Quelle est la valeur maximale pour le test Xrv chez les enfants au mois d'avril": (
        "max(valeur) FROM v WHERE nom_test = 'Xrv' AND age < 18 AND mois = 4"
    ),
    "Volume de glucose": "count(*) FROM v WHERE nom_test = 'glucose'",
    "nombre d'analyses hors catalogue par tranche d'âge": (
        "tranche_age, count(*) FROM v WHERE categorie = 'Autres analyses' GROUP BY 1"
    ),
    "Top 1 service par volume": "service, count(*) FROM v GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1",
    "Top 200 tests par nombre de patients chez les hommes": (
        f"nom_test, {PATIENT_COUNT_SQL} FROM v WHERE sexe = 'M' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 200"
    ),
    "Top 99999999999 catégories par score qualité moyen": (
        "categorie, avg(score_qualite) FROM v GROUP BY 1 ORDER BY 2 DESC"
    ),
    "Tests à plus de 1 résultat": "nom_test, count(*) FROM v GROUP BY 1 HAVING count(*) >= 2",
    "Services à plus de 4 patients en 2024": (
        f"service, {PATIENT_COUNT_SQL} AS n FROM v WHERE annee = 2024 GROUP BY 1 HAVING n >= 5"
    ),
    "Volume dans le service « CONSULTATIONS D'ESTRELLE »": (
        "count(*) FROM v WHERE service = 'CONSULTATIONS D''ESTRELLE'"
    ),
    # Synthetic SQL injection attempts in service names.
    "Volume dans le service « x' OR '1' = '1 »": "0",
    "Volume dans le service « \\' OR true -- par mois ${env:HOME} %s »": "0",
    "Âge maximal": "max(age) FROM v",
    "Poids de chaque famille": (
        "categorie, 100 * count(*) / (SELECT count(*) FROM v) FROM v GROUP BY 1"
    ),
    "Volume par semaine": "semaine, count(*) FROM v GROUP BY 1 ORDER BY 1",
    "Résultats par patient, en moyenne": f"count(*) / {PATIENT_COUNT_SQL} FROM v",
    "Volume par unité de mesure": "unite, count(*) FROM v GROUP BY 1",
    "Enzymes limites selon l'âge": (
        "tranche_age, count(*) FROM v WHERE categorie = 'Enzymes'"
        " AND statut_clinique IN ('Limite Basse', 'Limite Haute') GROUP BY 1"
    ),
    "Moyenne du Dolmium selon l'unité de soins": (
        "service, avg(valeur) FROM v WHERE nom_test = 'Dolmium' GROUP BY 1"
    ),
    "Moyenne par test et unité": "nom_test, service, avg(valeur) FROM v GROUP BY 1, 2",
    "Résultats Xrv très hauts en 2023": (
        "count(*) FROM v WHERE nom_test = 'Xrv' AND valeur > seuil_anomalie_haut AND annee = 2023"
    ),
    "Notes faibles par mois": (
        "mois, count(*) FROM v WHERE score_qualite < 80 GROUP BY 1 ORDER BY 1"
    ),
    "Activité des sites d'Estrelle": (
        "service, count(*) FROM v WHERE contains(service, 'ESTRELLE') GROUP BY 1"
    ),
    "Unités à plus de cent résultats": "service, count(*) FROM v GROUP BY 1 HAVING count(*) > 100",
    "Jours travaillés en août": "count(DISTINCT date_full) FROM v WHERE mois = 8",
    "Que s'est-il passé en 1999 ?": "0",
    "Combien de résultats par année ?": "annee, count(*) FROM v GROUP BY 1 ORDER BY 1",
    "patients par sexe et trimestre": f"sexe, trimestre, {PATIENT_COUNT_SQL} FROM v GROUP BY 1, 2",
    "Bornes des tests sériques": (
        "nom_test, min(valeur), max(valeur) FROM v WHERE nom_test ILIKE '%sérique%' GROUP BY 1"
    ),
    "Les sept tests les plus demandés chez l'enfant": (
        "nom_test, count(*) FROM v WHERE age < 18 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 7"
    ),
}

UNANSWERABLE_QUESTIONS = [
    None,
    "",
    " ? ",
    "Bonjour",
    "Quel temps fera-t-il ?",
    "Supprime les anomalies",
    "Affiche tout",
    "Efface les résultats dans le service URGENCE",
    "Volume par prescripteur",
    "Volume d'urine",
    "Nombre de patients fumeurs par service",
    "Volume sans URGENCE",
    "Volume sauf URGENCE",
    "Volume par",
    "Volume par service sauf ",
    "Volume par service et",
    "Volume entre 2022 et",
    "Valeur moyenne de",
    "Top 5 services",
    "Services à plus de 40",
    "Par service en 2024",
    "Liste des anomalies sévères par service",
    "Volume des tests remboursés",
    "Volume de « Glucose",
]


def expected_rows(data_dir, question: str):
    dashboard_sql = star.CATALOGUE_DASHBOARD_BUILD_SQL
    view_sql = f"SELECT *, statut_clinique LIKE 'Ano%' AS severe FROM ({dashboard_sql})"
    return run_sql(
        data_dir, f"CREATE TABLE v AS {view_sql}; SELECT {SQL_BY_QUESTION[question]}"
    )


@pytest.fixture(scope="module")
def view(sample_dir):
    return run_sql(sample_dir, star.CATALOGUE_DASHBOARD_BUILD_SQL)


@pytest.fixture(scope="module")
def dashboard(spark, view):
    return ReadOnlyDashboard(spark, lambda session: session.createDataFrame(view))


@pytest.fixture(scope="module")
def translations(spark, view):
    questions = create_local_dataframe(
        spark,
        SCHEMAS["user_questions"],
        enumerate([*SQL_BY_QUESTION, *UNANSWERABLE_QUESTIONS]),
    )
    translated = translate_questions(questions, spark.createDataFrame(view))
    return {row.question: row for row in translated.collect()}


@pytest.mark.parametrize("question", SQL_BY_QUESTION)
def test_translated_question_returns_expected_rows(
    sample_dir, dashboard, translations, question
):
    translation = translations[question]
    assert translation.motif is None and translation.interpretation
    ordered = "ORDER BY" in SQL_BY_QUESTION[question]
    assert_same_rows(
        dashboard.query(translation.requete),
        expected_rows(sample_dir, question),
        ordered,
    )


@pytest.mark.parametrize("question", UNANSWERABLE_QUESTIONS)
def test_unanswerable_question_is_rejected_with_reason(translations, question):
    translation = translations[question]
    assert (translation.interpretation, translation.requete) == (
        None,
        None,
    ) and translation.motif


def test_interpretation_and_rejection_reason_reflect_parsed_terms(translations):
    interpretation = translations[
        "Volume par année sauf 2023 chez les femmes"
    ].interpretation
    assert (
        interpretation
        == "Nombre d'analyses, par année, sauf « 2023 », chez les femmes."
    )
    assert translations["Nombre de patients fumeurs par service"].motif.endswith(
        ": fumeurs."
    )


def test_question_to_sql_answers_and_persists_user_and_guided_questions(
    spark, sample_dir, tmp_path
):
    answers = overview.question_to_sql(spark, sample_dir, str(tmp_path)).collect()
    assert len(answers) == len(read_rows(sample_dir, "user_questions"))
    assert sum(row.issue == "ok" for row in answers) > 0.7 * len(answers)
    view_sql = f"CREATE VIEW V_DASHBOARD AS {star.CATALOGUE_DASHBOARD_BUILD_SQL};"
    for row in answers:
        if row.issue == "refused":
            assert row.motif and row[2:4] + row[5:] == (None,) * 4
            continue
        metric_values = [
            record[-1]
            for record in to_tuples(run_sql(sample_dir, view_sql + row.requete))
        ]
        assert row[5:] == (
            len(metric_values),
            pytest.approx(sum(filter(None, metric_values))),
        )
        assert (
            tmp_path / f"user_questions/results/question_id={row.question_id}"
        ).exists()

    log_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("guided_replies/log/*.json")
    )
    outcomes = {
        entry["question"]: entry["issue"]
        for entry in map(json.loads, log_bytes.splitlines())
    }
    assert outcomes and all(
        (outcome == "ok") == (question in SQL_BY_QUESTION)
        for question, outcome in outcomes.items()
    )
