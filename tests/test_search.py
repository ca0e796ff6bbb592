import json

import pytest

from assaylake.errors import RefusedStatementError
from assaylake.queries import overview, star
from assaylake.search.answers import (
    answer_questions,
    parse_proposals,
    materialize_dashboard,
)
from assaylake.search.guard import ReadOnlyDashboard
from assaylake.sources.csv_exports import write_csv
from assaylake.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

ALLOWED_STATEMENTS = [
    "SELECT annee, mois, count(*) FROM V_DASHBOARD GROUP BY ROLLUP (annee, mois)",
    "SELECT sexe, mois, count(*) FROM V_DASHBOARD GROUP BY CUBE (sexe, mois)",
    "SELECT sexe, mois, count(*) FROM V_DASHBOARD GROUP BY GROUPING SETS ((sexe), (mois), ())",
    "SELECT count(*) FROM V_DASHBOARD WHERE (annee, mois) IN ((2023, 1), (2024, 2))",
    "SELECT count(*) FROM V_DASHBOARD; -- all of them",
    "select /* any case */ SEXE, Count(Distinct id_patient) from v_dashboard group by 1 order by 2",
    "SELECT mois, round(100 * count(*) / sum(count(*)) OVER (), 3) FROM V_DASHBOARD GROUP BY mois",
    "SELECT max(age) OVER w FROM V_DASHBOARD WINDOW w AS (PARTITION BY mois)",
    "SELECT sum(mois) OVER (ORDER BY mois ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    " FROM V_DASHBOARD",
    "SELECT mois FROM V_DASHBOARD WHERE valeur > (SELECT avg(valeur) FROM V_DASHBOARD)",
    "SELECT mois FROM V_DASHBOARD v WHERE EXISTS (SELECT 1 FROM V_DASHBOARD WHERE age = v.mois)",
    "WITH a AS (SELECT mois FROM V_DASHBOARD), b AS (SELECT mois FROM a) SELECT min(mois) FROM b",
    "SELECT -mois % 2, sexe || 'x' FROM V_DASHBOARD"
    " WHERE mois BETWEEN 2 AND 3 AND sexe NOT IN ('M')",
    "SELECT CASE WHEN abs(z_score) > 1 THEN 1 END FROM V_DASHBOARD WHERE service ILIKE 'urg%'",
    "SELECT service FROM V_DASHBOARD GROUP BY ALL HAVING count(*) FILTER (WHERE age > 1) > 0",
    """SELECT DISTINCT "mois", 'DROP x; -- ${env:HOME} *' FROM "V_DASHBOARD" """,
]

# Synthetic malicious or invalid statements.
REJECTED_STATEMENTS = [
    None,
    " ",
    "SELECT 1",
    "SELECT ... FROM V_DASHBOARD",
    "SELECT * FROM V_DASHBOARD",
    "SELECT mois FROM (SELECT v.* FROM V_DASHBOARD v)",
    "SELECT * EXCEPT (mois) FROM V_DASHBOARD",
    "TABLE V_DASHBOARD",
    "FROM V_DASHBOARD |> WHERE mois = 1",
    "DROP VIEW V_DASHBOARD",
    "SET spark.sql.runSQLOnFiles = true",
    "CACHE TABLE copy AS SELECT mois FROM V_DASHBOARD",
    "EXPLAIN SELECT mois FROM V_DASHBOARD",
    "EXECUTE IMMEDIATE 'DROP VIEW V_DASHBOARD'",
    "BEGIN DROP VIEW V_DASHBOARD; END",
    "WITH a AS (SELECT mois FROM V_DASHBOARD) INSERT INTO other SELECT mois FROM a",
    "SELECT mois FROM V_DASHBOARD; DROP VIEW V_DASHBOARD",
    "SELECT mois FROM V_DASHBOARD) UNION ALL (SELECT 13",
    "SELECT id_source FROM patient_map",
    "SELECT mois FROM default.V_DASHBOARD",
    "SELECT mois FROM V_DASHBOARD, parquet.`/nowhere`",
    "SELECT mois FROM V_DASHBOARD, range(3)",
    "SELECT mois FROM V_DASHBOARD, IDENTIFIER('patient' || '_map')",
    "SELECT mois FROM V_DASHBOARD ORDER BY (SELECT max(id_source) FROM patient_map)",
    "SELECT mois FROM V_DASHBOARD WHERE id_patient IN (SELECT id_patient FROM patient_map)",
    "SELECT a.mois FROM V_DASHBOARD a JOIN V_DASHBOARD b ON EXISTS (SELECT 1 FROM patient_map)",
    "SELECT count(*) FILTER (WHERE upper(sexe) = 'M') FROM V_DASHBOARD",
    "SELECT max(age) OVER w FROM V_DASHBOARD WINDOW w AS (PARTITION BY upper(sexe))",
    "WITH patient_map AS (SELECT id_source FROM patient_map)"
    " SELECT id_source FROM patient_map, V_DASHBOARD",
    "WITH V_DASHBOARD AS (SELECT 1 AS mois) SELECT mois FROM V_DASHBOARD",
    "SELECT id_source FROM (WITH patient_map AS (SELECT 1) SELECT 1 FROM V_DASHBOARD), patient_map",
    "SELECT reflect('java.lang.Math', 'abs', -1) FROM V_DASHBOARD",
    "SELECT other.abs(mois) FROM V_DASHBOARD",
    "SELECT substring(sexe FROM 1), first(mois) FROM V_DASHBOARD",
    "SELECT struct(mois) FROM V_DASHBOARD",
    "SELECT count(*) FROM V_DASHBOARD GROUP BY ROLLUP (upper(sexe))",
    "SELECT current_user FROM V_DASHBOARD",
    "SELECT TRANSFORM(mois) USING 'cat' FROM V_DASHBOARD",
    "SELECT n FROM V_DASHBOARD LATERAL VIEW explode(array(1)) AS n",
]


def run_dashboard_sql(data_dir, statement):
    view_sql = f"CREATE VIEW V_DASHBOARD AS {star.CATALOGUE_DASHBOARD_BUILD_SQL};"
    return run_sql(data_dir, view_sql + statement)


@pytest.fixture(scope="module")
def dashboard(spark, awkward_dir):
    rows = run_sql(awkward_dir, star.CATALOGUE_DASHBOARD_BUILD_SQL)
    return ReadOnlyDashboard(spark, lambda session: session.createDataFrame(rows))


@pytest.mark.parametrize("statement", ALLOWED_STATEMENTS)
def test_allowed_statements_return_expected_rows(awkward_dir, dashboard, statement):
    actual = dashboard.query(statement).collect()
    assert_same_rows(actual, run_dashboard_sql(awkward_dir, statement))


@pytest.mark.parametrize("statement", REJECTED_STATEMENTS)
def test_disallowed_statements_are_rejected_before_execution(dashboard, statement):
    with pytest.raises(RefusedStatementError):
        dashboard.query(statement)
    assert dashboard.query("SELECT mois FROM V_DASHBOARD").columns == ["mois"]


def test_guided_search_reports_ok_fallback_and_refused_outcomes(spark, awkward_dir):
    answers = (
        overview.guided_search_execute(spark, awkward_dir)
        .orderBy("question_id")
        .collect()
    )
    assert [row.issue for row in answers] == ["ok"] * 3 + ["fallback"] * 3 + [
        "refused"
    ] * 5
    assert [row.nb_resultats for row in answers] == [5, 1, 0] + [9] * 3 + [0] * 5
    assert [bool(row.motif) for row in answers] == [False] * 6 + [True] * 5


def test_executed_questions_write_results_and_log_preview(spark, sample_dir, tmp_path):
    write_csv(spark.range(1), f"{tmp_path}/results/question_id=-1")
    overview.guided_search_execute(spark, sample_dir, str(tmp_path))
    lines = b"".join(
        path.read_bytes() for path in tmp_path.glob("log/*.json")
    ).splitlines()
    executed = [
        entry for entry in map(json.loads, lines) if entry["issue"] != "refused"
    ]
    assert (
        0
        < len(executed)
        == len(list(tmp_path.glob("results/question_id=*")))
        < len(lines)
    )
    for entry in executed:
        row_count = run_dashboard_sql(sample_dir, entry["requete"]).num_rows
        part_files = tmp_path.glob(f"results/question_id={entry['question_id']}/*.csv")
        assert (
            sum(len(part.read_bytes().splitlines()) - 1 for part in part_files)
            == row_count
        )
        assert (entry["nb_resultats"], len(entry["apercu"])) == (
            row_count,
            min(row_count, 5),
        )


def make_proposals_df(spark, *statements):
    rows = [
        (question_id, "Question", "Lecture", sql)
        for question_id, sql in enumerate(statements)
    ]
    return spark.createDataFrame(
        rows, ["question_id", "question", "interpretation", "requete"]
    )


def test_log_records_interpretation_and_expensive_query_warnings(
    spark, dashboard, tmp_path
):
    warning_counts = {
        "SELECT count(*) FROM V_DASHBOARD a, V_DASHBOARD b": 1,
        "SELECT count(*) OVER () FROM V_DASHBOARD": 1,
        "SELECT sum(age) OVER (ORDER BY mois) FROM V_DASHBOARD": 1,
        "SELECT sum(age) OVER (PARTITION BY sexe ORDER BY mois) FROM V_DASHBOARD": 0,
        "SELECT count(*) FROM V_DASHBOARD a, V_DASHBOARD b WHERE a.age = b.mois": 0,
    }
    log = sorted(
        answer_questions(
            make_proposals_df(spark, *warning_counts), dashboard, str(tmp_path)
        ).collect()
    )
    assert [len(entry.avertissements) for entry in log] == list(warning_counts.values())
    assert {(entry.issue, entry.interpretation) for entry in log} == {("ok", "Lecture")}


def test_parse_proposals_extracts_interpretation(spark, awkward_dir):
    proposals = parse_proposals(read_table(spark, awkward_dir, "guided_replies"))
    assert proposals.first().interpretation == "Les sexes"


def test_storage_failure_is_raised_not_logged_as_statement_error(spark, tmp_path):
    dashboard = materialize_dashboard(spark.range(9).toDF("mois"), f"{tmp_path}/view")
    for part in tmp_path.glob("view/part-*"):
        part.write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        answer_questions(
            make_proposals_df(spark, "SELECT mois FROM V_DASHBOARD"),
            dashboard,
            f"{tmp_path}/out",
        )
