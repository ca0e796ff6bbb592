"""SQL fragments shared by the DuckDB reference implementations of the queries."""

from assaylake.functions.calendar import MONTH_NAMES
from assaylake.functions.text import MISSING_MARKERS


def round_sql(expr: str, decimals: int) -> str:
    """Return SQL that rounds `expr` half up using decimal arithmetic."""
    return f"round(({expr})::DECIMAL(38, 10), {decimals})::DOUBLE"


def null_if_missing_sql(column: str) -> str:
    """Return SQL that replaces missing-value markers in `column` with null."""
    return f"CASE WHEN {column} NOT IN {MISSING_MARKERS} THEN {column} END"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _number(column: str) -> str:
    trimmed = trim_sql(column)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"""


def _parse_timestamp_sql(column: str) -> str:
    trimmed = trim_sql(column)
    formats = (
        "%d/%m/%Y",
        "%d/%m/%Y %H:%M",
        "%d/%m/%Y %H:%M:%S",
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
    )
    parse_exprs = [
        f"""CASE WHEN strftime(try_strptime({trimmed}, '{fmt}'), '{fmt}') = {trimmed}
            THEN try_strptime({trimmed}, '{fmt}') END""" for fmt in formats
    ]
    return f"coalesce({', '.join(parse_exprs)})"


PARSED_CTE = f"""parsed AS (
    SELECT ligne_id, recu_le, {null_if_missing_sql("numorden")} AS id_source, {null_if_missing_sql("sexo")} AS sexe,
        {_number("edad")} AS age, {null_if_missing_sql("nombre")} AS nom_test, {_number("textores")} AS valeur,
        {null_if_missing_sql("nombre2")} AS service, {_parse_timestamp_sql("date_texte")} AS date_prelevement,
        {null_if_missing_sql("textores")} AS valeur_originale
    FROM lab_raw
), checked AS (
    SELECT *, valeur_originale IS NOT NULL AND valeur IS NULL AS valeur_textuelle,
        id_source IS NOT NULL AND nom_test IS NOT NULL AND valeur IS NOT NULL
            AND date_prelevement IS NOT NULL AS is_valid,
        coalesce(replace(upper({trim_sql("service")}), 'NON RENSEIGNÉ', 'NON RENSEIGNE'),
            'NON RENSEIGNE') AS service_name
    FROM parsed
)"""

PATIENTS_CTE = """patients AS (
    SELECT id_patient, coalesce(usual, 'Inconnu') AS sexe, age, conflit_sexe, nb_analyses,
        dernier_prelevement
    FROM (
        SELECT id_patient, round_even(median(age), 0)::INT AS age, count(*) AS nb_analyses,
            count(DISTINCT sexe) > 1 AS conflit_sexe, max(date_prelevement) AS dernier_prelevement
        FROM lab_history GROUP BY id_patient
    ) LEFT JOIN (
        SELECT id_patient, first(sexe ORDER BY n DESC, sexe) AS usual
        FROM (SELECT id_patient, sexe, count(*) AS n FROM lab_history GROUP BY ALL)
        WHERE sexe IS NOT NULL GROUP BY id_patient
    ) USING (id_patient)
)"""


def _percentile_sql(quantile: float) -> str:
    return round_sql(f"quantile_cont(valeur, {quantile}::DOUBLE)", 4)


def thresholds_cte(source_table: str) -> str:
    """Return the `thresholds` CTE, which computes per-test thresholds from `source_table`."""
    return f"""thresholds AS (
    SELECT nom_test, {_percentile_sql(0.05)} AS p5, {_percentile_sql(0.1)} AS p10, {_percentile_sql(0.25)} AS q1,
        {_percentile_sql(0.5)} AS mediane, {_percentile_sql(0.75)} AS q3, {_percentile_sql(0.9)} AS p90, {_percentile_sql(0.95)} AS p95,
        {round_sql("avg(valeur)", 4)} AS moyenne, {round_sql("stddev_samp(valeur)", 4)} AS ecart_type,
        count(*) AS nb_mesures
    FROM {source_table} GROUP BY nom_test
)"""


# The `results` CTE: every history row enriched with calendar, patient and status columns.
RESULTS_CTE = f"""{PATIENTS_CTE}, {thresholds_cte("lab_history")}, results AS (
    SELECT h.* EXCLUDE (sexe, age), t.* EXCLUDE (nom_test, nb_mesures), p.sexe, p.age,
        date_prelevement::DATE AS jour, jour::VARCHAR AS date_full, year(jour)::INT AS annee,
        month(jour)::INT AS mois, {list(MONTH_NAMES)}[mois] AS nom_mois,
        quarter(jour)::INT AS trimestre, week(jour)::INT AS semaine,
        CASE WHEN p.age IS NULL OR p.age >= 75 THEN 'Grand senior (75+)'
            WHEN p.age >= 60 THEN 'Senior (60-74)' WHEN p.age >= 40 THEN 'Adulte (40-59)'
            WHEN p.age >= 18 THEN 'Adulte (18-39)' ELSE 'Enfant (< 18)' END AS tranche_age,
        valeur NOT BETWEEN p5 AND p95 AS severe,
        CASE WHEN valeur BETWEEN p10 AND p90 THEN 'Normal'
            WHEN severe THEN if(valeur < p5, 'Anomalie Severe (Bas)', 'Anomalie Severe (Haut)')
            ELSE if(valeur < p10, 'Limite Basse', 'Limite Haute') END AS statut_clinique,
        coalesce(round_even((valeur - moyenne) / nullif(ecart_type, 0) * 100, 0) / 100, 0)
            + 0.0 AS z_score
    FROM lab_history h JOIN patients p USING (id_patient) JOIN thresholds t USING (nom_test)
)"""

# The `described` CTE: `results` enriched with each test's catalogue attributes.
ENRICHED_RESULTS_CTE = f"""{RESULTS_CTE}, described AS (
    SELECT results.*, rang IS NOT NULL AS listed,
        ifnull(categorie, 'Autres analyses') AS categorie, ifnull(unite, 'u.a.') AS unite,
        if(listed, 'Dans catalogue', 'Hors catalogue') AS couverture_catalogue
    FROM results LEFT JOIN test_catalogue USING (nom_test)
)"""


def percent_of_total_sql(decimals: int) -> str:
    """Return SQL for a group's row count as a rounded percentage of all rows."""
    return round_sql("100 * count(*) / sum(count(*)) OVER ()", decimals)


def mean_score_sql(decimals: int) -> str:
    """Return SQL for a group's rounded mean quality score."""
    return round_sql("avg(score_qualite)", decimals)
