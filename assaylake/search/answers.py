"""Execute the SQL proposed for each question and log the outcome."""

import re
from collections import Counter
from functools import partial
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from assaylake.errors import RefusedStatementError
from assaylake.functions.parsing import is_json, parse_json_object
from assaylake.functions.text import stripped
from assaylake.operators.sizing import materialize
from assaylake.search.guard import VIEW_NAME, ReadOnlyDashboard, get_cost_warnings
from assaylake.session import run_concurrently
from assaylake.sources.csv_exports import write_csv
from assaylake.sources.stores import replacing
from assaylake.sources.tables import create_local_dataframe

# Used when a reply is not valid JSON. Returns the ten most requested tests.
FALLBACK_STATEMENT = f"""
SELECT nom_test, count(*) AS volume FROM {VIEW_NAME} GROUP BY ALL ORDER BY volume DESC, nom_test LIMIT 10
""".strip()
PREVIEW_ROWS = 5

_LOG_SCHEMA = (
    "question_id bigint, question string, interpretation string, requete string, issue string, "
    "motif string, nb_resultats bigint, somme_controle double, avertissements array<string>, "
    "apercu array<map<string, string>>"
)
# SQLSTATE classes caused by the query itself: unsupported, cardinality, data, syntax, too complex.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54")
_QUESTION_BATCH_SIZE = 1000
_CODE_FENCE_PATTERN = r"(?s)\A```(?:json)?(.*?)(?:```|\z)"


def parse_proposals(replies: DataFrame) -> DataFrame:
    """Parse `interpretation` and `requete` from each reply, using the fallback for invalid JSON."""
    reply = stripped("reponse")
    body = F.when(
        reply.startswith("```"), F.regexp_extract(reply, _CODE_FENCE_PATTERN, 1)
    ).otherwise(reply)
    parsed = parse_json_object(body, "interpretation string, requete_finale string")
    statement = F.when(is_json(body), parsed["requete_finale"]).otherwise(
        FALLBACK_STATEMENT
    )
    return replies.select(
        "question_id",
        "question",
        parsed["interpretation"].alias("interpretation"),
        statement.alias("requete"),
        F.when(~is_json(body), "fallback").alias("issue"),
    )


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Strip backticks, replace dots and deduplicate column names for CSV export."""
    name_counts, names = Counter(), []
    for column in df.columns:
        name = column.replace("`", "").replace(".", "_")
        name_counts[name.lower()] += 1
        names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
    return df.toDF(*names)


def _is_query_error(error: Exception) -> bool:
    sqlstate = re.search(r"SQLSTATE: (\w\w)", str(error))
    error_types = RefusedStatementError, AnalysisException
    return (
        isinstance(error, error_types)
        or bool(sqlstate)
        and sqlstate[1] in _QUERY_ERROR_SQLSTATE_CLASSES
    )


def _execute_proposal(
    dashboard: ReadOnlyDashboard, proposal: dict, out_dir: str
) -> tuple:
    """Execute one proposed query, write its result as CSV and return its log record."""
    base_fields = [
        proposal[name]
        for name in ("question_id", "question", "interpretation", "requete")
    ]
    if rejection_reason := proposal.get("motif"):
        return *base_fields, "refused", rejection_reason, None, None, [], []
    try:
        query_df = _sanitize_column_names(dashboard.query(proposal["requete"]))
        result = materialize(query_df)
        warnings = get_cost_warnings(query_df)
    except (RefusedStatementError, PySparkException, Py4JJavaError) as error:
        if not _is_query_error(error):
            raise
        return (
            *base_fields,
            "refused",
            str(error).strip().partition("\n")[0],
            None,
            None,
            [],
            [],
        )

    last_field = result.frame.schema[-1]
    observation = Observation()
    checksum_col = (
        F.col(last_field.name)
        if isinstance(last_field.dataType, NumericType)
        else F.lit(0)
    )
    observed_df = result.frame.observe(
        observation, F.sum(checksum_col.cast("double")).alias("sum")
    )
    write_csv(observed_df, f"{out_dir}/results/question_id={proposal['question_id']}")
    string_df = result.frame.select(
        *[F.col(name).cast("string") for name in result.frame.columns]
    )
    preview = [row.asDict() for row in string_df.take(PREVIEW_ROWS)]
    status = proposal.get("issue") or "ok"
    return (
        *base_fields,
        status,
        None,
        result.rows,
        observation.get["sum"] or 0.0,
        warnings,
        preview,
    )


def materialize_dashboard(dashboard: DataFrame, path: str) -> ReadOnlyDashboard:
    """Write the view as a flat Parquet table so that queries benefit from column pruning."""
    replacing(dashboard, path).save()
    return ReadOnlyDashboard(
        dashboard.sparkSession, lambda session: session.read.parquet(path)
    )


def answer_questions(
    proposals: DataFrame, dashboard: ReadOnlyDashboard, out_dir: str
) -> DataFrame:
    """Validate and run each proposed `requete`, write the results as CSV and return the JSON log.

    Proposals come from `parse_proposals` or `translate_questions`. A rejected or invalid statement
    is logged with its reason and processing continues; a cluster or storage error fails the job.
    `somme_controle` is a control total: the sum of the result's last column, if numeric.
    """
    spark = proposals.sparkSession
    empty_df = create_local_dataframe(spark, _LOG_SCHEMA)
    log_path = f"{out_dir}/log"
    replacing(empty_df, log_path).save(format="json")
    replacing(empty_df, f"{out_dir}/results").partitionBy("question_id").save()

    pending = map(Row.asDict, proposals.toLocalIterator())
    while batch := list(islice(pending, _QUESTION_BATCH_SIZE)):
        log_records = run_concurrently(
            spark,
            *[partial(_execute_proposal, dashboard, row, out_dir) for row in batch],
        )
        create_local_dataframe(spark, _LOG_SCHEMA, log_records).coalesce(1).write.json(
            log_path, mode="append"
        )
    return spark.read.schema(_LOG_SCHEMA).json(log_path)
