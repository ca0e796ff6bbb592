"""Translate French questions to SQL in bulk, without a language model.

Each question is tokenized into lexicon phrases, each of which adds a metric, a grouping or a
condition to a single SELECT. A question with unrecognized words or an invalid phrase sequence is
rejected rather than partially answered. The only user input that reaches the SQL is numbers and
quoted names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.calendar import MONTH_NAMES
from assaylake.functions.text import fold_case_and_accents
from assaylake.operators.sizing import prevent_filter_pushdown
from assaylake.search.guard import VIEW_NAME
from assaylake.search.lexicon import NUMBER_WORDS, PHRASES, TIME_DIMENSIONS
from assaylake.sources.tables import create_local_dataframe

_REGEX_FLAGS = "(?isU)"
_LEXICON_SCHEMA = (
    "entry int, role string, pattern string, numeric boolean, sql string, reading string, "
    "condition string"
)
_GROUPING_ROLES = ("axis", "members", "search")

# Valid sequences of token roles in a question, ignoring filters.
_DIMENSIONS_PATTERN = "( axis( except)?| search)*"
_GRAMMAR_PATTERN = f"^(listing|figure{_DIMENSIONS_PATTERN}|top members( except)? figure|members threshold figure)$"


def translate_questions(questions: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Return each question with its `interpretation` and `requete`, or a rejection `motif`.

    `dashboard` is used to resolve bare words to test, service or category names.
    """
    input_questions = questions.select("question_id", "question")
    tokens = _resolve_entity_names(
        _tokenize_questions(input_questions.select("question").distinct()), dashboard
    )
    token_struct = F.struct("at", "role", "text", "sql", "reading", "condition")
    tokens_by_question = tokens.groupBy("question").agg(
        F.sort_array(F.collect_list(token_struct)).alias("pieces")
    )
    validated = prevent_filter_pushdown(
        input_questions.join(tokens_by_question, "question", "left").withColumn(
            "motif", _rejection_reason()
        ),
        "motif",
    )
    is_valid = F.isnull("motif")
    return validated.select(
        "question_id",
        "question",
        F.when(is_valid, _build_interpretation()).alias("interpretation"),
        F.when(is_valid, _build_statement()).alias("requete"),
        "motif",
    )


def _tokenize_questions(questions: DataFrame) -> DataFrame:
    """Split each question into one row per token and render the matching phrase's templates."""
    entries = [
        (
            entry_id,
            p.role,
            _REGEX_FLAGS + p.pattern,
            "NUMBER" in p.wording,
            p.sql,
            p.reading,
            p.condition,
        )
        for entry_id, p in enumerate(PHRASES)
    ]
    combined_pattern = _REGEX_FLAGS + "|".join(phrase.pattern for phrase in PHRASES)
    # Tokens keep their leading whitespace so that concatenating them reconstructs the question.
    token_texts = F.regexp_extract_all(
        "question", F.lit(rf"{_REGEX_FLAGS}[\s?]*+(?:{combined_pattern}|\S)"), 0
    )
    tokens = questions.withColumn("texts", token_texts).select(
        "*", F.posexplode("texts").alias("at", "text")
    )
    remainder = F.array_join(F.slice("texts", F.col("at") + 1, F.size("texts")), "")
    with_remainder = prevent_filter_pushdown(
        tokens.withColumn(
            "rest", F.regexp_replace(remainder, rf"{_REGEX_FLAGS}\A[\s?]+", "")
        ),
        "rest",
    )
    prefix_matches = [
        F.when(F.col("rest").rlike(rf"\A{pattern}"), entry_id)
        for entry_id, _, pattern, *_ in entries
    ]
    lexicon = F.broadcast(
        create_local_dataframe(questions.sparkSession, _LEXICON_SCHEMA, entries)
    )
    matched = with_remainder.withColumn("entry", F.coalesce(*prefix_matches)).join(
        lexicon, "entry", "left"
    )

    def extract_argument(group_index: int) -> Column:
        captured = F.call_function(
            "regexp_extract",
            "rest",
            F.concat("pattern", F.lit("()()")),
            F.lit(group_index),
        )
        number_map = F.create_map(
            *[F.lit(str(item)) for pair in NUMBER_WORDS.items() for item in pair]
        )
        name = F.regexp_replace(captured, rf"{_REGEX_FLAGS}\A«\s?(.*?)\s?»\z", "$1")
        digits = F.coalesce(number_map[F.lower(captured)], captured)
        return F.when(F.col("numeric"), digits).otherwise(name)

    with_arguments = matched.withColumns(
        {"first": extract_argument(1), "second": extract_argument(2)}
    )
    escaped_literals = [
        F.regexp_replace(name, r"['\\]", "$0$0") for name in ("first", "second")
    ]
    return with_arguments.select(
        "question",
        "at",
        "role",
        "first",
        F.trim("text").alias("text"),
        escaped_literals[0].alias("literal"),
        F.printf("sql", *escaped_literals).alias("sql"),
        F.printf("condition", *escaped_literals).alias("condition"),
        F.printf("reading", "first", "second").alias("reading"),
    )


def _resolve_entity_names(tokens: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Convert bare words matching exactly one entity to filters. Unresolved ones get a null role."""
    entity_cols = ["nom_test", "service", "categorie"]
    entities = (
        dashboard.select(*entity_cols)
        .unpivot([], entity_cols, "kind", "name")
        .distinct()
    )
    stems = F.explode(
        F.regexp_extract_all(F.lower("name"), F.lit(r"(?U)\b(\p{L}{4,}?)s?\b"), 1)
    )
    name_lookup = entities.groupBy("name").agg(
        F.expr("if(count(*) = 1, min(kind), NULL) AS named")
    )
    stem_lookup = entities.select("kind", stems.alias("stem")).distinct()

    role = F.col("role")
    is_word = F.col("role") == "word"
    matched = tokens.join(name_lookup, F.expr("first = name"), "left")
    matched = matched.join(
        stem_lookup, F.expr("sql = kind AND lower(first) = stem"), "left"
    )
    is_unresolved = is_word & F.isnull("named") | (role == "search") & F.isnull("stem")
    equality_condition = F.format_string("%s = '%s'", "named", "literal")
    return matched.withColumns(
        {
            "condition": F.when(is_word, equality_condition).otherwise(
                F.col("condition")
            ),
            "role": F.when(is_unresolved, None).when(is_word, "filter").otherwise(role),
        }
    )


def _tokens_with_role(*roles: str) -> Column:
    return F.filter("pieces", lambda token: token["role"].isin(*roles))


def _rejection_reason() -> Column:
    unknown_words = F.array_join(
        F.filter("pieces", lambda token: token["role"].isNull())["text"], ", "
    )
    role_sequence = F.array_join(F.array_remove("pieces.role", "filter"), " ")
    return (
        F.when(F.isnull("pieces"), "La question est vide.")
        .when(
            unknown_words != "",
            F.format_string("Ces mots ne sont pas compris : %s.", unknown_words),
        )
        .when(
            ~role_sequence.rlike(_GRAMMAR_PATTERN),
            "La question ne demande pas exactement un chiffre ou une liste.",
        )
    )


def _build_interpretation() -> Column:
    role_order = (
        ("listing", "figure"),
        (*_GROUPING_ROLES, "except"),
        ("filter",),
        ("threshold", "top"),
    )
    descriptions = F.concat(
        *[_tokens_with_role(*roles)["reading"] for roles in role_order]
    )
    return F.concat(F.array_join(descriptions, ", "), F.lit("."))


def _build_conditions() -> Column:
    """Join all conditions with AND. An `except` token excludes a value of the prior dimension."""
    month_names = F.transform(
        F.lit(list(MONTH_NAMES)), lambda name: fold_case_and_accents(name)
    )

    def build_condition(token: Column, index: Column) -> Column:
        dimension = F.get("pieces.sql", index - 1)
        month = F.array_position(month_names, fold_case_and_accents(token["sql"]))
        value = F.when(
            (dimension == "mois") & (month > 0), month.cast("string")
        ).otherwise(token["sql"])
        exclusion = F.format_string("CAST(%s AS STRING) <> '%s'", dimension, value)
        return F.when(token["role"] == "except", exclusion).otherwise(
            token["condition"]
        )

    return F.array_join(F.transform("pieces", build_condition), " AND ")


def _build_statement() -> Column:
    """Build the SELECT statement from a question's tokens.

    Listings are sorted by descending absolute z-score, time-only groupings chronologically, and
    other groupings by descending metric.
    """

    def get_first_sql(*roles: str) -> Column:
        return F.get(_tokens_with_role(*roles)["sql"], 0)

    def build_clause(keyword: str, body: Column) -> Column:
        return F.concat(F.lit(f"{keyword} "), F.nullif(body, F.lit("")))

    dimensions = F.array_distinct(_tokens_with_role(*_GROUPING_ROLES)["sql"])
    time_dimensions = F.array_intersect(F.lit(list(TIME_DIMENSIONS)), dimensions)
    metric_alias = F.substring_index(get_first_sql("figure"), " ", -1)
    order_by = (
        F.when(metric_alias.isNull(), "ABS(z_score) DESC")
        .when(
            F.size(time_dimensions) == F.size(dimensions),
            F.array_join(time_dimensions, ", "),
        )
        .otherwise(
            F.concat_ws(", ", F.concat(metric_alias, F.lit(" DESC")), dimensions)
        )
    )
    return F.concat_ws(
        " ",
        build_clause(
            "SELECT", F.concat_ws(", ", dimensions, get_first_sql("figure", "listing"))
        ),
        F.lit(f"FROM {VIEW_NAME}"),
        build_clause("WHERE", _build_conditions()),
        build_clause("GROUP BY", F.array_join(dimensions, ", ")),
        build_clause(
            "HAVING", F.concat(metric_alias, F.lit(" > "), get_first_sql("threshold"))
        ),
        build_clause("ORDER BY", order_by),
        build_clause("LIMIT", get_first_sql("top").try_cast("int").cast("string")),
    )
