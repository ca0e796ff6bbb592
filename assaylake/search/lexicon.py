"""French phrases supported by guided search, with their SQL templates and descriptions.

In a phrase, `[...]` is optional, `|` separates alternatives and `(?=...)` is a lookahead. NUMBER
matches a number, WORD matches part of a name, and NAME matches one word or any text in guillemets.
The captured values are substituted for `%1$s` and `%2$s`. Matching ignores case, accents and
spacing. If several phrases match, the first one listed takes precedence.
"""

import re
import unicodedata
from dataclasses import dataclass

from assaylake.functions import clinical
from assaylake.functions.calendar import MONTH_NAMES
from assaylake.warehouse.views import UNCATALOGUED

# Numbers that may be written as a word.
NUMBER_WORDS = {
    "deux": 2,
    "trois": 3,
    "quatre": 4,
    "cinq": 5,
    "six": 6,
    "sept": 7,
    "huit": 8,
    "neuf": 9,
    "dix": 10,
    "vingt": 20,
    "cinquante": 50,
    "cent": 100,
    "mille": 1000,
}

# Time dimension columns, from coarsest to finest grain.
TIME_DIMENSIONS = ("annee", "trimestre", "mois", "semaine", "date_full")

_ACCENTS = {"a": "àâä", "c": "ç", "e": "éèêë", "i": "îï", "o": "ôö", "u": "ùûü"}
_PATTERN_SUBSTITUTIONS = {
    "NAME": r"(«.*?»|[^\s«»?]+)",
    "NUMBER": rf"([0-9]+|{'|'.join(NUMBER_WORDS)})\b",
    "WORD": r"(\p{L}{4,}?)s?",
    "(?=": "(?=",
    "[": "(?:",
    "]": ")?",
    "(": "(?:",
    " ": r"(?:\s+|(?=«))",
    "'": r"\s*['’]\s*",
    "-": r"[\s_-]+",
}


@dataclass(frozen=True)
class Phrase:
    """A lexicon entry and its `role` in a query. A metric or listing may imply a `condition`."""

    role: str
    wording: str
    sql: str = ""
    reading: str = ""
    condition: str | None = None

    @property
    def pattern(self) -> str:
        """Return `wording` as a regular expression that ends at a word boundary."""

        def expand_symbol(match: re.Match) -> str:
            base_letter = unicodedata.normalize("NFD", match[0])[0]
            if base_letter in _ACCENTS:
                return rf"[{base_letter}{_ACCENTS[base_letter]}]\p{{M}}*"
            return _PATTERN_SUBSTITUTIONS.get(match[0], match[0])

        expanded = re.sub(r"[A-Z]+|\(\?=|.", expand_symbol, self.wording)
        return rf"(?:{expanded})(?:(?<=»)|(?!\w))"


_SEVERE_CONDITION = (
    f"statut_clinique IN ('{clinical.SEVERE_LOW}', '{clinical.SEVERE_HIGH}')"
)
_VOLUME_EXPR = "COUNT(*) AS volume"
_PATIENT_COUNT_EXPR = "COUNT(DISTINCT id_patient)"
_DETAIL_COLUMNS = "date_full, nom_test, service, statut_clinique, z_score, valeur"
_COUNT_PATTERN = "(nombre|combien|répartition) (de|des)"
_GROUP_BY_PATTERN = "([et ]par |et |de chaque |selon [le |la |l'])"

# One entry per dimension: (column, singular pattern, plural pattern, description).
_DIMENSIONS = (
    ("unite", "unité de mesure", "unités de mesure", "unité de mesure"),
    ("service", "service|unité[ de soins]", "services|unités[ de soins]", "service"),
    ("nom_test", "test", "tests", "test"),
    ("categorie", "catégorie[ de test]|famille", "catégories|familles", "catégorie"),
    ("sexe", "sexe", "sexes", "sexe"),
    ("tranche_age", "[tranche d']âge", "tranches d'âge", "tranche d'âge"),
    ("statut_clinique", "statut[ clinique]", "statuts[ cliniques]", "statut clinique"),
    ("couverture_catalogue", "couverture", "couvertures", "couverture du catalogue"),
    ("annee", "année", "années", "année"),
    ("trimestre", "trimestre", "trimestres", "trimestre"),
    ("mois", "mois", "mois", "mois"),
    ("semaine", "semaine", "semaines", "semaine"),
    ("date_full", "jour", "jours", "jour"),
)
_MEMBERS_PATTERN = "|".join(
    f"{plural}|{singular}" for _, singular, plural, _ in _DIMENSIONS
)


def _metric_phrase(
    wording: str, sql: str, description: str, condition: str | None = None
) -> Phrase:
    return Phrase(
        "figure",
        f"[quel est le |quelle est la |par ]({wording})",
        sql,
        description,
        condition,
    )


def _name_search_phrase(entity_type: str, wording: str, column: str) -> Phrase:
    description = f"par {entity_type} dont le nom contient « %1$s »"
    return Phrase("search", wording, column, description, f"{column} ILIKE '%%%1$s%%'")


def _filter_phrase(wording: str, condition: str, description: str) -> Phrase:
    return Phrase("filter", wording, reading=description, condition=condition)


_LISTING_PHRASES = (
    Phrase(
        "listing",
        "(liste des|montre-moi les) anomalies sévères",
        _DETAIL_COLUMNS,
        "Liste des anomalies sévères",
        _SEVERE_CONDITION,
    ),
    Phrase(
        "listing",
        "analyses avec z-score très élevé",
        _DETAIL_COLUMNS,
        "Liste des analyses à plus de trois écarts types de la moyenne",
        "ABS(z_score) > 3",
    ),
)

_METRIC_PHRASES = (
    _metric_phrase(
        f"[{_COUNT_PATTERN} ]patients sans anomalie[s][ sévère[s]]",
        f"{_PATIENT_COUNT_EXPR} - {_PATIENT_COUNT_EXPR} FILTER (WHERE {_SEVERE_CONDITION}) AS nb_patients",
        "Nombre de patients sans aucune anomalie sévère",
    ),
    _metric_phrase(
        f"[{_COUNT_PATTERN} ]patient[s][ uniques]",
        f"{_PATIENT_COUNT_EXPR} AS nb_patients",
        "Nombre de patients",
    ),
    _metric_phrase(
        "(nombre|combien) d'anomalies[ sévères]",
        "COUNT(*) AS nb_anomalies",
        "Nombre d'anomalies sévères",
        _SEVERE_CONDITION,
    ),
    _metric_phrase(
        "taux d'anomalies[ sévères]",
        f"AVG(CASE WHEN {_SEVERE_CONDITION} THEN 100 ELSE 0 END) AS taux",
        "Pourcentage d'anomalies sévères",
    ),
    _metric_phrase(
        "[résultats ]limites",
        _VOLUME_EXPR,
        "Nombre de résultats limites",
        "statut_clinique LIKE 'Limite%%'",
    ),
    _metric_phrase(
        "notes faibles", _VOLUME_EXPR, "Nombre de notes sous 80", "score_qualite < 80"
    ),
    _metric_phrase(
        "(résultats|analyses) par patient[,] en moyenne",
        f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) / {_PATIENT_COUNT_EXPR} END AS par_patient",
        "Nombre moyen d'analyses par patient",
    ),
    _metric_phrase(
        "jours travaillés",
        "COUNT(DISTINCT date_full) AS nb_jours",
        "Nombre de jours de prélèvement",
    ),
    _metric_phrase(
        "volume[ d'analyses]|(nombre|combien) (d'analyses|de résultats)|résultat[s]|activité"
        "|les plus demandé[e]s|que s'est-il passé",
        _VOLUME_EXPR,
        "Nombre d'analyses",
    ),
    _metric_phrase(
        "poids(?= de chaque)",
        "100e0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct",
        "Pourcentage des analyses",
    ),
    _metric_phrase(
        "score [de ]qualité moyen|note moyenne",
        "AVG(score_qualite) AS score_moyen",
        "Score de qualité moyen",
    ),
    _metric_phrase(
        "[valeur ]moyenne", "AVG(valeur) AS valeur_moyenne", "Valeur moyenne"
    ),
    _metric_phrase("valeur minimale", "MIN(valeur) AS valeur_min", "Valeur minimale"),
    _metric_phrase("valeur maximale", "MAX(valeur) AS valeur_max", "Valeur maximale"),
    _metric_phrase(
        "bornes",
        "MIN(valeur) AS valeur_min, MAX(valeur) AS valeur_max",
        "Valeurs extrêmes",
    ),
    _metric_phrase("âge minimal", "MIN(age) AS age_min", "Âge minimal"),
    _metric_phrase("âge maximal", "MAX(age) AS age_max", "Âge maximal"),
)

_GROUPING_PHRASES = (
    Phrase(
        "top",
        f"(top|les) NUMBER(?= ({_MEMBERS_PATTERN}))",
        "%1$s",
        "jusqu'au rang %1$s",
    ),
    Phrase("threshold", "à plus de NUMBER", "%1$s", "là où ce nombre dépasse %1$s"),
    *[
        Phrase("axis", f"{_GROUP_BY_PATTERN}({singular})", column, f"par {description}")
        for column, singular, _, description in _DIMENSIONS
    ],
    *[
        Phrase("members", f"{plural}|{singular}", column, f"par {description}")
        for column, singular, plural, description in _DIMENSIONS
    ],
    _name_search_phrase("test", "des tests WORD", "nom_test"),
    _name_search_phrase("service", "des (services|sites) [d']WORD", "service"),
    Phrase("except", "sauf NAME", "%1$s", "sauf « %1$s »"),
)

_FILTER_PHRASES = (
    _filter_phrase(
        "entre NUMBER et NUMBER", "annee BETWEEN %1$s AND %2$s", "de %1$s à %2$s"
    ),
    _filter_phrase("en NUMBER", "annee = %1$s", "en %1$s"),
    *[
        _filter_phrase(
            f"(en |au mois de |au mois d'){month}", f"mois = {number}", f"en {month}"
        )
        for number, month in enumerate(map(str.lower, MONTH_NAMES), start=1)
    ],
    _filter_phrase(
        "(de|pour le test) NAME", "nom_test = '%1$s'", "pour le test « %1$s »"
    ),
    _filter_phrase(
        "dans le service NAME", "service = '%1$s'", "dans le service « %1$s »"
    ),
    _filter_phrase(
        "dans la catégorie NAME", "categorie = '%1$s'", "dans la catégorie « %1$s »"
    ),
    _filter_phrase(
        "hors catalogue", f"couverture_catalogue = '{UNCATALOGUED}'", "hors catalogue"
    ),
    _filter_phrase("chez (les hommes|l'homme)", "sexe = 'M'", "chez les hommes"),
    _filter_phrase("chez (les femmes|la femme)", "sexe = 'F'", "chez les femmes"),
    _filter_phrase(
        "chez (les enfants|l'enfant)", "age < 18", "chez les moins de 18 ans"
    ),
    _filter_phrase(
        "très haut[s]",
        f"statut_clinique = '{clinical.SEVERE_HIGH}'",
        "en anomalie haute",
    ),
    _filter_phrase(
        "très bas", f"statut_clinique = '{clinical.SEVERE_LOW}'", "en anomalie basse"
    ),
)

# Any other word is valid only if it exactly matches an entity name in the view.
_FALLBACK_PHRASE = Phrase("word", "[du |des |d'|en ]NAME", reading="pour « %1$s »")

PHRASES = (
    *_LISTING_PHRASES,
    *_METRIC_PHRASES,
    *_GROUPING_PHRASES,
    *_FILTER_PHRASES,
    _FALLBACK_PHRASE,
)
