"""Render the executive report and the catalogue documentation as French text.

Templates are filled from a few dozen aggregate metrics, so every number is exact and the text
contains no patient-level data. It covers data management only and gives no medical advice.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Row

from assaylake.functions import clinical

Section = tuple[str, str]

# One template per subject returned by `overview.compute_recommendation_metrics`.
_RECOMMENDATION_TEMPLATES = {
    "hors_catalogue": (
        "Les tests absents du catalogue comptent {volume} analyses, soit {pct} du total. Nous "
        "proposons de suivre cette part à chaque chargement et d'examiner d'abord les libellés les "
        "plus fréquents, car ces résultats n'ont ni catégorie ni unité dans le tableau de bord."
    ),
    "service_non_renseigne": (
        "Le service demandeur manque sur {volume} analyses, soit {pct} du total. Nous proposons "
        "d'en rendre la saisie obligatoire, afin que toute l'activité puisse être attribuée."
    ),
    "mois_plein": (
        "{nom_mois} est le mois le plus chargé, avec {volume} analyses, soit {pct} du total. Nous "
        "proposons d'y prévoir les renforts et de commander les réactifs à l'avance."
    ),
    "mois_creux": (
        "{nom_mois} est le mois le plus calme, avec {volume} analyses, soit {pct} du total. Nous "
        "proposons d'y placer la maintenance et les formations."
    ),
}


def _number(value: float, decimals: int = 0) -> str:
    return f"{value:,.{decimals}f}".replace(",", " ").replace(".", ",")


def _format_list(items: Iterable[str]) -> str:
    *others, last = items
    return f"{', '.join(others)} et {last}" if others else last


def _format_ranking(counts: Mapping[str, float]) -> str:
    ranked = sorted(counts, key=lambda label: (-counts[label], label))
    return _format_list(f"« {label} » ({_number(counts[label])})" for label in ranked)


def render_executive_report(metrics: Sequence[Row]) -> Iterator[Section]:
    """Yield (title, paragraph) sections from the rows of `overview.compute_executive_metrics`."""
    if not metrics:
        yield "Synthèse", "L'entrepôt ne contient aucune analyse."
        return
    breakdowns = defaultdict(dict)
    for row in sorted(metrics):
        breakdowns[row.section, row.mesure][row.libelle] = row.valeur
    totals = {row.mesure: row.valeur for row in metrics if row.section == "global"}
    status_counts = breakdowns["statut", "nb"]
    service_counts = breakdowns["service", "volume"]
    monthly_counts = breakdowns["mois", "volume"]
    busiest = max(monthly_counts, key=monthly_counts.get)
    quietest = min(monthly_counts, key=monthly_counts.get)
    severe_count = status_counts.get(clinical.SEVERE_LOW, 0) + status_counts.get(
        clinical.SEVERE_HIGH, 0
    )

    def format_percent(count: float) -> str:
        return f"{_number(100 * count / totals['nb_analyses'], 1)} %"

    yield "Synthèse", (
        f"L'entrepôt réunit {_number(totals['nb_analyses'])} analyses, faites pour "
        f"{_number(totals['nb_patients'])} patients pseudonymisés et réparties sur "
        f"{_number(totals['nb_tests_distincts'])} tests. Leur note de qualité moyenne est de "
        f"{_number(totals['score_qualite_moyen'], 1)} sur 100."
    )
    yield "Résultats et seuils", (
        f"Par statut, les résultats se classent ainsi : {_format_ranking(status_counts)}. Les anomalies "
        f"sévères représentent {format_percent(severe_count)} du total ; par construction des seuils, cette part "
        "reste voisine d'un dixième."
    )
    yield "Services", f"Les plus gros demandeurs d'analyses sont {_format_ranking(service_counts)}."
    yield "Patients", (
        f"Par sexe, les patients se répartissent entre {_format_ranking(breakdowns['sexe', 'nb_patients'])}. "
        f"Par tranche d'âge, on compte {_format_ranking(breakdowns['tranche_age', 'nb_patients'])}."
    )
    yield "Saisons", (
        f"Toutes années confondues, {busiest.lower()} est le mois le plus chargé, avec "
        f"{_number(monthly_counts[busiest])} analyses, et {quietest.lower()} le plus calme, avec "
        f"{_number(monthly_counts[quietest])}."
    )


def render_catalogue_documentation(metrics: Sequence[Row]) -> Iterator[Section]:
    """Yield (title, paragraph) sections from `catalogue.compute_documentation_metrics` rows."""
    if not metrics:
        yield "Couverture", "Aucun test du catalogue n'a encore été mesuré."
        return
    yield "Couverture", (
        f"Des résultats existent pour {len(metrics)} tests du catalogue ; "
        f"{_number(metrics[0].pct_hors_catalogue, 1)} % des analyses portent sur d'autres tests."
    )
    sentences = defaultdict(list)
    for row in metrics:
        sentences[row.categorie].append(
            f"{row.nom_test} a une médiane de {_number(row.mediane, 2)} {row.unite} sur "
            f"{_number(row.nb_mesures)} mesures, dont neuf sur dix vont de {_number(row.p5, 2)} "
            f"à {_number(row.p95, 2)}."
        )
    yield from ((category, " ".join(text)) for category, text in sentences.items())
    yield "Lecture des seuils", (
        "Un résultat est dit normal entre le 10e et le 90e centile de son test, sévère sous le 5e "
        "ou au-dessus du 95e, et limite entre les deux. Ces repères viennent des seules données du "
        "laboratoire : ce ne sont pas des normes médicales."
    )


def recommendations(metrics: Sequence[Row]) -> dict[str, str]:
    """Return recommendation text by subject from `overview.compute_recommendation_metrics` rows."""
    return {
        row.sujet: _RECOMMENDATION_TEMPLATES[row.sujet].format(
            nom_mois=row.nom_mois,
            volume=_number(row.volume),
            pct=f"{_number(row.pct, 1)}%",
        )
        for row in metrics
    }


def render_executive_recommendations(
    text_by_subject: Mapping[str, str],
) -> Iterator[Section]:
    """Yield the closing section of the executive report from the output of `recommendations`."""
    if text_by_subject:
        yield "Recommandations", "\n".join(
            f"- {text}" for text in text_by_subject.values()
        )


def render_catalogue_recommendations(
    text_by_subject: Mapping[str, str],
) -> Iterator[Section]:
    """Yield the closing sections of the catalogue documentation."""
    if not text_by_subject:
        return
    yield "Suivre la part hors catalogue", text_by_subject["hors_catalogue"]
    yield "Admettre un test", (
        "1. Choisir un test fréquent hors catalogue et réunir ses graphies.\n"
        "2. Faire fixer son nom, sa catégorie et son unité par le laboratoire.\n"
        "3. L'inscrire au catalogue, puis recalculer les seuils et le tableau de bord."
    )
    yield "Audit trimestriel", (
        "Chaque trimestre, comparer les centiles de chaque test à ses seuils : une part "
        "d'anomalies éloignée d'un dixième signale une dérive. Relever les tests apparus depuis "
        "l'audit précédent. Proposer le retrait de ceux qui ne sont plus mesurés."
    )
