"""Plain Python reference implementations, favouring clarity, used to verify the Spark jobs."""

import csv
import hashlib
import io
import math
import statistics
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import combinations

from assaylake.functions.text import MISSING_MARKERS

HEADER = ["numorden", "sexo", "edad", "nombre", "textores", "nombre2", "Date"]
DATE_FORMATS = [
    "%d/%m/%Y",
    "%d/%m/%Y %H:%M",
    "%d/%m/%Y %H:%M:%S",
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
]


def present(text):
    return None if text in MISSING_MARKERS else text


def number(text):
    text = (text or "").strip()
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE") else None
    )


def parse_timestamp(text):
    text = (text or "").strip()
    for date_format in DATE_FORMATS:
        try:
            parsed = datetime.strptime(text, date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == text:
            return parsed
    return None


def service_name(text):
    name = "NON RENSEIGNE" if text is None else text.strip().upper()
    return name.replace("NON RENSEIGNÉ", "NON RENSEIGNE")


def parse_file(content: bytes):
    """Return a CSV file's audit entry and its records (empty if the file is rejected)."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header, *body = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [None]
    if header is None:
        return (encoding, "vide", 0, 0), []
    counts = len(body), sum(len(row) < len(header) for row in body)
    if not set(HEADER) <= set(header):
        return (encoding, "colonne_absente", *counts), []
    if any(len(row) > len(header) for row in body):
        return (encoding, "champs_en_trop", *counts), []
    padded = [row + [""] * len(header) for row in body]
    records = [[present(row[header.index(name)]) for name in HEADER] for row in padded]
    return (encoding, "accepte", *counts), records


def parse_records(files):
    return [
        (file["fichier_id"], row_number, *record)
        for file in sorted(files, key=lambda file: file["fichier_id"])
        for row_number, record in enumerate(parse_file(file["contenu"])[1], start=1)
    ]


@cache
def ratio(left, right):
    lengths = [0] * (len(right) + 1)
    for left_char in left:
        previous, lengths = lengths, [0]
        for i, right_char in enumerate(right):
            lengths.append(
                max(
                    previous[i] + (left_char == right_char), previous[i + 1], lengths[i]
                )
            )
    return 200 * lengths[-1] / max(len(left) + len(right), 1)


def partial_ratio(left, right):
    return max(
        ratio(short, long[max(start, 0) : start + len(short)])
        for short, long in ((left, right), (right, left))
        if len(short) <= len(long)
        for start in range(1 - len(short), len(long))
    )


def similarity(label, name):
    texts = label, name
    token_sorted = [" ".join(sorted(text.split())) for text in texts]
    token_sets = [set(text.split()) for text in texts]
    shared = token_sets[0] & token_sets[1]
    length_ratio = max(map(len, texts)) / min(map(len, texts))
    if length_ratio < 1.5:
        joined = [
            " ".join(sorted(shared) + sorted(s - shared)) for s in (shared, *token_sets)
        ]
        token_set_ratio = max(ratio(*pair) for pair in combinations(joined, 2))
        return max(ratio(*texts), 0.95 * ratio(*token_sorted), 0.95 * token_set_ratio)
    deduplicated = [" ".join(sorted(tokens)) for tokens in token_sets]
    token_ratio = (
        100
        if shared
        else max(partial_ratio(*token_sorted), partial_ratio(*deduplicated))
    )
    weight = 0.6 if length_ratio > 8 else 0.9
    return max(
        ratio(*texts), weight * partial_ratio(*texts), 0.95 * weight * token_ratio
    )


def resolve_label(raw_label, catalogue):
    """Return the normalised test name for a label and the source of that name."""
    label = raw_label.strip()
    if not label:
        return "Inconnu", "vide"
    names = [
        test["nom_test"] for test in sorted(catalogue, key=lambda test: test["rang"])
    ]
    scores = {name: round(similarity(label, name), 6) for name in names}
    best = max(scores, key=scores.get)
    return (best, "catalogue") if scores[best] >= 80 else (label.title(), "titre")


def measurement(row):
    """Return a raw row's deduplication key, or None if the row is invalid."""
    patient = present(row["numorden"])
    label = present(row["nombre"])
    key = patient, label, parse_timestamp(row["date_texte"]), number(row["textores"])
    return None if None in key else key


def deduplicate_rows(raw_rows):
    first_by_key = {}
    for row in sorted(raw_rows, key=lambda row: row["ligne_id"]):
        first_by_key.setdefault(measurement(row), row)
    first_by_key.pop(None, None)
    return first_by_key


def _median(values):
    non_null = [value for value in values if value is not None]
    return statistics.median(non_null) if non_null else None


def impute_ages(raw_rows):
    parsed = {
        row["ligne_id"]: (present(row["sexo"]), number(row["edad"])) for row in raw_rows
    }
    sexes = {sex for sex, _ in parsed.values()} - {None}
    medians = {
        sex: _median(age for s, age in parsed.values() if s == sex) for sex in sexes
    }
    imputed = {
        key: medians.get(sex) if age is None else age
        for key, (sex, age) in parsed.items()
    }
    overall_median = _median(
        age for key, age in imputed.items() if parsed[key][0] is not None
    )
    return {key: overall_median if age is None else age for key, age in imputed.items()}


def clean(raw_rows, catalogue, patient_map, as_of=datetime(2025, 12, 31)):
    """Return the cleaned rows and the run's data quality counters."""
    ages = impute_ages(raw_rows)
    deduped = deduplicate_rows(raw_rows)
    valid = [row for row in raw_rows if measurement(row)]
    pseudonyms = {entry["id_source"]: entry["id_patient"] for entry in patient_map}
    max_serial = max((int(name[4:]) for name in pseudonyms.values()), default=0)
    patients = {key[0] for key in deduped}
    digests = {
        hashlib.sha256(id_.encode()).digest(): id_ for id_ in patients - set(pseudonyms)
    }
    for serial, digest in enumerate(sorted(digests), start=max_serial + 1):
        pseudonyms[digests[digest]] = "PAT_" + str(serial).zfill(5)
    names = {
        label: resolve_label(label, catalogue)[0]
        for label in {key[1] for key in deduped}
    }

    def score_row(row):
        optional = present(row["sexo"]), ages[row["ligne_id"]], present(row["nombre2"])
        return (
            100.0
            - 20 * optional.count(None)
            - 20 * (parse_timestamp(row["date_texte"]) > as_of)
        )

    rows = [
        {
            "ligne_id": row["ligne_id"],
            "id_patient": pseudonyms[patient],
            "sexe": present(row["sexo"]),
            "age": ages[row["ligne_id"]],
            "nom_test": names[label],
            "valeur": value,
            "service": service_name(present(row["nombre2"])),
            "date_prelevement": sampled_at,
            "valeur_originale": row["textores"],
            "score_qualite": score_row(row),
        }
        for (patient, label, sampled_at, value), row in deduped.items()
    ]
    raw_values = [row["textores"] for row in raw_rows if present(row["textores"])]
    counters = {
        "lignes_entree": len(raw_rows),
        "valeurs_textuelles_tracees": sum(number(text) is None for text in raw_values),
        "age_impute_par_mediane": sum(number(row["edad"]) is None for row in raw_rows),
        "lignes_invalides_supprimees": len(raw_rows) - len(valid),
        "score_qualite_moyen": (
            round(statistics.mean(map(score_row, valid)), 1) if valid else None
        ),
        "dates_futures_detectees": sum(
            parse_timestamp(row["date_texte"]) > as_of for row in valid
        ),
        "doublons_supprimes": len(valid) - len(rows),
        "libelles_normalises": sum(
            names[key[1]] != key[1].strip().title() for key in deduped
        ),
        "services_manquants": sum(row["service"] == "NON RENSEIGNE" for row in rows),
        "patients_pseudonymises": len(patients),
        "nouveaux_patients_ce_run": len(digests),
        "lignes_sortie": len(rows),
    }
    return rows, counters


def components(nodes, edges):
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def is_one_edit_apart(left, right):
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    deletions = (long[:i] + long[i + 1 :] for i in range(len(long)))
    return len(long) == len(short) + 1 and short in deletions


def spelling_families(labels):
    counts = Counter(
        label.strip().lower() for label in labels if present(label) and label.strip()
    )
    pairs = combinations([spelling for spelling in counts if len(spelling) >= 5], 2)
    clusters = components(counts, [pair for pair in pairs if is_one_edit_apart(*pair)])
    return [
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda s: (-counts[s], s)),
            len(cluster),
        )
        for spelling, cluster in clusters.items()
    ]


def sigma_clip(values):
    sample, passes = values, 0
    while True:
        mean, stddev = statistics.fmean(sample), (
            statistics.stdev(sample) if sample[1:] else None
        )
        inliers = [
            value for value in sample if abs(value - mean) <= 3 * (stddev or 0) + 1e-9
        ]
        if inliers == sample:
            return (
                len(values),
                len(sample),
                passes,
                mean,
                stddev,
                min(sample),
                max(sample),
            )
        sample, passes = inliers, passes + 1


def predict_naive_bayes(examples, features, num_features, smoothing, history=()):
    """Return the most probable label and its posterior. `history` lists the case's past labels."""
    scores = {}
    for label in sorted({label for label, _ in examples}):
        in_class = [
            example for example_label, example in examples if example_label == label
        ]
        counts = Counter(feature for example in in_class for feature in example)
        total = counts.total() + smoothing * num_features
        log_likelihood = math.fsum(
            math.log((counts[f] + smoothing) / total) for f in features
        )
        scores[label] = (
            math.log(len(in_class) / len(examples) + history.count(label))
            + log_likelihood
        )
    best = max(scores, key=scores.get)
    return best, 1 / sum(math.exp(score - scores[best]) for score in scores.values())
