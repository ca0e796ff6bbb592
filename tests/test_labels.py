import random
from collections import Counter

import pytest

from assaylake.cleaning.labels import resolve_labels
from assaylake.cleaning.similarity import compute_similarity_scores
from assaylake.cleaning.spellings import cluster_spellings
from assaylake.queries import intake
from assaylake.sources.catalogue import read_catalogue
from tests import brute_force
from tests.support import assert_same_rows, read_rows


def read_raw_labels(data_dir):
    return [row["nombre"] for row in read_rows(data_dir, "lab_raw")]


def make_string_df(spark, column, values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_similarity_scores_match_brute_force(spark, data_dir):
    labels = {
        label.strip()
        for label in read_raw_labels(data_dir)
        if brute_force.present(label)
    }
    expected = [
        (
            label,
            test["nom_test"],
            float(brute_force.similarity(label, test["nom_test"])),
        )
        for label in labels - {""}
        for test in read_rows(data_dir, "test_catalogue")
    ]
    assert_same_rows(intake.label_similarity_scores(spark, data_dir), expected)


@pytest.mark.parametrize("at_least", [None, 55, 80, 95])
def test_random_string_scores_match_brute_force_with_and_without_pruning(
    spark, at_least
):
    rng = random.Random(3)

    def generate_strings(count):
        lengths = rng.choices([1, 2, 3, 5, 8, 12, 30, 70], k=count)
        return {
            "".join(rng.choices("aabbcdeé🧪  \t", k=n)).strip() for n in lengths
        } - {""}

    labels = generate_strings(120)
    names = sorted(generate_strings(14))
    catalogue = spark.createDataFrame(list(enumerate(names)), ["rang", "nom_test"])
    scores = compute_similarity_scores(
        make_string_df(spark, "libelle", labels), catalogue, at_least
    ).drop("rang")
    min_score = (at_least or 0) - 1e-7
    pairs = [(a, b, float(brute_force.similarity(a, b))) for a in labels for b in names]
    assert_same_rows(
        scores.filter(f"score >= {min_score}"), [p for p in pairs if p[2] >= min_score]
    )


def test_labels_resolve_to_closest_catalogue_name(spark, data_dir):
    catalogue = read_rows(data_dir, "test_catalogue")
    expected = []
    for label, row_count in Counter(
        filter(brute_force.present, read_raw_labels(data_dir))
    ).items():
        name, origin = brute_force.resolve_label(label, catalogue)
        expected.append((label, name, origin, name != label.strip().title(), row_count))
    assert_same_rows(intake.normalize_test_labels(spark, data_dir), expected)


def test_known_labels_resolve_against_default_catalogue(spark):
    cases = {
        "Creatinine Jaffe": "Creatinine Jaffe Cinétique",
        "Glucose Sang": "Glucose",
        "Sanguin Sodium": "Sodium Sanguin",
        "Aat": "Asat",
        "VITAMINE B12": "Vitamine B12",
        "\xa0": "Inconnu",
    }
    resolved = resolve_labels(
        make_string_df(spark, "nom_test", cases), read_catalogue(spark)
    )
    assert dict(resolved.select("libelle", "nom_test").collect()) == cases


def test_empty_catalogue_matches_nothing(spark):
    resolved = resolve_labels(
        make_string_df(spark, "nom_test", ["CRP"]), read_catalogue(spark).limit(0)
    )
    assert_same_rows(resolved, [("CRP", "Crp", "titre", False, 1)])


def test_spelling_clusters_match_brute_force(spark, data_dir):
    expected = brute_force.spelling_families(read_raw_labels(data_dir))
    assert_same_rows(intake.label_spelling_clusters(spark, data_dir), expected)


def test_clustering_is_transitive_but_does_not_link_transpositions_or_short_labels(
    spark,
):
    chain = ["b" * n + "a" * (12 - n) for n in range(13)]
    labels = [
        *chain,
        "mnopqr",
        "mnpoqr",
        "ozat",
        "okat",
        "ozats",
        "x" * 900,
        "x" * 899 + "y",
    ]
    actual = cluster_spellings(make_string_df(spark, "nom_test", labels)).collect()
    assert_same_rows(actual, brute_force.spelling_families(labels))
    assert Counter(row.nb_graphies for row in actual) == {13: 13, 1: 5, 2: 2}


def test_labels_resolve_against_large_catalogue(spark, either_size):
    catalogue = spark.range(10_001).selectExpr("id AS rang", "'Test' || id AS nom_test")
    resolved = resolve_labels(
        make_string_df(spark, "nom_test", ["Test10000", "Tesu9876"]), catalogue
    )
    assert_same_rows(resolved.select("nom_test"), [("Test10000",), ("Test9876",)])


def test_long_labels_are_compared_without_truncation(spark):
    long_label = "".join(random.Random(4).choices("abcé", k=40_000))
    labels = [
        long_label,
        long_label[:-1] + "z",
        long_label[:20_000] + long_label[20_001:],
        "zz" + long_label[2:],
    ]
    actual = cluster_spellings(make_string_df(spark, "nom_test", labels)).collect()
    assert {row.libelle: row.nb_graphies for row in actual} == dict(
        zip(labels, [3, 3, 3, 1], strict=True)
    )
