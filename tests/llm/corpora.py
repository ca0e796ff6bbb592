"""Small synthetic corpora for tests."""

import random

from assaylake.sources.tables import create_local_dataframe

DOCUMENT_FIELDS = "doc_id long, text string, source string"

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "count",
    "key",
    "node",
    "rank",
    "size",
    "shard",
    "slot",
    "spans",
    "root",
    "kind",
    "copies",
    "document",
    "label",
    "row",
    "score",
    "_salt",
    "a.b",
)


def generate_text(seed, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    letters = "abcdeéfghijklmnñop"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def perturb_text(text: str, num_changes: int, seed) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_hash_collision_pair() -> tuple[str, str]:
    """Return the Thue-Morse word and its complement, whose polynomial hashes collide mod 2**64."""
    bits = [i.bit_count() % 2 for i in range(2_048)]
    return "".join("ab"[bit] for bit in bits), "".join("ba"[bit] for bit in bits)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text[, source])` rows, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, DOCUMENT_FIELDS, [(*row, "web")[:3] for row in rows]
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"map('kept', 1) AS `{name}`" for name in CLASHING_NAMES]
    )


EDGE_CASE_ROWS = [
    (-5, None, "web"),
    (1001, "", None),
    (1002, " \t\n", "web"),
    (1003, "one", "books"),
    (1004, "ONE ", None),
    (1005, generate_text("twice", 120), "books"),
    (1005, generate_text("twice", 120), "books"),
    (1006, "a " + generate_text("lesser", 30), "web"),
    (1006, "z " + generate_text("greater", 90), "web"),
    (None, generate_text("nameless", 100), "web"),
    (None, None, None),
    (1007, "\x00 😀 İ́   漢字。" * 3, "web"),
    (2**62, generate_text("long", 110_000), "books"),
]


def deduplicate_by_id(rows) -> dict[int, tuple]:
    """Map each non-null id to its row with the lexicographically greatest text."""
    ordered = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
    )
    return {row[0]: row for row in ordered}
