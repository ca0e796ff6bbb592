"""Small input tables covering edge cases, with one skewed key that holds a third of the rows.

All patients, results, logs and replies are synthetic, including the malformed records.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import write_rows

CATALOGUE = [
    ("Glucose", "Métabolites", "g/L", 3),
    ("Okat", "Enzymes", "U/L", 7),
    ("Ozat", "Enzymes", "U/L", 5),
    ("Kelium Sérique", "Électrolytes", "mmol/L", 1),
    ("% Vlx", "Cytologie", "%", 9),
    ("Jamais Mesuré", "Cytologie", "%", 11),
]
LABELS = [
    "Glucose",
    "GLUCOSE",
    " Glucose\xa0",
    "Glucse",
    "Glucose (éluat d'ESSAI) 24h",
    "Oat",
    "Ozkat",
    "Sérique Kelium",
    "Kelium\tSérique",
    "Kelium Se\u0301rique",
    "Kelium Kelium Sérique",
    "% x",
    "Sérique",
    "Gluc🧪se",
    "glucose " * 12,
    " \t",
    "NA",
    " NA",
    None,
    'a "b",\nc',
]
NUMBERS = [
    "1",
    "1.0",
    "+1.",
    "10e-1",
    " 2.5\xa0",
    "-0",
    "0",
    ".5",
    "07",
    "3",
    "1e999",
    "1,5",
    "<0.5",
    "1d",
    "inf",
    "NaN",
    " ",
    "١٢",
    "0x1p3",
    "1\n2",
    None,
]
DATES = [
    "30/03/2025 02:30",
    "2025-03-30 02:30:00",
    "04/03/2025",
    "2025-03-04",
    "\t04/03/2025\u2003",
    "31/12/2025",
    "31/12/2025 00:00:01",
    "29/02/2024",
    "01/01/2052",
    "29/02/2025",
    "4/3/2025",
    "2025-03-04 10:00",
    "04/03/2025 24:00",
    "2025-03-04T10:00:00",
    "00/00/0000",
    "null",
    None,
]
SERVICES = [
    "urgence",
    " URGENCE\t",
    "non renseigné",
    "Non Renseigné (externe)",
    "unité  b",
    " ",
    "",
    None,
]
HEADER = "numorden,sexo,edad,nombre,textores,nombre2,Date"
RECORD = "07,F,30,Glucose,1.5,UNITÉ B,04/03/2025"
TWO_LINE_RECORDS = [f'{n % 7},F,{n},"Ozat",{n},"a\nb",01/04/2025' for n in range(60)]
FILES = [
    f"{HEADER}\n{RECORD}\n08,M,,Okat,3,,2025-03-05".encode(),
    f"{HEADER}\r\n{RECORD}\r\n\r\n09,F,41,Glucse,0.9,bloc,05/03/2025\r\n".encode(
        "latin-1"
    ),
    f"\ufeff{HEADER}\n10,F,30,\ufffd,2,NA,04/03/2025\n".encode(),
    b"",
    b"\xef\xbb\xbf\r\n\n",
    f"\n\n{HEADER}".encode(),
    f"{HEADER.removesuffix(',Date')},date\n{RECORD}\n1,2\n".encode(),
    f"{HEADER}\n{RECORD}\n{RECORD},\n".encode(),
    f'{HEADER}\n11,M\n \n""\n,,,,,,\n"NA"," a ","""","b,""c""\r\n\r\nd",\\,#,"\n"\n'.encode(),
    f'"Date",extra,sexo,{HEADER}\n06/03/2025,"x,y",M,{RECORD}\n'.encode(),
    "\n".join([HEADER, *TWO_LINE_RECORDS]).encode(),
    f"{HEADER}\n12,F,30,Ã©,1,,04/03/2025\n13,F,30,é,1,,04/03/2025\n".encode("latin-1"),
    b"\xef\xbb\xbf" + f"{HEADER}\n{RECORD}\n".encode("latin-1"),
    b"\xef\xbb\xbf" + f"extra,{HEADER}\nx,{RECORD}\n".encode("latin-1"),
]
REPLIES = [
    '{"interpretation": "Les sexes", "requete_finale": "SELECT DISTINCT sexe FROM V_DASHBOARD"}',
    ' ```json\n{"requete_finale": "SELECT count(*), count(*) FROM v_dashboard;"}\n``` Voilà.',
    '```{"requete_finale": "SELECT mois FROM V_DASHBOARD WHERE annee = 1"}',
    '{"requete_finale": "SELECT mois FROM V_DASHBOARD"} et voilà',
    "```sql\nSELECT mois FROM V_DASHBOARD\n```",
    "",
    '{"requete_finale": "DROP VIEW V_DASHBOARD"}',
    '{"requete_finale": "SELECT 1 / (mois - mois) AS x FROM V_DASHBOARD"}',
    '{"requete_finale": "SELECT inconnue FROM V_DASHBOARD"}',
    '{"interpretation": "rien"}',
    '[{"requete_finale": "SELECT mois FROM V_DASHBOARD"}]',
]


def _choose_mostly_valid(rng: random.Random, values: list, num_valid: int):
    """Choose from the first `num_valid` values 70% of the time, otherwise from all values."""
    return rng.choice(values if rng.random() < 0.3 else values[:num_valid])


def make_raw_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (
            rng.choice(
                ["0", "0", "0", "007", "7", " 7", "é1", "p8", "p9", "N/A", None]
            ),
            sex := rng.choice(["M", "M", "F", "F", "f", " F", "X", "", None]),
            (
                None
                if sex == "X"
                else rng.choice(["30", "41", "0.5", "-1", "999", "3 mois", None])
            ),
            rng.choice(LABELS),
            _choose_mostly_valid(rng, NUMBERS, 10),
            rng.choice(SERVICES),
            _choose_mostly_valid(rng, DATES, 9),
            datetime(2025, 3, 4) + timedelta(hours=12 * rng.randrange(8)),
        )
        for _ in range(600)
    ]
    duplicate_row = (
        "0",
        "F",
        "30",
        "Glucose",
        "1",
        "urgence",
        "04/03/2025",
        datetime(2026, 1, 1),
    )
    rows += [duplicate_row] * 300
    ids = rng.sample(range(-50, 5000), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def make_history_rows() -> list[tuple]:
    rng = random.Random(2)

    def make_row(patient_id, sex, age, test_name, value):
        sampled_at = datetime(2022, 12, 1) + timedelta(hours=rng.randrange(760 * 24))
        service = rng.choice(
            ["URGENCE", "URGENCE", "PEDIATRIE", "NON RENSEIGNE", "", "É, B"]
        )
        score = rng.choice([100.0, 100.0, 80.0, 79.5, 87.35, 0.0])
        loaded_at = sampled_at.replace(hour=2) + timedelta(days=rng.choice([1, 1, 60]))
        return (
            patient_id,
            sex,
            age,
            test_name,
            float(value),
            service,
            sampled_at,
            str(value),
            score,
            loaded_at,
        )

    rows = [
        make_row(
            rng.choice(
                ["PAT_00001"] * 10 + [f"PAT_{n:05d}" for n in range(99990, 100010)]
            ),
            rng.choice(["M", "F", "m", "I", None]),
            rng.choice([rng.randrange(100), rng.randrange(20) / 2, -1, 999, None]),
            rng.choice(
                ["Glucose"] * 3 + ["Ozat", "% Vlx", "glucose", "", ' a,"b"\r\n']
            ),
            round(rng.lognormvariate(0, 1.2) - 0.3, rng.choice([1, 2])),
        )
        for _ in range(700)
    ]
    rows += [
        make_row("PAT_00002", sex, age, "Okat", 0.1)
        for sex, age in (("M", 40), ("F", 41))
    ]
    rows += [
        make_row("PAT_00003", None, None, "Okat", 0.1),
        make_row("PAT_00004", "M", 17.5, "Seul", -3),
    ]
    rows += [
        make_row("PAT_00005", "F", 60, "Grand", 1e6 + rng.randrange(9) / 8)
        for _ in range(30)
    ]
    return rows + rows[:1] * 40


def _make_lineage_steps(count: int) -> list[dict]:
    return [
        {
            "etape": f"{n:02d}",
            "regle": 'a "b",\nc',
            "lignes_entree": 9,
            "lignes_sortie": 9,
        }
        for n in range(count, 0, -1)
    ]


def make_log_rows() -> list[tuple]:
    incomplete_steps = [
        {"etape": "01", "lignes_sortie": 3, "lignes_impactees": 2},
        {"lignes_entree": 9},
    ]
    documents = {
        "lineage_1.json": {"run_id": "one", "etapes": _make_lineage_steps(9)},
        "lineage_2.json": {"etapes": []},
        "lineage_3.json": {"etapes": _make_lineage_steps(8) + _make_lineage_steps(1)},
        "lineage_4.json": {
            "run_id": "newest",
            "etapes": _make_lineage_steps(3) + incomplete_steps,
        },
        "lineage_5.json": {"run_id": "no steps"},
        "lineage_6.json": [{"etapes": _make_lineage_steps(9)}],
        "lineage_9.JSON": {"etapes": _make_lineage_steps(9)},
        "etl_log_1.json": {
            "timestamp": "2025-03-30T02:30:00.000001",
            "lignes_entree": 8,
            "lignes_sortie": 5,
            "actions": {
                "score_qualite": "texte",
                "doublons_supprimes": 0,
                "score_qualite_moyen": 90,
            },
        },
        "etl_log_2.json": {
            "timestamp": None,
            "date_traitement": "2022-01-01T00:00:00.000000",
            "lignes_initiales": 0,
            "lignes_finales": 0,
            "problemes_detectes": {"lignes_invalides_supprimees": 4},
            "patients_uniques": 2,
        },
        "etl_log_3.json": {"lineage": _make_lineage_steps(2)},
    }
    rows = [
        (name, json.dumps(document, indent=2)) for name, document in documents.items()
    ]
    valid_json = rows[0][1]
    return rows + [
        ("lineage_7.json", valid_json[:-2]),
        ("lineage_8.json", valid_json + "]"),
        ("etl_log_4.json", ""),
        ("etl_log_5.json", "{'lignes_entree': 1}"),
    ]


def make_file_rows() -> list[tuple]:
    return [
        (100 - 9 * n, f"export {n % 8}.csv", datetime(2025, 4, 1 + n % 3), content)
        for n, content in enumerate(FILES)
    ]


def write_tables(folder) -> str:
    tables = {
        "lab_raw": make_raw_rows(),
        "lab_files": make_file_rows(),
        "lab_history": make_history_rows(),
        "patient_map": [("0", "PAT_00001"), ("7", "PAT_99999"), ("gone", "PAT_100020")],
        "test_catalogue": CATALOGUE,
        "run_logs": make_log_rows(),
        "guided_replies": [
            (n, "Volume par service", reply) for n, reply in enumerate(REPLIES)
        ],
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)
