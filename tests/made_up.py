"""Synthetic test tables. All people, document numbers and corrupt files are fictitious."""

import random
from datetime import date, timedelta

from tests.support import (
    NOON,
    make_correction_rows,
    make_decision_rows,
    roster_rows,
    build_sheet_xml,
    build_workbook,
)

SMALL_ROSTERS = roster_rows(
    (1, " juan pérez ", "12345678"),
    (1, "Ana Gómez", "20406080"),
    (1, "Luis Rojas", "55511122"),
    (1, "Marta Díaz", None),
    (1, "Pedro Ruiz", "0"),
    (1, "Sofía León", "70707070"),
    (1, "Eva Mora", "31313131"),
    (1, "Eva Mora", "31313131"),
    (2, "JUAN PÉREZ", " 12345678 "),
    (2, "Ana Gomez", "20406008"),
    (2, "Carla Rojas", "55511122"),
    (2, "Marta Díaz", None),
    (2, "Iván Soto", "AB98765"),
    (2, "Noé Paz", "987"),
    (2, "Raúl Vega", "31313132"),
    (3, "Juan Pérez", "12345679"),
    (3, "Raúl Vega", "31313132"),
    (3, "Olga Ríos", "NA"),
    (3, "Olga Ríos", "86420975"),
    (3, "Hugo Lara", None),
    (3, None, "70707070"),
)
SMALL_DECISIONS = make_decision_rows(
    ("12345679", "12345678", "Mantener_ID2"),
    ("20406080", "20406008", "Mantener_ID1"),
    ("20406008", "20406080", "Mantener_ID2"),
)
SMALL_CORRECTIONS = make_correction_rows(
    ("MARTA DÍAZ", "Base 1", "44455566"),
    ("MARTA DÍAZ", "Base 2", None),
    ("OLGA RÍOS", "Base 3", "99900011"),
    ("PEDRO RUIZ", "Base 1", "0"),
    ("HUGO LARA", "Base 3", "NA"),
)

# Two sources share a source_ord and one source has two, so neither column alone determines the roster order.
_PROGRAMS = [
    ("Base 1", 1),
    ("Base 2", 2),
    ("Base 10", 2),
    ("Base 2", 7),
    ("Sede/Ñ=3%", 3),
]
_EDGE_CASE_IDS = [
    None,
    "",
    "0",
    "NA",
    "na",
    "N/A",
    "00000",
    "1234",
    "１２３４５",
    "🎉1234",
    "1.234.567.0",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    "anónimo",
    "A | B",
    'di "x", y\\',
    "eva\r\nmora",
    "Rene\u0301 Paz",
    "😀 Luz",
]
_DECISIONS = [
    *["Mantener_ID1", "Mantener_ID2"] * 4,
    "Personas_Distintas",
    "mantener_id1",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def padded(self, text: str | None) -> str | None:
        if text is None or self.random() < 0.8:
            return text
        return (
            self.choice(["", " ", "\t", "\xa0"])
            + text
            + self.choice(["\n", "\u3000", "\r\n"])
        )

    def mistyped(self, text: str, alphabet: str = "0123456789") -> str:
        for _ in range(self.randint(1, 2)):
            pos = self.randrange(len(text) + 1)
            text = (
                text[:pos]
                + self.choice(["", self.choice(alphabet)])
                + text[pos + self.randint(0, 1) :]
            )
        return text

    def digits(self, count: int) -> str:
        return "".join(self.choices("0123456789", k=count))

    def moment(self):
        """Return a random timestamp. Values often tie or fall exactly or just over 30 days apart."""
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, 999_999]))
        return (
            NOON
            + timedelta(days=10 * self.randint(-8, 4), minutes=self.choice([0, 0, 20]))
            + jitter
        )


def generate_edge_case_tables(
    seed: int = 1, num_entries: int = 900
) -> dict[str, list[dict]]:
    """Generate small tables with nulls, whitespace padding, ties, hot keys, long IDs and conflicting records."""
    rng = _RandomDataGenerator(seed)
    people = [_generate_person(rng) for _ in range(num_entries // 7)]
    row_numbers = rng.sample(range(-num_entries, 3 * num_entries), num_entries - 1) + [
        2**62
    ]
    rosters = [
        {**_generate_entry(rng, people), "row_ord": row_ord} for row_ord in row_numbers
    ]
    rosters += [
        {**rng.choice(rosters), "row_ord": 2**40 + i} for i in range(num_entries // 20)
    ]
    return {
        "roster_rows": rosters,
        "alert_decisions": _generate_decisions(rng, [entry["id"] for entry in rosters]),
        "id_corrections": _generate_corrections(rng, rosters),
        "roster_edits": _generate_edits(rng, people, row_numbers),
        "match_labels": _generate_labels(rng, row_numbers),
        **_generate_separate_rosters(rng, people),
        **_generate_source_file_tables(rng, people),
        "shared_id_owners": [
            {"decision_row": row, "name": rng.choice(rosters)["name"]}
            for row in range(400)
        ],
    }


def _generate_person(rng: _RandomDataGenerator) -> dict:
    identifier = rng.choice(
        [
            rng.digits(10),
            rng.digits(21),
            f"100{rng.digits(2)}",
            f"EXPEDIENTE-{rng.digits(40)}",
        ]
    )
    given_name = rng.choice(["Ana", "Ané", "Luis", "Luisa", "Íñigo", "Olga"])
    return {
        "name": f"{given_name} {rng.choice(['Paz', 'Páez', 'Rojas Vega', 'de la Mora Quintanilla'])}",
        "id": identifier,
        "birth_date": date(1990, 1, 1)
        + timedelta(days=rng.choice([0, rng.randrange(40)])),
        "sex": rng.choice(["F", "m", None]),
        "town": rng.choice(["Alto", " alto", "Bajo", "", None]),
    }


def _generate_entry(rng: _RandomDataGenerator, people: list[dict]) -> dict:
    person = rng.choice(people)
    name, identifier = person["name"], person["id"]
    names = [
        name,
        name,
        name.lower(),
        rng.mistyped(name, "aeñ "),
        rng.choice(_EDGE_CASE_NAMES),
    ]
    ids = [
        identifier,
        identifier,
        rng.mistyped(identifier),
        "0",
        "0",
        rng.choice(_EDGE_CASE_IDS),
    ]
    source, source_ord = rng.choice(_PROGRAMS)
    return {
        **person,
        "source": source,
        "source_ord": source_ord,
        "name": rng.padded(rng.choice(names)),
        "id": rng.padded(rng.choice(ids)),
        "birth_date": rng.choice([person["birth_date"]] * 3 + [None]),
        "phone": rng.choice([None, " ", f"000-{rng.digits(2)} "]),
        "notes": rng.choice(_EDGE_CASE_NAMES),
        "recorded_at": rng.choice([rng.moment()] * 5 + [None]),
        "received_at": rng.moment(),
    }


def _generate_decisions(rng: _RandomDataGenerator, ids: list) -> list[dict]:
    distinct_ids = sorted({identifier for identifier in ids if identifier})
    chain = [f"77{step:04d}" for step in range(20)]
    pairs = [
        *(
            (distinct_ids[i], distinct_ids[i + 1], rng.choice(_DECISIONS))
            for i in range(0, len(distinct_ids) - 1, 2)
        ),
        *(
            (rng.choice(ids), rng.choice(ids), rng.choice(_DECISIONS))
            for _ in range(60)
        ),
        *(
            (identifier, identifier, rng.choice(_DECISIONS))
            for identifier in rng.sample(ids, 20)
        ),
        *((old_id, new_id, "Mantener_ID2") for old_id, new_id in zip(chain, chain[1:])),
        *((f"88{step}", f"88{(step + 1) % 3}", "Mantener_ID2") for step in range(5)),
        (None, "5550001", "Mantener_ID2"),
    ]
    decisions = make_decision_rows(
        *(
            (*map(rng.padded, pair), rng.choice(ids), rng.choice(_EDGE_CASE_NAMES))
            for pair in pairs + rng.sample(pairs, 20)
        )
    )
    return [{**row, "decided_at": rng.moment()} for row in decisions]


def _generate_corrections(rng: _RandomDataGenerator, rosters: list[dict]) -> list[dict]:
    corrections = [
        {
            "name": rng.choice(
                [entry["name"], *[entry["name"] and entry["name"].upper()] * 4]
            ),
            "source": rng.choice([rng.padded(entry["source"])] * 9 + [None]),
            "id": rng.padded(
                rng.choice([rng.digits(6), entry["id"], rng.choice(_EDGE_CASE_IDS)])
            ),
            "submitted_at": rng.moment(),
        }
        for entry in rng.sample(rosters, len(rosters) // 4)
    ]
    return corrections + corrections[:10]


def _generate_edits(
    rng: _RandomDataGenerator, people: list[dict], row_numbers: list[int]
) -> list[dict]:
    target_row_numbers = row_numbers[: len(row_numbers) // 8] + list(
        range(2**50, 2**50 + 20)
    )
    edits = []
    for edit_id in range(2 * len(target_row_numbers)):
        tombstone = {"name": None, "id": None, "is_deleted": True}
        change = rng.choice([{"is_deleted": False}] * 3 + [tombstone])
        metadata = {
            "edit_id": edit_id,
            "edited_at": rng.moment(),
            "row_ord": rng.choice(target_row_numbers),
        }
        edits.append({**_generate_entry(rng, people), **metadata, **change})
    return edits + edits[:15]


def _generate_labels(rng: _RandomDataGenerator, row_numbers: list[int]) -> list[dict]:
    return [
        {
            "pair_id": pair_id,
            "row_ord_1": rng.choice(row_numbers),
            "row_ord_2": rng.choice([*row_numbers[:20], 2**55]),
            "same_person": rng.choice([True, False, None]),
        }
        for pair_id in range(100)
    ]


def _generate_separate_rosters(
    rng: _RandomDataGenerator, people: list[dict]
) -> dict[str, list[dict]]:
    def generate_roster(**column_choices: list) -> list[dict]:
        entries = (_generate_entry(rng, people) for _ in range(60))
        return [
            {
                "row_ord": row_ord,
                "nombre": entry["name"],
                "identificacion": entry["id"],
                **{
                    column: rng.choice(values)
                    for column, values in column_choices.items()
                },
            }
            for row_ord, entry in enumerate(entries)
        ]

    numbers = [
        1e5,
        12345678.0,
        -3.0,
        7.5,
        233988130067.5,
        -0.0,
        float("nan"),
        float("inf"),
        None,
    ]
    return {
        "school_roster": generate_roster(edad=numbers, sede=[" Alto ", None]),
        "clinic_roster": generate_roster(
            identificacion=numbers, edad=["37", " 9 años"], fecha=[NOON, None]
        ),
        "canteen_roster": generate_roster(
            fuente_datos=["papel"], sede=["Bajo"], asistio=[True, False, None]
        ),
    }


def _generate_source_file_tables(
    rng: _RandomDataGenerator, people: list[dict]
) -> dict[str, list[dict]]:
    def generate_roster_workbook() -> bytes:
        entries = (_generate_entry(rng, people) for _ in range(rng.randrange(12)))
        return build_workbook(
            build_sheet_xml(
                ["Identificacion", "Nombre"], *((e["id"], e["name"]) for e in entries)
            )
        )

    contents = [generate_roster_workbook() for _ in range(12)]
    contents += [
        contents[0],
        contents[1][:200],
        b"",
        build_workbook(build_sheet_xml(["Nombre"], ["Ana"])),
    ]
    return {
        "programs": [
            {
                "file_name": f"lista_{source_ord}.xlsx",
                "source": f"Base {source_ord}",
                "source_ord": source_ord,
            }
            for source_ord in range(1, 5)
        ],
        "roster_workbooks": [
            {
                "file_id": 2**61 + i,
                "folder": "sede",
                "file_name": rng.choice(
                    ["lista_1.xlsx", "lista_2.xlsx", "lista_3.xlsx", "lista_1_xlsx"]
                ),
                "modified_at": rng.moment(),
                "content": content,
            }
            for i, content in enumerate(contents)
        ],
        "roster_exports": [
            {
                "file_id": 1,
                "source": "Base 1",
                "received_at": NOON,
                "content": "Nombre,Identificacion\nA,1",
            },
            {"file_id": 2, "source": "Base 1", "received_at": NOON, "content": ""},
        ],
    }


def population(
    seed: int = 2, num_households: int = 300
) -> tuple[dict[str, list[dict]], list[int]]:
    """Generate tables of siblings with similar or identical IDs, and the ground-truth person for each ``row_ord``.

    Match labels and decisions are 99% accurate, and 10% of them are unresolved (null).
    """
    rng = _RandomDataGenerator(seed)
    people = [
        person for _ in range(num_households) for person in _generate_siblings(rng)
    ]
    ground_truth = [
        person_index
        for person_index in range(len(people))
        for _ in range(rng.choice([1, 1, 3, 4]))
    ]
    entries = [
        {**_generate_person_record(rng, people[person_index]), "row_ord": row}
        for row, person_index in enumerate(ground_truth)
    ]

    def generate_match_label(left: int, right: int) -> bool | None:
        is_match = (ground_truth[left] == ground_truth[right]) != (rng.random() < 0.01)
        return is_match if rng.random() < 0.9 else None

    pairs = [
        (row, row + step)
        for row in range(len(ground_truth) - 9)
        for step in (1, rng.randint(2, 9))
    ]
    decision_by_label = {True: "Mantener_ID2", False: "Personas_Distintas", None: None}
    return {
        "roster_rows": entries,
        "match_labels": [
            {
                "pair_id": pair_id,
                "row_ord_1": left,
                "row_ord_2": right,
                "same_person": generate_match_label(left, right),
            }
            for pair_id, (left, right) in enumerate(pairs)
        ],
        "alert_decisions": make_decision_rows(
            *(
                (
                    entries[left]["id"],
                    entries[right]["id"],
                    decision_by_label[generate_match_label(left, right)],
                )
                for left, right in pairs
            )
        ),
    }, ground_truth


def _generate_siblings(rng: _RandomDataGenerator) -> list[dict]:
    def generate_name() -> str:
        return "".join(
            rng.choice("bcdflmnprstñ") + rng.choice("aeiouí") for _ in range(3)
        ).title()

    surnames = f"{generate_name()} {generate_name()}"
    id_prefix = rng.digits(10)
    household = {"town": f"Villa {rng.randrange(12)}", "phone": f"000-{rng.digits(7)}"}
    return [
        {
            **household,
            "name": f"{generate_name()} {surnames}",
            "id": id_prefix + rng.digits(1),
            "birth_date": date(1960, 1, 1) + timedelta(days=rng.randrange(20_000)),
            "sex": rng.choice("FM"),
        }
        for _ in range(2)
    ]


def _generate_person_record(rng: _RandomDataGenerator, person: dict) -> dict:
    name, identifier = person["name"], person["id"]
    noisy_record = {
        **person,
        "name": rng.padded(
            rng.choice([name, name, name.lower(), rng.mistyped(name, "aeiou")])
        ),
        "id": rng.padded(
            rng.choice([*[identifier] * 6, *[rng.mistyped(identifier)] * 2, "0"])
        ),
    }
    record_with_nulls = {
        column: value if rng.random() < 0.95 else None
        for column, value in noisy_record.items()
    }
    return {
        **record_with_nulls,
        "source": "Base 1",
        "source_ord": 1,
        "received_at": NOON,
    }
