"""Small synthetic tables with frequent malformed rows, ties and a skewed patient key."""

import json
import random
from datetime import date, timedelta

from tests.support import make_admission, make_csv_text
from wardmart.entities import (
    ADMISSIONS,
    DEPARTMENTS,
    DOCTORS,
    ENTITIES,
    PATIENTS,
    TREATMENTS,
    Entity,
)

FIRST_DAY = date(2022, 11, 1)
LAST_NIGHT = date(2025, 1, 20)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_PADDING = ["", "", "", "", " ", "\t", "\xa0", "\x1f", "\N{IDEOGRAPHIC SPACE}"]
# The last two ids sort in opposite orders by UTF-16 code unit and by code point.
_EDGE_CASE_IDS = [
    "",
    "p1",
    "Ä",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{GRINNING FACE}",
]
_NAMES = [
    "d'vel 3rd ICU",
    "ßa ßB",
    "a_b",
    "ÉCOLE-öl",
    "МОСКВА",
    '"hi", bye',
    "x\\y",
    "",
    "MALE",
]
_AGES = [
    "0",
    "17",
    "18",
    "39",
    "40",
    "59",
    "60",
    "+7",
    "-3",
    "45.0",
    "9" * 21,
    "",
    "007",
]
_COSTS = [
    "4999.99",
    "5000",
    "2e4",
    "50000",
    ".5",
    "750.",
    "-12",
    "1,200",
    "nan",
    "1e999",
    "0",
]
_DATE_FORMATS = ["%Y-%m-%d"] * 24 + ["%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y"] * 2
_LENIENT_DATE_FORMATS = ["%Y/%m/%d", "%d.%m.%Y", "%Y%m%d", "%Y-%m-%dT10:00"]
_EDGE_CASE_DATES = [
    "",
    "31/02/2023",
    "0000-01-01",
    "01-13-2023",
    "1/2/23",
    "2026-2-28",
    "29/2/2020",
]
_MISTYPED_STAYS = [
    ("0024-02-27", "0024-03-02"),
    ("1582-10-10", "1582-10-20"),
    ("2023-01-01", "2099-12-31"),
    ("9999-12-30", "9999-12-31"),
]


class _SourceDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def soil(self, text: str) -> str | None:
        if self.random.random() < 0.015:
            return None
        return self.random.choice(_PADDING) + text + self.random.choice(_PADDING)

    def id(self, prefix: str, cardinality: int) -> str:
        if self.random.random() < 0.06:
            return self.random.choice(_EDGE_CASE_IDS)
        return f"{prefix}{self.random.randrange(cardinality)}"

    def spell(self, day: date) -> str:
        if self.random.random() < 0.03:
            return self.random.choice(_EDGE_CASE_DATES)
        return day.strftime(self.random.choice(_DATE_FORMATS + _LENIENT_DATE_FORMATS))

    def record(self, entity: Entity) -> tuple:
        choice = self.random.choice
        start_date = FIRST_DAY + timedelta(
            choice([15, 31]) * self.random.randrange(24) + choice([0, 0, 1])
        )
        if entity == ADMISSIONS:
            patient_id = choice(["P0", self.id("P", 90), self.id("P", 90)])
            ids = [
                self.id("A", 900),
                patient_id,
                self.id("D", 25),
                self.id("W", 4),
                self.id("T", 12),
            ]
            end_date = start_date + timedelta(choice([-2, 0, 1, 1, 2, 5, 15, 16, 40]))
            fields = [
                *ids,
                self.spell(start_date),
                self.spell(end_date),
                choice(["true", "TRUE", "false", "1"]),
            ]
        else:
            fields = {
                PATIENTS: [
                    self.id("P", 80),
                    choice(_AGES),
                    choice(_NAMES),
                    choice(_NAMES),
                ],
                DOCTORS: [self.id("D", 28), choice(_NAMES), choice(_NAMES)],
                DEPARTMENTS: [self.id("W", 5), choice(_NAMES)],
                TREATMENTS: [self.id("T", 11), choice(_NAMES), choice(_COSTS)],
            }[entity]
        return (
            *map(self.soil, fields),
            (start_date + timedelta(choice([3, 3, 90]))).replace(day=9),
        )

    def records(self, entity: Entity, count: int) -> list[tuple]:
        base_rows = [self.record(entity) for _ in range(count)]
        redelivered_rows = [(*row[:-1], LAST_NIGHT) for row in base_rows[: count // 20]]
        return (
            base_rows + redelivered_rows + self.random.choices(base_rows, k=count // 8)
        )

    def csv(self, entity: Entity, count: int = 25) -> str:
        def format_field(text: str | None) -> str:
            quoted = '"' + (text or "").replace('"', '""') + '"'
            return self.random.choice([text or "", text or "", quoted])

        lines = [
            ",".join(map(format_field, row[:-1])) for row in self.records(entity, count)
        ]
        malformed_lines = [
            "",
            " ",
            "\r",
            "a\rb,c",
            '"open,quote',
            '"a"b"c,d',
            "x," * 12,
        ]
        return make_csv_text(entity, *lines, *malformed_lines, ",".join(entity.fields))

    def objects(self, entity: Entity, count: int = 15) -> list[dict]:
        rows = [
            dict(zip(entity.fields, row, strict=False))
            for row in self.records(entity, count)
        ]
        return [
            *rows,
            {},
            {entity.key: 7, "age": True, "name": "n", "more": [{"a": "],"}, {}]},
        ]


def generate_edge_case_records(seed: int = 1) -> dict[Entity, list[tuple]]:
    generator = _SourceDataGenerator(seed)
    counts = [1200, 200, 40, 12, 60]
    records = {
        e: generator.records(e, count)
        for e, count in zip(ENTITIES, counts, strict=True)
    }
    for i, dates in enumerate(_MISTYPED_STAYS):
        for run_date in (FIRST_DAY, LAST_NIGHT):
            records[ADMISSIONS].append(
                make_admission(f"M{i}", *dates, run_date=run_date)
            )
    return records


def generate_edge_case_drops(seed: int = 2) -> dict[date, dict[str, str]]:
    """Generate file drops with malformed content and file names that readers often mishandle."""
    generator = _SourceDataGenerator(seed)

    def make_complete_drop() -> dict[str, str]:
        return {entity.main_file: generator.csv(entity, 120) for entity in ENTITIES}

    first_drop = make_complete_drop()
    json_lines = [json.dumps(item) for item in generator.objects(ADMISSIONS)]
    json_lines += [
        "",
        " \t\r",
        "[]",
        "null",
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        '{"adm',
    ]
    drops = [
        first_drop
        | {"notes.txt": "hello\n", ".csv": "no name\n", "old/patients.csv": "x\n"},
        {
            name: text.replace("\n", "\r\n")
            for name, text in make_complete_drop().items()
        }
        | {"admissions.csv": first_drop["admissions.csv"] + generator.csv(ADMISSIONS)},
        make_complete_drop()
        | {"patients.csv": BOM + generator.csv(PATIENTS), "treatments.csv": ""},
        {
            "admissions.jsonl": "\n".join(json_lines) + "\n",
            "admissions.json": json.dumps(generator.objects(ADMISSIONS), indent=1)
            + "\n",
            "doctors.json": json.dumps(generator.objects(DOCTORS)[0]) + "\n",
            "patients.json": '[{"patient_id": "P1"},\n 3]\n',
            "treatments.json": "[ ]\n",
            "departments.json": " \n\n",
            "departments.jsonl": "",
        },
        {"ADMISSIONS.CSV": generator.csv(ADMISSIONS), "export.done": ""},
        make_complete_drop()
        | {
            name: generator.csv(ADMISSIONS)
            for name in ["_admissions.csv", ".admissions.csv", "admissions 10:30.csv"]
            + ["admissions[1]*{a,b}.csv", "Patients+Admissions 100%25 #é?.csv"]
        },
        {
            "admissions.csv": "\n" + generator.csv(ADMISSIONS),
            "doctors.csv": "doctor_id\n",
        },
        {"admissions.csv": generator.csv(ADMISSIONS)},
    ]
    return {
        date(2025, 4, 1) + timedelta(day_offset): drop
        for day_offset, drop in enumerate(drops)
    }
