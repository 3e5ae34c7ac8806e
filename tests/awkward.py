"""Small synthetic input tables made up mostly of edge cases.

Values are sampled from short lists so that every query encounters ties, duplicates and boundary values.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import cycle

from tests.writing import costs_json

COUNTRIES = [
    "Alfa",
    "alfa",
    "Alfa ",
    "Álfa",
    "Bélta",
    "Malta",
    "Malí",
    "Zeta",
    "",
    'Isla, del "Sur"',
    "a",
    "ab",
    "😀land",
    "～land",
    "x" * 100,
    "😀" * 100,
    "República de Cora",
    "República de Dora",
    "back\\slash",
    "two\nlines",
    "\rmac\r\ndos",
    "\0nul",
]
UNMATCHED_NAMES = [
    None,
    "Belta",
    "Be\u0301lta",
    "ALFA",
    '  Isla,  del "Sur" ',
    "Old",
    "Older",
    "Loop",
    "Malt",
    "x" * 101,
    "b",
]
ALIASES = [
    ("Belta", "Bélta"),
    ("Old", "Zeta"),
    ("Older", "Old"),
    ("Oldest", "Older"),
    ("Malta", "Malí"),
    ("Zeta", "Zeta"),
    ("Loop", "Pool"),
    ("Pool", "Loop"),
    ("Into loop", "Loop"),
    ("Lost", "Nowhere"),
    ("b", "ab"),
]
CAPITALS = [None, "", "Capa", "CAPA", "Ñapa", "c" * 100]
CONTINENTS = [
    None,
    "",
    "Norte",
    "Norte",
    "NORTE",
    "Ástra",
    "Sur/Este=1%",
    " Sur ",
    "k" * 50,
]
REGIONS = [None, "", "N1", "N2"]
POPULATIONS = [None, 0, -5, 2, 3, 999, 1000, 100_000_000, 100_000_001, 10**18 - 1]
MONEY = [
    None,
    "0",
    "-3.50",
    "1.01",
    "1.02",
    "2.50",
    "2.50",
    "10",
    "10",
    "10",
    "10.01",
    "25",
    "99999999.99",
]
PRICES = [
    None,
    "5.5",
    0,
    -2,
    1.005,
    0.125,
    10,
    10,
    10,
    2.5,
    2.5,
    1.5e2,
    99999999.994,
    99999999.995,
    True,
    [1],
]
EDGE_CASE_COSTS = [
    None,
    "",
    "{}",
    "[]",
    "7",
    '"n/a"',
    "null",
    '{"hospedaje":',
    costs_json(1, 2, 3, 4) + " x",
    costs_json(1, 2, 3, 4) * 2,
    '{"hospedaje": 5, "comida": null, "transporte": {"precio_promedio_usd": 1E1}}',
    f"[{costs_json(1, 2, 3, 4)}]",
]
INTEGER_CELLS = [
    None,
    "",
    "7",
    "007",
    "7.0",
    " 7",
    "+7",
    "-0",
    "1e3",
    "9223372036854775807",
    "9223372036854775808",
    "7\n",
]
DECIMAL_CELLS = [
    None,
    "",
    "1.005",
    "-1.005",
    "999.994",
    "999.995",
    "99999999.995",
    "1.",
    ".5",
    "1,5",
    "n/d",
    "٣",
]
# Timestamps exactly on, or one microsecond from, the boundaries that the jobs check.
TIMESTAMPS = [
    start + timedelta(hours=hours, microseconds=micros)
    for start in (datetime(2023, 1, 1), datetime(2024, 1, 1), datetime(2024, 12, 1))
    for hours, micros in ((0, -1), (0, 0), (168, 0), (168, 1), (720, 0), (720, 1))
]

CSV_LINES = [
    "x,Norte,Alfa,1,2,3,4,5",
    '"x","","Isla, del ""Sur""","007","1.005",,,"-0.004"',
    ",,,,,,,",
    "",
    "x,Norte,Alfa,1,2,3,4",
    "x,Norte,Alfa,1,2,3,4,5,",
    'x,Norte,"Alfa,1,2,3,4,5',
    'x,Norte,Al"fa,1,2,3,4,5',
    'x,Norte,"Alfa" ,1,2,3,4,5',
    'x,Norte,Alfa,"",2,3,4,5',
    "x,Norte,Alfa,1.0,2,3,4,5",
    "x,Norte,Alfa,1,99999999.995,3,4,5",
    "x, Norte ,50%09\t,1,2,3,4,5",
    f"x,Norte,{'😀' * 100},1,2,3,4,5",
    f"x,{'k' * 51},Alfa,1,2,3,4,5",
    '"' + '""' * 5000 + '",Norte,Alfa,1,2,3,4,5',
]
EDGE_CASE_DOCUMENTS = [
    "",
    "null",
    "[1]",
    '"text"',
    '{"_id": "a", "país"',
    '{"_id": "a"} trailing',
    '{"_id": "a"}{"_id": "b"}',
    "{}",
    "{'_id': 'a'}",
    ' {"_id": "c", "pa\\u00eds": "Tab\\tland", "region": "no", "a.b": 1, "a": {"b": 2, "c": {"d": {"e": []}}}} ',
    '{"_id": 5, "país": 5, "capital": ["Capa"], "continente": {"n": 1}, "región": true, "población": "12"}',
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def biased_choice(common: list, rare: list) -> object:
        return choice(common if rng.random() < 0.8 else rare)

    def random_attributes(*extra: str) -> tuple:
        return tuple(
            biased_choice(values[1:], [None, *extra])
            for values in (CAPITALS, CONTINENTS, REGIONS)
        )

    def random_amounts(count: int) -> list:
        return [choice(MONEY) for _ in range(count)]

    def random_decimal_cells(count: int) -> list:
        return [
            biased_choice(["1", "2.5", "3.333"], DECIMAL_CELLS) for _ in range(count)
        ]

    def random_timestamps() -> tuple:
        return choice([None, *TIMESTAMPS]), choice(TIMESTAMPS)

    def random_costs() -> str:
        return costs_json(
            *(biased_choice([10, 2.5, 1.005, 40], PRICES) for _ in range(4))
        )

    def random_document() -> str:
        fields = {
            "_id": choice("abcdef"),
            "país": choice(names),
            "población": choice([None, 5, 2.5, "7"]),
            "región": choice(REGIONS),
        }
        fields["costos_diarios_estimados_en_dólares"] = biased_choice(
            [json.loads(random_costs())], [None, 3, []]
        )
        return json.dumps(fields, ensure_ascii=choice([True, False]))

    names = COUNTRIES + UNMATCHED_NAMES
    ids = [-3, *range(1, len(COUNTRIES) - 1), 2**62]
    cost_records = [
        (
            choice(names),
            choice(POPULATIONS),
            *random_attributes("z" * 101),
            biased_choice([random_costs()], EDGE_CASE_COSTS),
            random_timestamps()[0],
        )
        for _ in range(260)
    ]
    fact_records = [
        (
            choice([None, 999, *range(1, 36)]),
            choice(POPULATIONS),
            choice([None, "5", "7.25"]),
            *random_amounts(5),
        )
        for _ in range(300)
    ]
    json_lines = [
        (file, line, biased_choice([random_document()], EDGE_CASE_DOCUMENTS))
        for file in ("b", "á 1.jsonl")
        for line in range(1, 60, 2)
    ]
    return {
        "paises": [
            (key, name, *choice([random_attributes(), (None, None, None)]))
            for key, name in zip(ids, COUNTRIES)
        ],
        "indicadores_envejecimiento": [
            (
                3 * n,
                choice(ids[:-2]),
                choice([None, "2", "2.5", "3.5", "-2.5", "4.000001"]),
                biased_choice(["5", "0"], [None]),
            )
            for n in range(24)
        ],
        "indicadores_poblacion_costos": [
            (5 * n, choice(ids[3:]), choice(POPULATIONS), *random_amounts(4))
            for n in range(20)
        ],
        "costos_turisticos": [
            (f"{n:024x}", *choice(cost_records), choice(TIMESTAMPS)) for n in range(300)
        ],
        "indice_big_mac": [
            (
                f"{n:024x}",
                choice(names),
                choice([None, float("nan"), 0.0, 4.005, 2.5, 2.5, 3.0, 999999999.0]),
                *random_timestamps(),
            )
            for n in range(70)
        ],
        "alias_paises": ALIASES,
        "dim_pais": [
            (
                n,
                choice([None, *COUNTRIES]),
                choice(CAPITALS),
                continent,
                choice(REGIONS),
            )
            for n, continent in zip(range(1, 40), cycle(CONTINENTS))
        ],
        "hechos_indicadores_pais": [(7 * n, *choice(fact_records)) for n in range(400)],
        "csv_envejecimiento": [
            (
                2 * n,
                biased_choice([str(n), str(n // 2)], INTEGER_CELLS),
                choice(names),
                *random_attributes("z" * 101),
                *random_decimal_cells(2),
            )
            for n in range(70)
        ],
        "csv_poblacion": [
            (
                3 * n,
                "x",
                biased_choice(CONTINENTS, ["k" * 51]),
                choice(names),
                biased_choice(["12"], INTEGER_CELLS),
                *random_decimal_cells(4),
            )
            for n in range(90)
        ],
        "lineas_csv": [
            *(
                ("mixed.csv", line, text)
                for line, text in enumerate(["a header", *CSV_LINES], 1)
            ),
            *(
                ("clean ñ.csv", line, text)
                for line, text in enumerate(["", *CSV_LINES[:3]], 1)
            ),
            ("header only.csv", 1, "a,b"),
        ],
        "lineas_json": [
            *json_lines,
            *json_lines[:5],
            *(("odd", line, text) for line, text in enumerate(EDGE_CASE_DOCUMENTS)),
        ],
    }
