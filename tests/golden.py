"""End-to-end golden dataset, from CSV files and documents to reports, small enough to verify by hand.

The countries are fictional, and four are loaded into the warehouse. Alfa covers half-even rounding and both
precedence orders, Bélta an alias and two fallbacks, Cora rounding to cents, and Gala a missing cost indicator.
The rest are dropped: Duna has no costs, Eland is unmatched after alias resolution, Faro has no ageing rate,
and Hoya, Isla and Zeta each appear in only one source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.writing import costs_json, write_tables

AGEING_CSV = """\
id_pais,nombre_pais,capital,continente,region,poblacion,tasa_de_envejecimiento
1,Alfa,CapA,Norte,N1,100.0,10.50
2,Bélta,,,,,20.00
3,Cora,,,,,5.25
4,Duna,,,,,7.00
5,Eland,,,,,8.00
6,Faro,,,,,
7,Gala,,,,,9.00
"""
COST_CSV = """\
_id,continente,pais,poblacion,hospedaje,comida,transporte,entretenimiento
x1,Norte,Alfa,101,1,11,1,12
x2,Norte,Bélta,200000000,1,21,1,22
x3,Sur,Cora,3000,1,31,1,32
x4,Sur,Duna,4000,1,41,1,42
x5,Sur,Eland,5000,1,51,1,52
x6,Sur,Faro,6000,1,61,1,62
x7,Sur,Zeta,7000,1,71,1,72
"""
COST_DOCUMENTS = [
    ("Alfa", 999, "DocA", "Sur", "S9", costs_json(10, 20, 5, 5)),
    ("Belta", 999, "DocB", "Norte", "N2", costs_json(30, None, 9, 10)),
    ("Cora", 999, "DocC", "Sur", "S1", costs_json(100.005, 40, 28, None)),
    ("Duna", 999, "DocD", "Sur", "S1", '"n/a"'),
    ("Eland", 999, "DocE", "Sur", "S2", costs_json(10, 10, 10, 10)),
    ("Faro", 999, "DocF", "Sur", "S2", costs_json(10, 10, 10, 10)),
    ("Gala", 777, "DocG", "Sur", "S2", costs_json(40, 30, 20, 10)),
    ("Hoya", 999, "DocH", "Sur", "S2", costs_json(10, 10, 10, 10)),
]
BIG_MAC_PRICES = {
    "Alfa": 5.0,
    "Belta": 4.0,
    "Cora": 2.0,
    "Duna": 3.0,
    "Eland": 3.0,
    "Faro": 3.0,
    "Gala": 6.0,
    "Isla": 3.0,
}
ALIASES = [("Belta", "Bélta"), ("Eland", "Elandia")]

# id_hecho, name, continent, population, Big Mac, daily cost, discrepant, notable, continent rank, outlier
FLAGGED_FACTS = [
    (
        1,
        "Alfa",
        "Norte",
        100,
        Decimal("5.00"),
        Decimal("40.00"),
        False,
        False,
        2,
        False,
    ),
    (
        2,
        "Bélta",
        "Norte",
        200_000_000,
        Decimal("4.00"),
        Decimal("70.00"),
        False,
        True,
        2,
        False,
    ),
    (3, "Cora", "Sur", 3000, Decimal("2.00"), Decimal("200.01"), True, True, 1, False),
    (4, "Gala", "Sur", 777, Decimal("6.00"), Decimal("100.00"), False, False, 1, False),
]


@dataclass(frozen=True)
class InputFiles:
    ageing_csv: str
    cost_csv: str
    documents: str


def write_files(output_dir: Path) -> InputFiles:
    """Write the two CSV files and the document tables. The nth document of a collection is ingested on day n."""
    (output_dir / "ageing.csv").write_text(AGEING_CSV, encoding="utf-8")
    (output_dir / "costs.csv").write_text(COST_CSV, encoding="utf-8")

    def to_rows(documents) -> list[tuple]:
        return [
            (f"d{day}", *fields, None, datetime(2024, 1, day))
            for day, fields in enumerate(documents, 1)
        ]

    documents_dir = write_tables(
        output_dir / "documents",
        costos_turisticos=to_rows(COST_DOCUMENTS),
        indice_big_mac=to_rows(BIG_MAC_PRICES.items()),
        alias_paises=ALIASES,
    )
    return InputFiles(
        str(output_dir / "ageing.csv"), str(output_dir / "costs.csv"), documents_dir
    )
