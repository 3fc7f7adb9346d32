"""Test data for two branches over four months, small enough to verify by hand. Names and tax IDs are fictitious.

Expected ledger, by contract:

    February  report 1   A: Ana 100   B: Bia 50           none: Cid 30
    March     report 3                B: Ana 120, Bia 50                    (supersedes report 2)
    May       report 4   A: Ana 100                       none: Ana (mistyped tax ID) 0, unnamed person -10
    May       report 5                B: Ana 40           none: Eva 5       (second branch)
"""

from datetime import date, datetime

from tests.helpers import HEADER, MAPPING_HEADER, build_sheet_rows

ANA, BIA, CID, DAN, SOMEBODY, MISTYPED = (
    number.zfill(11) for number in ("191", "272", "3", "4", "5", "19")
)
FEB, MAR, APR, MAY = (date(2025, month, 1) for month in (2, 3, 4, 5))
FIRST_SAVED = datetime(2024, 12, 1)
LAST_SAVED = datetime(2025, 1, 25)

REPORTS = {
    1: [
        HEADER,
        ["Posto de Trabalho: Doca"],
        ["ANA", ANA, "Doca", "L", "100"],
        ["BIA", BIA, "Copa", "L", "50"],
        [None, None, None, "Subtotal:", "150"],
        ["Posto de Trabalho: Sala"],
        ["CID", CID, "Sala", "L", "30"],
        [None, None, None, "Subtotal:", "31"],
        [None, None, None, "Total/Geral:", "180"],
        ["Período: 01/02/2025 a 28/02/2025"],
        ["DAN", DAN, "Doca", "L", "9"],
    ],
    2: [
        HEADER,
        ["CID", CID, "Sala", "L", "30"],
        ["ANA", ANA, "Doca", "L", "100,00"],
        ["BIA", BIA, "Copa", "L", "50"],
    ],
    3: [
        ["CPF", "NOME", "POSTO", "LOTE", "VALOR"],
        [ANA, "ANA MARIA", "Copa", "L", "120"],
        [BIA, "BIA", "Copa", "L", "50"],
        [None, None, None, "Total Geral", "200"],
        ["Período: 01/02/2025 a 28/02/2025"],
    ],
    4: [
        HEADER,
        ["ANA", ANA, "Doca", "L", "100"],
        ["ANA", MISTYPED, "Pátio", "L", "abc"],
        [None, SOMEBODY, None, "L", "-10"],
    ],
    5: [HEADER, ["Ana", ANA, "Copa", "L", "40"], ["EVA", None, "Tore", "L", "5"]],
}

MAPPINGS = {
    1: [MAPPING_HEADER, ["Doca", "OLD"], ["Copa", "B"], ["Sala", "C"]],
    2: [
        MAPPING_HEADER,
        ["Doca", "A"],
        ["Copa", "B"],
        ["Torre", "B"],
        ["Ponte", "D"],
        ["DOCA", "A"],
        ["copa", "X"],
        ["Patio", None],
        [None, "Z"],
    ],
    3: [MAPPING_HEADER, ["Doca", "U"]],
    4: [["Posto", "CONTRATO"], ["Doca", "V"]],
}


def tables() -> dict[str, list[tuple]]:
    """Return the input rows, keyed by table name."""
    uploads = [
        (1, 1, 1, 20, None),
        (2, 1, 2, 20, 3),
        (3, 1, 2, 21, None),
        (4, 1, 4, 20, 4),
        (5, 2, 4, 22, None),
    ]
    return {
        "report_rows": [
            row
            for report_id, sheet in REPORTS.items()
            for row in build_sheet_rows(report_id, sheet)
        ],
        "report_uploads": [
            (
                report_id,
                branch_id,
                "va.xlsx",
                datetime(2025, month, day),
                None,
                None,
                None,
                mapping_id,
            )
            for report_id, branch_id, month, day, mapping_id in [*uploads, uploads[0]]
        ],
        "mapping_rows": [
            row
            for mapping_id, sheet in MAPPINGS.items()
            for row in build_sheet_rows(mapping_id, sheet)
        ],
        "mapping_versions": [
            (1, "repository", "postos.xlsx", FIRST_SAVED),
            (2, "repository", "postos.xlsx", LAST_SAVED),
            *(
                (mapping_id, "upload", "postos.xlsx", datetime(2025, 2, 1))
                for mapping_id in (3, 4, 5)
            ),
        ],
    }
