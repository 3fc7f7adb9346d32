"""Edge-case input tables for tests. All names, tax IDs and malformed values are synthetic."""

import random
from datetime import datetime, timedelta

from rateio.operators.outline import BLOCK_ROWS
from tests.helpers import HEADER, MAPPING_HEADER, build_sheet_rows

NAMES = [
    "PESSOA A",
    " pessoa  a ",
    "PESSOA Á",
    "PESSOA B",
    "PESSOA C",
    "PESSOA D",
    "=1+1",
    'A & <B> "C"',
    "x_x000D_y\r\nz",
    "bell\x07",
    " ",
    "",
    None,
    "東京",
    "Subtotal:",
    "NOME",
    "per\N{LATIN SMALL LETTER DOTLESS I}odo",
    *(f"PESSOA {number}" for number in range(300)),
]
TAX_IDS = [
    "000.000.001-91",
    "191",
    "000.000.002-72",
    "000.000.002-73",
    "111.111.111-11",
    "0",
    "123456789012",
    "12.5",
    "s/n",
    "٠١٢",
    "",
    " ",
    None,
    *map(str, range(500, 540)),
]
POSTS = [
    "Doca",
    "DOCA ",
    "Dóca",
    "Docas",
    "Doce",
    "Dona",
    "Donas",
    "Pátio\tSul",
    "Pa\N{COMBINING ACUTE ACCENT}tio Sul",
    "Patio Slu",
    "Oﬁcina",
    "1º andar",
    "– A",
    "A",
    "Portaria Norte",
    "Portaria Nort",
    "Portaria Leste",
    "Copa",
    "Sala",
    "Jardim",
    "Guarita",
    "Arquivo",
    "Galpão",
    "Torre",
    "Heliponto Central",
    "東京",
    " ",
    "",
    None,
]
AMOUNTS = [
    "R$ 1.234,56",
    "1234.56",
    "1.234",
    "1,234.56",
    "1.234.567",
    "(5,00)",
    "-R$ 5,00",
    "r$ 5",
    "R$\xa05,50",
    "1e3",
    ",5",
    "5,",
    "+7",
    "0",
    "0,125",
    "-0,001",
    "0.0000005",
    "1e-999999999",
    "0e400",
    "1e18",
    "123456789012345678,123456",
    "inf",
    "1_000",
    "1d",
    "R$",
    " ",
    "",
    None,
    *["500,00"] * 25,
    *["620,00"] * 15,
]
CONTRACTS = [
    "ALFA",
    " ALFA\xa0",
    "alfa",
    "A/B",
    "A:B",
    "A*?B",
    "007",
    "  ",
    "SEM_NOME",
    "SEM_CONTRATO",
    "Sem_Contrato",
    "Ação [1] 50%=",
    "👍" * 40,
    "ｚ",
    "longo " * 60,
    "__HIVE_DEFAULT_PARTITION__",
    "R&D 'x'",
    "",
    None,
]
HEADERS = [
    *[(HEADER, "ntpba")] * 4,
    (["cpf", " Nome ", "Posto  de\nTrabalho", "Valor\xa0", "LOTE"], "tnpab"),
    (["NOME", "ＣＰＦ", "POSTO", "PÔSTO TRABALHO", "VALOR", "VALOR"], "ntbpa"),
    (["NOME", "CPF", "LOCAL", "LOTE", "VLR"], "ntpba"),
]
FOOTERS = [
    "Período: 01/03/2025 a 31/03/2025",
    "PERIODO 31/02/2025 01/01/0000",
    "Período:",
    "período: 101/04/20255 29/02/1500",
    "Código/Mapa: 77:B",
    "codigo/mapa",
    "Empresa: X",
    "Empresa X",
    " Período: x",
    "Relatório de VA",
    "Data/Hora: 10:30",
]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of each input table in arbitrary order, keyed by table name."""
    rng = random.Random(7)
    sheets = {report_id: _generate_report(rng) for report_id in range(1, 61)}
    sheets |= _build_duplicate_reports() | {
        70: [(0, HEADER)],
        71: [(3, [])],
        72: [(0, HEADER), (1, ["X", "1", "Sem Registro", "", "1"])],
    }
    report_rows = [
        (report_id, *row) for report_id, sheet in sheets.items() for row in sheet
    ]
    uploads = [
        _generate_upload(rng, report_id) for report_id in (*range(3, 72), 98, 99)
    ]
    uploads += [
        (72, 9, "va.xlsx", datetime(2025, 3, 9, 2, 15), None, None, False, None),
        *uploads[::7],
    ]
    rng.shuffle(report_rows)
    rng.shuffle(uploads)
    return {
        "report_rows": report_rows,
        "report_uploads": uploads,
        **_generate_mappings(rng),
    }


def _generate_report(rng: random.Random) -> list[tuple[int, list]]:
    header, column_order = rng.choice(HEADERS)

    def build_row(**cells) -> list:
        return [cells.get(field) for field in column_order]

    def generate_employee_row() -> list:
        name = rng.choice(NAMES[: rng.choice([17, None, None, None])])
        cells = build_row(
            n=name,
            t=rng.choice(TAX_IDS),
            p=rng.choice(POSTS),
            b="L1",
            a=rng.choice(AMOUNTS),
        )
        return cells[: rng.choice([2, *[None] * 20])]

    body_factories = [
        (30, generate_employee_row),
        (
            3,
            lambda: build_row(
                n=rng.choice(
                    [
                        " posto de trabalho",
                        f"Posto de Trabalho: {rng.choice(POSTS[:-1])}",
                    ]
                )
            ),
        ),
        (
            3,
            lambda: build_row(
                b=rng.choice(["Subtotal:", "a SUBTOTAL b"]), a=rng.choice(AMOUNTS)
            ),
        ),
        (1, lambda: rng.choice([[], [None], header, build_row(p="total geral")])),
        (0.2, lambda: ["Periodontia X", "2", "Doca", "L", "1"]),
    ]
    footer_factories = [
        (4, lambda: [rng.choice(FOOTERS)]),
        (1, lambda: build_row(b="Total/Geral:", a=rng.choice(AMOUNTS))),
        (1, generate_employee_row),
    ]
    leading_rows = [[rng.choice(FOOTERS)], build_row(b="TOTAL GERAL"), ["NOME"]][
        : rng.randrange(4)
    ] + [header]
    header_row = rng.choice([3, 3, 3, 3, 3, 9, 14, 14, 15])
    numbered_rows = list(enumerate(leading_rows, header_row - len(leading_rows) + 1))
    row_no = header_row
    for factories, count in (
        (body_factories, rng.randrange(50)),
        (footer_factories, rng.randrange(7)),
    ):
        for factory in rng.choices(
            [factory for _, factory in factories],
            [weight for weight, _ in factories],
            k=count,
        ):
            row_no += rng.choice([*[1] * 12, 2, BLOCK_ROWS, 10**12])
            numbered_rows.append((row_no, factory()))
    return numbered_rows


def _build_duplicate_reports() -> dict[int, list[tuple[int, list]]]:
    """Build a base report, an exact copy, a reordered copy, a copy with a repeated row, and near-duplicates."""
    rows = [[f"COPIA {i}", str(900 + i), "Doca", "L", "10,5"] for i in range(10)]
    variants = [
        rows,
        rows,
        rows[::-1],
        rows + rows[:1],
        rows[:8],
        rows[:7],
        [*rows, [None, None, None, "Total Geral", "105"]],
    ]
    return {
        report_id: list(enumerate([HEADER, *sheet]))
        for report_id, sheet in enumerate(variants, 61)
    }


def _generate_upload(rng: random.Random, report_id: int) -> tuple:
    day = datetime(
        *rng.choice(
            [(2024, 10), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 5)]
        ),
        20,
    )
    uploaded_at = day + timedelta(
        minutes=rng.choice([0, 0, 30, 60, 61, 91]), microseconds=rng.choice([0, 0, 1])
    )
    month, year = rng.choice(
        [
            *[(None, None)] * 12,
            (3, None),
            (None, 2024),
            (13, 2025),
            (0, None),
            (9, 2019),
            (10, 2025),
        ]
    )
    mapping_id = rng.choice([*[None] * 8, 3, 6, 8, 404])
    return (
        report_id,
        rng.randrange(5),
        "va.xlsx",
        uploaded_at,
        month,
        year,
        rng.choice([None, True, False]),
        mapping_id,
    )


def _generate_mappings(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_rows() -> list[list]:
        pairs = [
            *zip(POSTS[3:-5], CONTRACTS * 2),
            ["Doca", "ALFA"],
            ["Nunca Usado", "ALFA"],
            ["Outro", "SO ESTE"],
        ]
        sampled = [
            [post, rng.choice([contract] * 12 + CONTRACTS[:3])]
            for post, contract in pairs
            if rng.random() < 0.9
        ]
        return (
            sampled
            + [[rng.choice(POSTS), rng.choice(CONTRACTS)] for _ in range(4)]
            + [[], ["Copa"], ["–", "X"]]
        )

    versions = [
        (5, "repository", datetime(2024, 11, 20)),
        (2, "repository", datetime(2024, 12, 1)),
        (3, "repository", datetime(2025, 1, 1)),
        (7, "repository", datetime(2025, 2, 1)),
        (1, "repository", datetime(2025, 4, 1)),
        (4, "repository", datetime(2025, 4, 1)),
        (6, "upload", datetime(2025, 6, 1)),
        (8, "upload", datetime(2025, 6, 2)),
    ]
    mapping_rows = [
        row
        for mapping_id in (1, 2, 4, 5, 6)
        for row in build_sheet_rows(mapping_id, [MAPPING_HEADER, *generate_rows()])
    ]
    mapping_rows += build_sheet_rows(
        7,
        [
            ["contrato", " NOME_EASYAPP", "Contrato\t"],
            *(["VELHO", *row] for row in generate_rows()),
        ],
    )
    mapping_rows += build_sheet_rows(
        3, [["Nome_EasyApp", "Contráto"], *generate_rows()]
    ) + build_sheet_rows(9, [MAPPING_HEADER, *generate_rows()], start=1)
    return {
        "mapping_rows": mapping_rows,
        "mapping_versions": [
            (mapping_id, origin, "postos.xlsx", saved_at)
            for mapping_id, origin, saved_at in versions
        ],
    }
