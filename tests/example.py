"""A small report, its mapping and the hand-computed expected records. Names and tax IDs are fictitious."""

from decimal import Decimal

REPORT = [
    ["Relatório de VA"],
    [],
    [" Nome ", "cpf", "Posto  de Trabalho", "LOTE", "Valor"],
    ["Posto de Trabalho: Recepção Norte"],
    [" PESSOA A ", "000.000.001-00", "Recepção Norte", "L1", "525,10", "obs"],
    ["=PESSOA B", "200", "RECEPCAO   NORTE", "L1", "R$ 1.234,50"],
    [None, None, None, "Subtotal:", "1.759,60"],
    ["  posto de trabalho: Pátio Sul"],
    ["PESSOA C", None, "Pátio Sul", "L2", "300.25"],
    [None, "400", "pátio sul", "L2", "abc"],
    [None, None, None, None, None, "só observação"],
    ["PESSOA A", "000.000.001-00", "Depósito", "L3", "-R$ 10,00"],
    ["PESSOA E", "500", None, "L3", "50"],
    [None, None, None, "Total/Geral:", "2.099,85"],
    ["Período: 01/06/2025 a 30/06/2025"],
    ["PESSOA F", "600", "Pátio Sul", "L2", "999,00"],
    ["Código/Mapa: 77:B"],
    ["Empresa: EXEMPLO"],
    ["Periodo: 01/07/2025 a 31/07/2025"],
    ["Data/Hora: 20/06/2025 10:30"],
]

MAPPING = [
    ["Obs", " nome_easyapp ", "Contrato"],
    [None, "Recepção Norte", " ALFA "],
    [None, "RECEPCAO NORTE", "PERDEDOR"],
    [None, "Pátio Sul", None],
    [None, "PATIO SUL", "BETA/2"],
    [None, "Depósito", None],
    [None, None, "GAMA"],
    [None, "–", "GAMA"],
    [None, "Portaria", "GAMA"],
]

RECORDS = [
    (4, "PESSOA A", "00000000100", "Recepção Norte", Decimal("525.10"), "ALFA"),
    (5, "=PESSOA B", "00000000200", "RECEPCAO   NORTE", Decimal("1234.50"), "ALFA"),
    (8, "PESSOA C", "", "Pátio Sul", Decimal("300.25"), "BETA/2"),
    (9, "", "00000000400", "pátio sul", Decimal(0), "BETA/2"),
    (11, "PESSOA A", "00000000100", "Depósito", Decimal(-10), "SEM_CONTRATO"),
    (12, "PESSOA E", "00000000500", "", Decimal(50), "SEM_CONTRATO"),
]
