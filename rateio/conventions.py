"""Labels, limits and file name formats for report, mapping and output sheets."""

# Report sheets: the number of rows to scan for the header, and each field's header aliases in priority order.
HEADER_SEARCH_ROWS = 15
HEADER_ALIASES = {
    "name": ("NOME",),
    "tax_id": ("CPF",),
    "post": ("POSTO TRABALHO", "POSTO DE TRABALHO", "POSTO"),
    "batch": ("LOTE",),
    "amount": ("VALOR",),
}
FIELDS = tuple(HEADER_ALIASES)
REQUIRED_FIELDS = ("name", "tax_id", "post", "amount")

# Report sheets: lowercase prefixes that identify a footer row by its first cell.
PERIOD_LABELS = ("período", "periodo")
MAP_CODE_LABELS = ("código/mapa", "codigo/mapa")
FOOTER_LABELS = (
    *PERIOD_LABELS,
    *MAP_CODE_LABELS,
    "empresa:",
    "relatório de va",
    "relatorio de va",
    "data/hora",
)

# Report sheets: lowercase markers for totals in the batch column and section titles in the name column.
GRAND_TOTAL_MARKERS = ("total/geral", "total geral")
SUBTOTAL_MARKER = "subtotal"
SEPARATOR_LABEL = "posto de trabalho"

# Mapping workbooks: the sheet name and its two lowercase column headers.
MAPPING_SHEET = "POSTOS"
MAPPING_POST_HEADER = "nome_easyapp"
MAPPING_CONTRACT_HEADER = "contrato"

# Mapping drafts: file name format and column headers.
DRAFT_NAME = "POSTOS rascunho %d.xlsx"
DRAFT_HEADERS = ("Nome_EasyApp", "CONTRATO", "ORIGEM")

# Workbook cell values treated as missing (the pandas defaults).
NA_VALUES = frozenset(
    {
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

# Placeholders for the contract of an unmapped post and for the file name of a blank contract.
UNMAPPED = "SEM_CONTRATO"
UNNAMED = "SEM_NOME"

# Benefit months: the valid range for year overrides, and the month names.
FIRST_YEAR, LAST_YEAR = 2020, 2099
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Exports: file name formats, column headers and Excel number formats.
ARCHIVE_NAME = "RELATORIO VA POR CONTRATO %s.zip"
ENTRY_NAME = "%s      %s.xlsx"
NUMBERED_ENTRY_NAME = "%s      %s (%d).xlsx"
NUMBERED_FILE_NAME = "%s  (%d)      %s.xlsx"
EXPORT_HEADERS = {"name": "NOME", "tax_id": "CPF", "post": "POSTO", "amount": "VALOR"}
TOTAL_LABEL = "TOTAL"
AMOUNT_FORMAT = '"R$" #,##0.00;[Red]-"R$" #,##0.00'
TOTAL_FORMAT = '"R$" #,##0.00'

# Excel worksheet limits. Two rows are reserved for the header and the total.
MAX_SHEET_TITLE_LENGTH = 31
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_RECORDS = MAX_SHEET_ROWS - 2

# Maximum file name length on common file systems.
MAX_FILE_NAME_BYTES = 255
