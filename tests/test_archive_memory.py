"""Test that archive validation uses little memory regardless of sheet size."""

import io
import tracemalloc
import zipfile

from rateio.sinks import xlsx


def test_measure_sheet_does_not_load_entire_sheet_into_memory():
    rows_xml = "".join(
        f'<row r="{n}"><c r="A{n}" s="2"><v>{n}.5</v></c></row>'
        for n in range(1, 400_001)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr(
            "xl/worksheets/sheet1.xml",
            f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>",
        )
    content = buffer.getvalue()

    tracemalloc.start()
    try:
        assert xlsx.measure_sheet(content) == (400_000, "400000.5")
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(rows_xml) / 5
