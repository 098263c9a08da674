"""Minimal ``.xlsx`` writer for tests: shared strings, inline strings, plain
numbers and skipped cells, so the reader's cell handling is exercised."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def col_letters(i: int) -> str:
    s, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


# Cell style 1 is a built-in date format, 2 an own one and 3 a plain number format.
STYLES = (
    f"<styleSheet {NS}><numFmts><numFmt numFmtId='170' formatCode='dd/mm/yyyy hh:mm'/>"
    "<numFmt numFmtId='171' formatCode='0.00&quot; days&quot;'/></numFmts><cellXfs><xf numFmtId='0'/><xf numFmtId='14'/>"
    "<xf numFmtId='170'/><xf numFmtId='171'/></cellXfs></styleSheet>"
)


def write_xlsx(path: str, sheets: list[tuple[str, list[list]]], shared: bool = True, from_1904: bool = False) -> None:
    """Write sheets of rows; None cells are skipped.  Text goes to the shared
    string table when ``shared``, else inline; ints are written as numbers and
    pairs of text and style as numbers stored that way."""
    strings: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for _, rows in sheets:
        parts = [f"<worksheet {NS}><sheetData>"]
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{col_letters(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, tuple):
                    cells.append(f'<c r="{ref}" s="{v[1]}"><v>{v[0]}</v></c>')
                elif isinstance(v, int):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif shared:
                    if v not in index:
                        index[v] = len(strings)
                        strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            parts.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts.append("</sheetData></worksheet>")
        sheet_xml.append("".join(parts))
    wb = [f'<workbook {NS} {RNS}><workbookPr date1904="{int(from_1904)}"/><sheets>']
    rels = [f"<Relationships {PKG}>"]
    for i, (name, _) in enumerate(sheets, start=1):
        wb.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Type="{WS_TYPE}" Target="worksheets/sheet{i}.xml"/>')
    wb.append("</sheets></workbook>")
    rels.append("</Relationships>")
    sst = [f'<sst {NS} count="{len(strings)}" uniqueCount="{len(strings)}">']
    sst += [f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings]
    sst.append("</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", "".join(wb))
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
        z.writestr("xl/styles.xml", STYLES)
        if shared:
            z.writestr("xl/sharedStrings.xml", "".join(sst))
        for i, xml in enumerate(sheet_xml, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
