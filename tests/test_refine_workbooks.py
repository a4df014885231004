"""Stored workbook files to typed silver: dates, damaged parts, rejects and reruns."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from fuelstar.plans.refine import (bronze_to_silver, read_refine_rejects, read_refined,
                                   refine_workbooks)
from fuelstar.session import run_dir

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], from_1904: bool = False) -> bytes:
    """A made-up workbook file with the given XML rows per sheet; style 1 shows dates."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        names = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>'
                        for i, name in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><workbookPr '
                    f'date1904="{int(from_1904)}"/><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Type="{LINKS}/worksheet" '
                        f'Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.'
                    f'openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/>'
                    '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/s{i}.xml",
                        f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def text(value: str) -> str:
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


HEADER = f'<row r="2">{text("DATA INICIAL")}{text("PRODUTO")}{text("PRECO MEDIO REVENDA")}</row>'


def data(date: str) -> str:
    return f'{HEADER}<row r="4">{date}{text("GLP")}<c><v>45000</v></c></row>'


def test_good_sheets_load_and_the_rest_is_rejected_once(spark):
    serial = '<c s="1"><v>{}</v></c>'.format
    good = {"b/2025/01/text.xlsx": workbook({"Brasil": data(text("2025-01-05"))}),
            "b/2025/01/1900.xlsx": workbook({"BRASIL": data(serial(45662))}),
            "b/2025/01/1904.xlsx": workbook({"BRASIL": data(serial(44200))}, from_1904=True)}
    bad = {"b/2025/01/part.xlsx": workbook({"ESTADOS": "<row", "NOTAS": HEADER,
                                            "REGIOES": f'<row r="1">{text("x")}</row>',
                                            "MUNICIPIOS": "",
                                            "BRASIL": data(text("2025-01-05"))}),
           "b/2025/01/page.xlsx": b"<html></html>"}
    files = spark.createDataFrame([(path, bytearray(body)) for path, body in (good | bad).items()],
                                  "path string, content binary") \
        .withColumn("modificationTime", F.timestamp_seconds(F.lit(0)))
    store = run_dir(spark, "refine_test")
    for _ in range(2):
        refine_workbooks(spark, files, store)
        rows = read_refined(spark, store).collect()
        assert sorted(row.source_file for row in rows) == sorted([*good, "b/2025/01/part.xlsx"])
        assert {(r.sheet, r.row_no, r.data_inicial, r.produto, int(r.preco_medio_revenda))
                for r in rows} == {("BRASIL", 4, dt.date(2025, 1, 5), "GLP", 45000)}
    rejects = read_refine_rejects(spark, store).select("file_path", "sheet", "reason")
    assert sorted(map(tuple, rejects.collect()), key=str) == [
        ("b/2025/01/page.xlsx", None, "unreadable_file"),
        ("b/2025/01/part.xlsx", "ESTADOS", "unreadable_sheet"),
        ("b/2025/01/part.xlsx", "MUNICIPIOS", "no_header"),
        ("b/2025/01/part.xlsx", "NOTAS", "unknown_sheet"),
        ("b/2025/01/part.xlsx", "REGIOES", "no_header")]

    # The page is replaced by a workbook: its reject goes and its rows come.
    later = files.where("path LIKE '%page%'").withColumns({
        "content": F.lit(good["b/2025/01/text.xlsx"]),
        "modificationTime": F.timestamp_seconds(F.lit(9))})
    refine_workbooks(spark, later, store)
    assert read_refined(spark, store).count() == len(good) + 2
    assert read_refine_rejects(spark, store).count() == 4


def test_stored_workbooks_hold_the_week_of_their_name(spark, sf01):
    rows = bronze_to_silver(spark, sf01)
    week = F.regexp_extract("source_file", r"([0-9-]{10})_[^/]*$", 1).cast("date")
    dated = rows.where("data_inicial IS NOT NULL")
    assert dated.count() > 0
    assert dated.where(F.col("data_inicial") != week).count() == 0
    assert bronze_to_silver(spark, sf01).count() == rows.count()
