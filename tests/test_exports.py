"""Export text: noise lines, delimiter repair, cell typing, file summary and idempotent ingestion."""

import os
import tempfile

from tallyspark.plans import loads
from tallyspark.sources import exports

HEADER = "~".join(exports.EXPORT_HEADER)


def _row(name, cells=None, flag="1", status="Verde", code="PT-1"):
    cells = cells or ["1"] * 17
    return "~".join([code, "CS1", name, "Cliente", *cells, flag, status])


def _lines(spark, files):
    rows = [(f, i + 1, text.encode("latin-1")) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def _file():
    # Made-up export content for the test: a Latin-1 name, a name holding the delimiter, a short row,
    # bad numbers, a ruler, blank lines, a footer, and a data row that merely contains '---'.
    return [HEADER, "------~-----~---", _row("Tapón ñ"), _row("Caja~x~1000", status=" rojo "),
            "PT-9~CS9~Corto~Cliente~5", _row("Malo", cells=["1,234.5", "", "-", "NULL"] + ["0"] * 13, flag="si"),
            _row("Bobina --- lote", flag="1.0", status="AMARILLO"), "", "   ", "(5 rows affected)"]


def test_noise_dropped_and_fields_split(spark):
    got = {r.line_no: r.fields for r in exports.read_delimited_export(_lines(spark, {"f": _file()})).collect()}
    assert sorted(got) == [3, 4, 5, 6, 7]
    assert got[3][2] == "Tapón ñ" and len(got[4]) == 25 and got[5] == ["PT-9", "CS9", "Corto", "Cliente", "5"]


def test_repair_keeps_every_fragment(spark):
    rows = spark.createDataFrame([("f", 1, ["c", "s", "A", "B", "x", "y"]), ("f", 2, ["c", "s"])],
                                 "file_name string, line_no bigint, fields array<string>")
    got = {r.line_no: r.fields for r in exports.repair_split_rows(rows, width=5).collect()}
    assert got == {1: ["c", "s", "A B", "x", "y"], 2: ["c", "s", "", "", ""]}


def test_cells_typed_and_errors_recorded(spark):
    typed = {r.line_no: r for r in exports.typed_export(_lines(spark, {"f": _file()})).collect()}
    bad = typed[6]
    assert (bad.uio_mp, bad.uio_pt, bad.uio_prod, bad.gye_pt) == (1234.5, 0.0, 0.0, None)
    assert bad.meets_target is None and sorted(bad.parse_errors) == ["gye_pt:NULL", "meets_target:si"]
    assert typed[4].item_name == "Caja x 1000" and typed[4].status == "rojo" and typed[4].parse_errors == []
    assert typed[7].meets_target == 1 and typed[5].meets_target == 0


def test_file_summary(spark):
    r = exports.export_file_summary(_lines(spark, {"f": _file(), "empty": [HEADER, ""]})).collect()
    got = {x.file_name: tuple(x)[1:] for x in r}
    assert got == {"f": (5, 2, 1, 2, 1, 1), "empty": (0, 0, 0, 0, 0, 0)}


def test_ingestion_skips_loaded_files_and_reads_real_files(spark):
    src = tempfile.mkdtemp(prefix="exports-")
    for name in ["a.txt", "b.txt"]:
        with open(os.path.join(src, name), "wb") as fh:
            fh.write("\r\n".join(_file()).encode("latin-1") + b"\r\n")
    root = tempfile.mkdtemp(prefix="ingest-")
    lines = exports.read_export_files(spark, src)
    assert lines.filter("file_name = 'a.txt'").count() == len(_file())
    first = loads.ingest_stock_export(lines.filter("file_name = 'a.txt'"), root).count()
    again = loads.ingest_stock_export(lines, root)
    assert first == 5 and again.count() == 10
    assert loads.ingest_stock_export(lines, root).count() == 10
    assert {r.error_count for r in again.collect()} == {0, 2}
