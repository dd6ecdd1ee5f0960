"""Read code catalogs from XLSX files, which Spark does not support natively.

Files are distributed across Spark tasks, which parse the first sheet of each. The XLSX
format limits a sheet to 1,048,576 rows, which bounds memory use per task.
"""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.functions.csv import null_if_missing
from procedure_costs.sources.text_files import file_name, raw_reader

# Maps sheet headers to output column names.
CATALOG_HEADERS = {
    "HCPC": "hcpc",
    "LONG DESCRIPTION": "long_description",
    "SHORT DESCRIPTION": "short_description",
}

_PARSED_SCHEMA = {"file_name": "string", "problem": "string", "sheet_row": "bigint"}
_PARSED_SCHEMA |= dict.fromkeys(CATALOG_HEADERS.values(), "string")


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the XLSX files at or below `path` as (file_name, workbook)."""
    files = (
        raw_reader(spark)
        .format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(path)
    )
    return files.select(file_name(spark, path), F.col("content").alias("workbook"))


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse workbooks into sheet rows. Each invalid workbook yields one row with the error in `problem`."""
    schema = ", ".join(f"{name} {type_}" for name, type_ in _PARSED_SCHEMA.items())
    return (
        workbooks.select("file_name", "workbook")
        .repartition("file_name")
        .mapInArrow(_parse_batches, schema)
    )


def catalog_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from `parse_workbooks` that have a code or a description."""
    columns = (
        null_if_missing(F.col(name)).alias(name) for name in CATALOG_HEADERS.values()
    )
    return parsed_df.select("file_name", "sheet_row", *columns).dropna(
        "all", subset=list(CATALOG_HEADERS.values())
    )


def get_workbook_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the files from `parse_workbooks` that are unreadable or missing a required column."""
    return parsed_df.filter(F.col("problem").isNotNull()).select("file_name", "problem")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: pa.int64() if type_ == "bigint" else pa.string()
            for name, type_ in _PARSED_SCHEMA.items()
        }
    )
    for batch in batches:
        for name, workbook in zip(*batch.columns):
            try:
                rows = _parse_catalog(workbook.as_py())
            except MemoryError:
                raise
            except Exception as error:
                # The bytes are already in memory, so any decompression or parsing error indicates a bad file.
                rows = [{"problem": f"unreadable: {error!r}"}]
            yield pa.RecordBatch.from_pylist(
                [{"file_name": name.as_py(), **row} for row in rows], schema
            )


def _parse_catalog(workbook: bytes) -> list[dict]:
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        rows = _read_first_sheet(archive)
        row_num, header_row = next(rows, (1, {}))
        col_index = {
            text: column
            for column, text in sorted(header_row.items(), reverse=True)
            if row_num == 1
        }
        missing_headers = [
            header for header in CATALOG_HEADERS if header not in col_index
        ]
        if missing_headers:
            return [{"problem": f"missing columns: {', '.join(missing_headers)}"}]
        return [
            {
                "sheet_row": row_num,
                **{
                    name: cells.get(col_index[header])
                    for header, name in CATALOG_HEADERS.items()
                },
            }
            for row_num, cells in rows
        ]


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield (row number, {column number: cell text}) for each row of the first sheet."""
    parts, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        parts[rel.attrib["Id"]] = part = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _rich_text(item) for item in _iter_elements(archive, part, "si")
            ]
    sheet_rel_ids = [
        rel_id
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, rel_id in sheet.attrib.items()
        if attribute.endswith("}id")
    ]

    row_num = 0
    for row in _iter_elements(archive, parts[sheet_rel_ids[0]], "row"):
        row_num = int(row.get("r", row_num + 1))
        column = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _cell_text(cell, shared_strings)
        yield row_num, cells


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _rich_text(inline_string)
    raw_value = cell.findtext("{*}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        text.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for text in item.iterfind(path)
    )
