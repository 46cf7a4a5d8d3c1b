"""Raw CSV catalogs held as binary files (``path, modified, length, content``).

A folder of catalog files may mix delimiters (comma, semicolon, tab), quoting, line ends (CRLF, LF)
and encodings (UTF-8 with or without BOM, cp1252, Latin-1). Every step runs as Spark expressions
on the file rows: decode, split into records, detect the delimiter from the header, split fields and
look them up by header name. Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DELIMITERS = (",", ";", "\t")


def _cp1252_high_range() -> tuple[str, str]:
    """Characters 0x80-0x9F as Latin-1 decodes them, and what cp1252 means by those bytes.

    Latin-1 and cp1252 agree everywhere else, so decoding as Latin-1 and translating this range
    gives cp1252 text. Built from Python's cp1252 codec; bytes cp1252 leaves undefined stay as they are.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_high_range()


def decode_content(content: Column) -> Column:
    """Bytes to text: UTF-8 (leading BOM dropped) when valid, else cp1252."""
    utf8 = F.regexp_replace(F.decode(content, "UTF-8"), "^﻿", "")
    latin = F.translate(F.decode(content, "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)
    return F.when(F.is_valid_utf8(content.cast("string")), utf8).otherwise(latin)


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def detect_delimiter(header: Column) -> Column:
    """The delimiter that occurs most often in the header line (header names hold none)."""
    counts = {d: _count(header, d) for d in DELIMITERS}
    best = F.greatest(*counts.values())
    out = F.lit(",")
    for d in reversed(DELIMITERS):
        out = F.when(counts[d] == best, F.lit(d)).otherwise(out)
    return F.when(best > 0, out).otherwise(F.lit(","))


#: A quoted value. Its quotes count only at the edges of a field: one inside a plain value (``5" plate``) is a character.
QUOTED = '"(?:[^"]++|"")*+"'


def split_records(text: Column, delimiter: Column) -> Column:
    """The non-empty records of a file. Line breaks inside quoted values belong to the value."""
    field = F.concat(F.lit(f"(?:{QUOTED}(?="), delimiter, F.lit(r"|[\r\n]|\z)|[^\r\n"), delimiter, F.lit("]*+)"))
    pattern = F.concat(F.lit(r"(?=[^\r\n])"), field, F.lit("(?:"), delimiter, field, F.lit(")*+"))
    return F.regexp_extract_all(text, pattern, F.lit(0))


def split_fields(record: Column, delimiter: Column) -> Column:
    """The values of one record; quoted ones without their quotes, doubled quotes as one, empty ones NULL."""
    pattern = F.concat(delimiter, F.lit(f"({QUOTED}(?="), delimiter, F.lit(r"|\z)|[^"), delimiter, F.lit("]*+)"))
    return F.transform(
        F.regexp_extract_all(F.concat(delimiter, record), pattern, F.lit(1)),
        lambda x: F.when(x.rlike(rf"\A{QUOTED}\z"), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
        .when(x != "", x))


def normalize_header(h: Column) -> Column:
    """Header names lower-cased and trimmed; the microgram unit (``µg``, mis-decoded ``Âµg``, ``ug``) as ``ug``."""
    low = F.lower(F.regexp_replace(h, r"(?U)^\s+|\s+$", ""))
    return F.regexp_replace(low, "â?[µμ]g", "ug")


def catalog_lines(files: DataFrame, prefix: str) -> DataFrame:
    """Data lines of the files under ``prefix``: ``path``, ``line_no`` (1 = first data line),
    ``header`` (normalised names) and ``fields`` (parsed values), in file order.

    Line breaks and delimiters inside quotes belong to the value; a header may have any number of fields.
    """
    texts = files.filter(F.col("path").startswith(prefix)).select("path", decode_content(F.col("content")).alias("_text"))
    known = texts.withColumn("_delim", detect_delimiter(F.regexp_extract("_text", r"[^\r\n]+", 0)))
    first = known.select("path", "_delim", split_records(F.col("_text"), F.col("_delim")).alias("_records")).withColumn(
        "_header", F.get("_records", F.lit(0)))
    lines = first.select("path", "_delim", F.transform(split_fields(F.col("_header"), F.col("_delim")), normalize_header)
                         .alias("header"), F.posexplode("_records").alias("line_no", "_record"))
    return lines.filter("line_no > 0").select(
        "path", "line_no", "header", split_fields(F.col("_record"), F.col("_delim")).alias("fields"))


def field(name: str) -> Column:
    """The value of the column whose normalised header is ``name``; NULL when the file lacks it."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.get(F.col("fields"), (idx - 1).cast("int"))


def read_csv_mixed(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """Catalog lines of every file in a folder, read with the ``binaryFile`` source."""
    files = spark.read.format("binaryFile").load(path)
    return catalog_lines(files, prefix)


def select_fields(lines: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """``path``, ``line_no`` and one text column per ``(header_name, output_name)``."""
    return lines.select("path", "line_no", *[field(h).alias(o) for h, o in mapping])
