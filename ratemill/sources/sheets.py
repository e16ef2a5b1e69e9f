"""Parse XML rate sheets from saved response bodies.

Spark's XML functions cannot decode a column of mixed encodings, check a document's root or list undeclared fields,
so sheets are parsed in small chunks with Python's expat parser. All downstream processing stays in the JVM.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ratemill.frames import checkpoint_df, repartition_small_scan
from ratemill.schemas import QUOTE_TEXT
from ratemill.session import scoped_settings

# The feed's element names, and its quote fields in the order of the QUOTE_TEXT columns. `@` marks an attribute.
SHEET_TAG = "ValCurs"
QUOTE_TAG = "Valute"
QUOTE_FIELDS = ("@ID", "NumCode", "CharCode", "Nominal", "Name", "Value")

SHEET_SCHEMA = f"sheet_date string, quotes array<struct<{QUOTE_TEXT}, extra_fields map<string,string>>>"
FIELD_COUNT_SCHEMA = "quote_count bigint, field_counts map<string,bigint>"

# Quotes use far more memory as Python objects than as raw XML, so results are yielded after this many input bytes.
CHUNK_BYTES = 1 << 18

# A worker keeps the current Arrow batch in memory while receiving the next. Spark's default limit is 64 MB per batch.
BATCH_BYTES = 1 << 20

ASCII_WHITE_SPACE = " \t\n\r\f\v"
XML_ENCODING_PATTERN = re.compile(
    rb"""<\?xml\s[^>]*?\sencoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
)
UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")


def parse_sheets(fetches: DataFrame) -> DataFrame:
    """Replace each fetch's `body` with `sheet_date` and string-typed `quotes`, or with a rejection `reason`.

    The reason is the first of `no_response`, `http_error`, `malformed` and `no_quotes` that applies.
    """
    return _parse_sheet_bodies(fetches, SHEET_SCHEMA, _extract_date_and_quotes)


def parse_sheets_eagerly(fetches: DataFrame) -> DataFrame:
    """Run `parse_sheets` eagerly and checkpoint the result, limiting Arrow batches to about `BATCH_BYTES`."""
    with scoped_settings(
        fetches.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    ):
        return checkpoint_df(parse_sheets(fetches))


def validate_sheets(fetches: DataFrame) -> DataFrame:
    """Validate sheets as `parse_sheets` does, without the cost of extracting quotes."""
    return _parse_sheet_bodies(
        fetches, "sheet_date string", lambda sheet: (sheet.get("Date"),)
    )


def count_sheet_fields(fetches: DataFrame) -> DataFrame:
    """Like `parse_sheets`, but return `quote_count` and `field_counts`, the number of quotes with each field."""
    return _parse_sheet_bodies(fetches, FIELD_COUNT_SCHEMA, _count_fields)


def _parse_sheet_bodies(
    fetches: DataFrame, schema: str, extract: Callable[[ElementTree.Element], tuple]
) -> DataFrame:
    status = F.col("http_status")
    bodies = repartition_small_scan(
        fetches.withColumn("body", F.when(status < 400, F.col("body")))
    )
    content_type = StructType.fromDDL(schema)
    parse_batches = partial(
        _parse_batches, extract=extract, content_type=to_arrow_type(content_type)
    )
    passthrough_schema = fetches.drop("body").schema
    output_schema = (
        StructType(list(passthrough_schema))
        .add("reason", "string")
        .add("content", content_type)
    )
    parsed_df = bodies.mapInArrow(parse_batches, output_schema)
    reason = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .otherwise(F.col("reason"))
    )
    return parsed_df.select(
        *passthrough_schema.names, reason.alias("reason"), "content.*"
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch],
    extract: Callable[[ElementTree.Element], tuple],
    content_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches):
        reasons, contents = [], []
        for body in chunk.column("body").to_pylist():
            reason, sheet = _parse(body)
            reasons.append(reason)
            contents.append(None if reason else extract(sheet))
        yield (
            chunk.drop_columns("body")
            .append_column("reason", pa.array(reasons, pa.string()))
            .append_column("content", pa.array(contents, content_type))
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks, ending a chunk once its total body size reaches `CHUNK_BYTES`."""
    for batch in batches:
        start = total_bytes = 0
        for end, size in enumerate(
            pc.binary_length(batch.column("body")).to_pylist(), 1
        ):
            total_bytes += size or 0
            if total_bytes >= CHUNK_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, total_bytes = end, 0


def _parse(body: bytes | None) -> tuple[str | None, ElementTree.Element | None]:
    try:
        sheet = _parse_xml(_decode(body or b""))
    except (expat.ExpatError, LookupError, ValueError):
        return "malformed", None
    if sheet.tag != SHEET_TAG or sheet.find(QUOTE_TAG) is None:
        return "no_quotes", None
    return None, sheet


def _parse_xml(document: str) -> ElementTree.Element:
    """Parse XML without namespace processing to preserve names as written."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(document, True)
    return builder.close()


def _decode(body: bytes) -> str:
    if body.startswith(UTF16_BOMS):
        return body.decode("utf-16")
    encoding_match = XML_ENCODING_PATTERN.match(body)
    return body.decode(encoding_match[1].decode() if encoding_match else "utf-8-sig")


def _fields(quote: ElementTree.Element) -> dict[str, str | None]:
    """Return a quote's attributes and child elements as trimmed strings, keeping the first of any duplicate tags."""
    fields = {
        f"@{name}": text.strip(ASCII_WHITE_SPACE) or None
        for name, text in quote.items()
    }
    for child in quote:
        text = "".join(child.itertext()) if len(child) else child.text or ""
        fields.setdefault(child.tag, text.strip(ASCII_WHITE_SPACE) or None)
    return fields


def _extract_date_and_quotes(sheet: ElementTree.Element) -> tuple:
    quotes = []
    for quote in sheet.findall(QUOTE_TAG):
        fields = _fields(quote)
        known_values = [fields.pop(name, None) for name in QUOTE_FIELDS]
        quotes.append((*known_values, list(fields.items()) or None))
    return sheet.get("Date"), quotes


def _count_fields(sheet: ElementTree.Element) -> tuple:
    quotes = sheet.findall(QUOTE_TAG)
    return len(quotes), list(
        Counter(name for quote in quotes for name in _fields(quote)).items()
    )
