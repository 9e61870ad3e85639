"""JSON change-log expressions over Spark's VARIANT type.

Patch documents are parsed once with ``try_parse_json`` (malformed text gives
NULL instead of failing the job; with the session's duplicate-key setting the
last repeated key wins).  Navigation uses ``try_variant_get``: a missing key
gives SQL NULL while a key whose value is JSON ``null`` gives a variant null,
which is how key presence is told apart from absence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUB_PRODUCTS = "$.order_product.sub_products"
SPECIMEN = "$.specimen"
SPECIMEN_BARCODE = "$.specimen.barcode"
SPECIMEN_COLLECTION_DATE = "$.specimen.collection_date"
RAW_PANEL_CODE = "$.external_identifiers.raw_panel_code"
STATUS_NAME = "$.status.display_name"


# A number stored under one of the keys that are read as text.  Quotes inside a
# JSON string are escaped, so a key in quotes is never part of a string.
_NUMBER_AS_TEXT = (
    r'("(?:barcode|collection_date|raw_panel_code|display_name|test_offering_name|test_status)"\s*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])")


def parse_doc(text: str | Column) -> Column:
    """Parse JSON text to VARIANT; NULL for NULL or malformed text.

    VARIANT keeps a number's value, not how it was written, so numbers under
    keys that are read as text become strings first: ``12.50`` stays so.  The
    parser stops after the first document, so the text is read as the first of
    two elements of an array.  The second is the text's own hash: anything
    after the document takes its place, and cannot hold the same number.
    """
    c = F.col(text) if isinstance(text, str) else text
    c = F.regexp_replace(c, _NUMBER_AS_TEXT, '$1"$2"')
    seal = F.xxhash64(c)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), seal.cast("string"), F.lit("]"))),
                                 "$", "array<variant>")
    sealed = F.try_variant_get(F.get(elements, F.lit(1)), "$", "bigint") == seal
    return F.when((F.size(elements) == 2) & sealed, F.get(elements, F.lit(0)))


def is_object(doc: Column) -> Column:
    """The document parsed and is a JSON object."""
    return F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()


def has_path(doc: Column, path: str) -> Column:
    """The key at ``path`` exists (also when its value is JSON null)."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def text_at(doc: Column, path: str) -> Column:
    """Value at ``path`` as text; NULL when missing or JSON null."""
    return F.try_variant_get(doc, path, "string")


def array_at(doc: Column, path: str) -> Column:
    """Value at ``path`` as an array of variants; NULL unless it is an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def kind_at(doc: Column, path: str) -> Column:
    """JSON type name of the value at ``path``.

    One of 'array', 'object', 'null', 'string', 'number', 'boolean'; NULL when
    the path is absent or the document did not parse.
    """
    schema = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return (F.when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.isNotNull(), "number"))
