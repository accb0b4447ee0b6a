"""Parsing of keyed JSON pages.

A page is one JSON object mapping an app id (as text) to an app record.
Parsing uses Spark's permissive JSON reader, so every decision stays inside
the JVM:

* a field whose JSON type does not fit (text in an int field, a fraction,
  an overflow) becomes null, and the rest of the record survives;
* a number or object in a text field keeps its JSON text (``1.50`` gives
  ``"1.5"``);
* field names are case-sensitive, unknown fields are ignored;
* a page holding any scalar record, a top-level array, truncated text, text
  after the object or a leading byte-order mark yields a null map and so no records;
* repeated keys are all kept, in page order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.schema import APP_RECORD_SCHEMA

# JSON white space, as the JSON grammar defines it.
_JSON_WS = "[ \\t\\n\\r]*"

# Bodies that end a fetch run: empty object, empty array, null, false, the
# number zero in any spelling, or the empty string.
_TERMINAL_JSON = (
    "^" + _JSON_WS + "(\\{" + _JSON_WS + "\\}|\\[" + _JSON_WS + "\\]|null|false|\"\"|"
    "-?0(\\.0+)?([eE][+-]?[0-9]+)?)" + _JSON_WS + "$"
)


def keyed_map_type(record_schema: T.StructType = APP_RECORD_SCHEMA) -> T.MapType:
    return T.MapType(T.StringType(), record_schema, True)


def parse_keyed_json(payload: Column | str, record_schema: T.StructType = APP_RECORD_SCHEMA) -> Column:
    """Parse a page into ``map<key, record>``; unusable pages give null.

    Pass a narrower ``record_schema`` when only a few fields are needed:
    Spark cannot prune JSON fields through a map and an explode.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    # As the first of exactly two items, the page must be one whole JSON value.
    pages = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(keyed_map_type(record_schema)))
    return F.transform(F.array(pages), lambda items: F.when(F.size(items) == 2, items[0]))[0]


def explode_records(
    df: DataFrame,
    payload: str = "payload",
    record_schema: T.StructType = APP_RECORD_SCHEMA,
    keep: list[str] | None = None,
    parsed: str | None = None,
) -> DataFrame:
    """One row per map entry: the kept columns, ``position`` (0-based order
    in the page), ``map_key`` and ``record``.  Null and empty maps give no
    rows; a null record gives one row whose record is null.

    ``parsed`` names a column that already holds the parsed page, so a job
    that also inspects the parsed map parses each page only once."""
    keep = [c for c in df.columns if c not in (payload, parsed)] if keep is None else keep
    page = F.col(parsed) if parsed else parse_keyed_json(F.col(payload), record_schema)
    return df.select(*keep, F.posexplode(page).alias("position", "map_key", "record"))


def is_valid_json(text: Column) -> Column:
    """True when the whole text is exactly one JSON value (strict: no single
    quotes, no trailing text, no byte-order mark)."""
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(",0]")),
        T.ArrayType(T.StringType()),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.coalesce(F.size(wrapped) == 2, F.lit(False))


def starts_as_object(text: Column) -> Column:
    return F.coalesce(text.rlike("^" + _JSON_WS + "\\{"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (repeated keys allowed)."""
    return is_valid_json(text) & starts_as_object(text)


def is_terminal_body(body: Column) -> Column:
    """True for a body that ends a fetch run cleanly: empty text, or JSON
    that is an empty object, empty array, null, false, zero or ``""``."""
    return (body == "") | body.rlike(_TERMINAL_JSON)


def is_empty_object(text: Column) -> Column:
    return F.coalesce(text.rlike("^" + _JSON_WS + "\\{" + _JSON_WS + "\\}" + _JSON_WS + "$"), F.lit(False))


def void_reason(payload: Column, parsed: Column) -> Column:
    """Why a page yields no records, or null when it yields some or is ``{}``.

    ``unparseable``: not valid JSON (a leading byte-order mark counts);
    ``not_object``: valid JSON but not an object;
    ``scalar_value``: an object with a value that is neither object nor null.
    """
    return (
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(is_empty_object(payload), F.lit(None).cast("string"))
        .when(~is_valid_json(payload), F.lit("unparseable"))
        .when(~starts_as_object(payload), F.lit("not_object"))
        .otherwise(F.lit("scalar_value"))
    )
