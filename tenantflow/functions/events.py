"""Reading logged JSON event bodies with Spark's VARIANT type.

A body is well formed when it parses as one JSON object. Known text fields
are read as text (NULL when absent); ``duration_seconds`` only when it is a
JSON number, so ``"12.5"`` as text gives NULL; ``event_time`` is ISO text in
UTC without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantflow.functions.columns import parse_utc_text

#: Text fields of a logged event body.
TEXT_FIELDS = ("event_id", "run_id", "tenant_id", "event_type", "component", "details", "status", "message")

_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parsed_body(body: str | Column) -> Column:
    """The body as a VARIANT; NULL when it is not one whole JSON value.

    The parser stops at the end of the first value. Text behind it can't stand
    inside an array or an object as well, so the body must parse there too.
    """
    b = F.col(body) if isinstance(body, str) else body
    whole = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"x":'), b, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(b))


def is_object(v: Column) -> Column:
    """True when the parsed body is one JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def text_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def number_field(v: Column, name: str) -> Column:
    """A JSON number as DOUBLE; NULL when absent, null or of another JSON type."""
    raw = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(raw).rlike(_NUMERIC), F.try_variant_get(v, f"$.{name}", "double"))


def event_columns(v: Column) -> list[Column]:
    """The ten typed event columns of a parsed body."""
    return [
        *[text_field(v, f).alias(f) for f in TEXT_FIELDS],
        number_field(v, "duration_seconds").alias("duration_seconds"),
        parse_utc_text(text_field(v, "event_time")).alias("event_time"),
    ]
