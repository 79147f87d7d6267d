"""Column helpers for parsed JSON documents (variants)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchline.functions.text import utc_wall


def vget(doc: Column, path: str, type_: str) -> Column:
    """Field at ``path`` cast to ``type_``; NULL when absent, JSON null or of another type."""
    return F.try_variant_get(doc, path, type_)


def vraw(doc: Column, path: str) -> Column:
    """Field at ``path`` as a variant: SQL NULL when the key is absent, a variant null for JSON null."""
    return F.try_variant_get(doc, path, "variant")


def present(doc: Column, path: str) -> Column:
    """True when the key at ``path`` exists (its value may be JSON null)."""
    return vraw(doc, path).isNotNull()


def present_not_null(doc: Column, path: str) -> Column:
    """True when the key at ``path`` exists and is not JSON null."""
    v = vraw(doc, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def json_text(value: Column) -> Column:
    """A variant rendered as JSON text, NULL for absent values and JSON null."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def json_object(*pairs: tuple[str, Column]) -> Column:
    """A JSON object text with every key present; NULL values become JSON null."""
    if not pairs:
        return F.lit("{}")
    return F.to_json(
        F.struct(*[col.alias(name) for name, col in pairs]),
        {"ignoreNullFields": "false"},
    )


def epoch_to_wall_clock(seconds: Column, zone: str) -> Column:
    """Epoch seconds as a zone-less wall-clock time in ``zone``, whatever the session time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(F.timestamp_seconds(seconds)))


def digits_concat(*cols: Column) -> Column:
    """Decimal digits of the values written one after another (a composite id as text)."""
    return F.concat(*[c.cast("string") for c in cols])
