"""Typed reads of filing bodies.

A body is parsed once into a VARIANT with ``try_parse_json`` (malformed text
gives NULL). Typed getters return NULL for a missing path, a JSON null or a
value of the wrong JSON type, so dirty bodies never fail a job. Key order is
not kept by VARIANT; ``keys_in_text_order`` reads it from the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Legal-filing sections a body may carry under its top-level "filing" object.
KNOWN_SECTIONS = (
    "affidavit", "alteration", "annualReport", "changeOfAddress", "changeOfDirectors",
    "changeOfName", "changeOfRegistration", "conversion", "correction", "courtOrder",
    "dissolution", "incorporationApplication", "registrarsNotation", "registrarsOrder",
    "registration", "specialResolution", "transition",
)

_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_body(text: Column | str = "filing_json") -> Column:
    """VARIANT of a JSON text, NULL when absent or malformed."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BIGINT', 'OBJECT<..>', 'VOID' for null), NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def get_str(v: Column, path: str) -> Column:
    """A JSON string at ``path``, untrimmed; NULL for any other type."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_text(v: Column, path: str) -> Column:
    """Any scalar at ``path`` rendered as text (numbers and booleans too)."""
    t = json_type(v, path)
    return F.when(t.isNotNull() & (t != "VOID") & ~t.startswith("OBJECT") & ~t.startswith("ARRAY"),
                  F.try_variant_get(v, path, "string"))


def get_int(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as BIGINT; NULL for strings, decimals and the rest."""
    return F.when(json_type(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def get_bool(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def get_date(v: Column, path: str) -> Column:
    """A 'YYYY-MM-DD' string at ``path`` as a DATE; NULL when malformed or impossible."""
    s = get_str(v, path)
    return F.when(s.rlike(_DATE_PATTERN), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))))


def get_timestamp(v: Column, path: str) -> Column:
    """An ISO-8601 string at ``path`` as a UTC TIMESTAMP; NULL when unparseable."""
    return get_str(v, path).try_cast("timestamp")


def get_int_array(v: Column, path: str) -> Column:
    """A JSON array of integers at ``path`` as ARRAY<BIGINT>; an empty array stays empty."""
    t = json_type(v, path)
    as_array = F.try_variant_get(v, path, "array<bigint>")
    int_array = t.isin(*[f"ARRAY<{x}>" for x in INTEGER_TYPES])
    empty_array = F.coalesce(F.array_size(get_array(v, path)) == 0, F.lit(False))
    return F.when(int_array | empty_array, as_array)


def get_array(v: Column, path: str) -> Column:
    """A JSON array at ``path`` as ARRAY<VARIANT>; NULL for any other type.

    A cast, not a type probe: it never walks the array's elements.
    """
    return F.try_variant_get(v, path, "array<variant>")


def get_object(v: Column, path: str) -> Column:
    """A JSON object at ``path`` as MAP<STRING, VARIANT>; NULL for any other type."""
    return F.try_variant_get(v, path, "map<string,variant>")


def is_object(v: Column, path: str) -> Column:
    return get_object(v, path).isNotNull()


def is_nonempty_object(v: Column, path: str) -> Column:
    return F.coalesce(F.size(get_object(v, path)) > 0, F.lit(False))


def has_value(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not a JSON null."""
    x = F.variant_get(v, path, "variant")
    return F.coalesce(x.isNotNull() & ~F.is_variant_null(x), F.lit(False))


def keys_in_text_order(text: Column | str, json_path: str = "$.filing") -> Column:
    """Keys of the object at ``json_path`` in their order of appearance in the raw text."""
    raw = F.col(text) if isinstance(text, str) else text
    return F.json_object_keys(F.get_json_object(raw, json_path))


def sections_in_text_order(text: Column | str, v: Column) -> Column:
    """Known legal-filing sections of a body holding a non-empty object, in text order.

    The order comes from the raw text; the object test looks up each present
    key once in the parsed ``filing`` object, so sections a body does not
    carry cost nothing.
    """
    sections = get_object(v, "$.filing")

    def nonempty_known(k: Column) -> Column:
        value = F.try_variant_get(F.try_element_at(sections, k), "$", "map<string,variant>")
        return k.isin(*KNOWN_SECTIONS) & F.coalesce(F.size(value) > 0, F.lit(False))

    return F.filter(keys_in_text_order(text), nonempty_known)


def may_have_keys(text: Column | str, *keys: str) -> Column:
    """Cheap, exact pre-filter before parsing: a body can only hold one of ``keys`` as an object key
    if its raw text contains the quoted key, or a ``\\u`` escape that could spell it.

    ``contains`` compares bytes; ``instr`` would count characters, which takes several times as long.
    """
    raw = F.col(text) if isinstance(text, str) else text
    cond = raw.contains("\\u")
    for k in keys:
        cond = cond | raw.contains(f'"{k}"')
    return F.coalesce(cond, F.lit(False))
