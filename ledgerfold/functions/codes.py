"""Small fixed code tables of the registry, held as literal maps.

They are a handful of entries each, so they ride along in the plan as
constants instead of a joined table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries the registry resolves: ISO-2 code, English name, ISO-3 alias.
COUNTRIES = (
    ("CA", "Canada", "CAN"),
    ("US", "United States", "USA"),
    ("GB", "United Kingdom", "GBR"),
    ("IN", "India", "IND"),
    ("CN", "China", "CHN"),
)


def _lookup(pairs: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[x for k, val in pairs.items() for x in (F.lit(k), F.lit(val))])
    return F.try_element_at(m, key)


def country_code(country: Column) -> Column:
    """ISO-2 code for free-text country (code, name or alias; trimmed, any case)."""
    pairs = {}
    for code, name, alias in COUNTRIES:
        for term in (code, name, alias):
            pairs[term.lower()] = code
    return _lookup(pairs, F.lower(F.trim(country)))


def country_name(code: Column) -> Column:
    return _lookup({c: n for c, n, _ in COUNTRIES}, code)


# Legacy identifier prefixes by legal type: companies share 'BC'.
IDENTIFIER_PREFIX = {"BC": "BC", "BEN": "BC", "ULC": "BC", "CC": "BC", "CP": "CP", "SP": "FM", "GP": "FM"}
# First number each identifier sequence hands out.
SEQUENCE_START = {"BC": 1000000, "CP": 1002395, "FM": 1000000}


def identifier_prefix(legal_type: Column) -> Column:
    return _lookup(IDENTIFIER_PREFIX, legal_type)


def literal_map(pairs: dict, key: Column) -> Column:
    return _lookup(pairs, key)
