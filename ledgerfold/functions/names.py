"""Name handling: party name keys, role labels and user display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return F.coalesce(c.rlike(r"^\s*$"), F.lit(True))


def person_key(first: Column, middle: Column, last: Column) -> Column:
    """Trimmed upper-case first, middle and last names joined by one space, blanks skipped."""
    parts = F.array(F.upper(F.trim(first)), F.upper(F.trim(middle)), F.upper(F.trim(last)))
    kept = F.filter(parts, lambda p: p.isNotNull() & (p != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def party_name_key(first: Column, middle: Column, last: Column, organization: Column) -> Column:
    """Key used to match a party by name: the organisation name if any, else the person's names."""
    return F.when(~is_blank(organization), F.upper(F.trim(organization))).otherwise(person_key(first, middle, last))


def role_label(role: Column) -> Column:
    """'completing_party' -> 'Completing Party'."""
    return F.initcap(F.regexp_replace(role, "_", " "))


def user_display_name(username: Column, firstname: Column, lastname: Column) -> Column:
    """First and last name when either is a non-empty string; else the username without
    its directory prefix or suffix; services-card ('bcsc') usernames are hidden."""
    names = F.filter(F.array(firstname, lastname), lambda p: p.isNotNull() & (p != ""))
    from_names = F.trim(F.array_join(names, " "))
    from_username = (
        F.when(username.startswith("idir"), username.substr(F.lit(6), F.length(username)))
        .when(username.endswith("idir"), username.substr(F.lit(1), F.length(username) - 5))
        .when(username.startswith("bcsc"), F.lit(None))
        .otherwise(F.when(username != "", username))
    )
    return F.when(F.size(names) > 0, from_names).otherwise(from_username)
