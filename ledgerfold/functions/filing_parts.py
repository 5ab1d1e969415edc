"""Typed structs for the repeated parts of filing bodies: addresses, parties, offices, share classes.

Arrays inside one body are mapped element by element with ``transform``;
nothing is exploded or shuffled, because every list belongs to one filing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.functions.json_body import get_array, get_bool, get_int, get_object, get_str, get_text
from ledgerfold.functions.names import party_name_key


def address(a: Column) -> Column:
    return F.struct(
        get_str(a, "$.streetAddress").alias("street"),
        get_str(a, "$.streetAddressAdditional").alias("street_additional"),
        get_str(a, "$.addressCity").alias("city"),
        get_str(a, "$.addressRegion").alias("region"),
        get_str(a, "$.addressCountry").alias("country"),
        get_str(a, "$.postalCode").alias("postal_code"),
        get_str(a, "$.deliveryInstructions").alias("delivery_instructions"),
    )


def party(p: Column) -> Column:
    """One party element: officer, its roles and both addresses."""
    roles = F.transform(F.coalesce(get_array(p, "$.roles"), F.array().cast("array<variant>")),
                        lambda r: get_str(r, "$.roleType"))
    first, middle = get_str(p, "$.officer.firstName"), get_str(p, "$.officer.middleInitial")
    last, org = get_str(p, "$.officer.lastName"), get_str(p, "$.officer.organizationName")
    return F.struct(
        get_int(p, "$.officer.id").alias("officer_id"),
        get_text(p, "$.officer.id").alias("officer_ref"),
        get_str(p, "$.officer.partyType").alias("party_type"),
        first.alias("first_name"), middle.alias("middle_initial"), last.alias("last_name"),
        org.alias("organization_name"), get_str(p, "$.officer.email").alias("email"),
        party_name_key(first, middle, last, org).alias("name_key"),
        roles.alias("roles"),
        address(F.variant_get(p, "$.deliveryAddress", "variant")).alias("delivery_address"),
        address(F.variant_get(p, "$.mailingAddress", "variant")).alias("mailing_address"),
    )


def parties(v: Column, path: str) -> Column:
    """Parties listed at ``path`` as ARRAY<STRUCT> (empty when absent)."""
    return F.transform(F.coalesce(get_array(v, path), F.array().cast("array<variant>")), party)


def offices(v: Column, path: str) -> Column:
    """Office addresses at ``path`` as ARRAY<STRUCT<office_type, address_type, ...address>>."""
    entries = F.map_entries(F.coalesce(get_object(v, path), F.create_map().cast("map<string,variant>")))

    def office_addresses(e: Column) -> Column:
        return F.array(*[
            F.struct(e["key"].alias("office_type"), F.lit(kind).alias("address_type"),
                     address(F.variant_get(e["value"], f"$.{kind}Address", "variant")).alias("address"),
                     F.variant_get(e["value"], f"$.{kind}Address", "variant").isNotNull().alias("present"))
            for kind in ("mailing", "delivery")])

    flat = F.flatten(F.transform(entries, office_addresses))
    return F.filter(flat, lambda x: x["present"])


def share_classes(v: Column, path: str) -> Column:
    """Share classes (with their series) at ``path`` as ARRAY<STRUCT>."""
    def series(s: Column) -> Column:
        return F.struct(get_str(s, "$.name").alias("name"), get_int(s, "$.priority").alias("priority"),
                        get_bool(s, "$.hasMaximumShares").alias("max_share_flag"),
                        F.try_variant_get(s, "$.maxNumberOfShares", "bigint").alias("max_shares"),
                        get_bool(s, "$.hasRightsOrRestrictions").alias("special_rights_flag"))

    def share_class(c: Column) -> Column:
        return F.struct(
            get_str(c, "$.name").alias("name"), get_int(c, "$.priority").alias("priority"),
            get_bool(c, "$.hasMaximumShares").alias("max_share_flag"),
            F.try_variant_get(c, "$.maxNumberOfShares", "bigint").alias("max_shares"),
            get_bool(c, "$.hasParValue").alias("par_value_flag"),
            F.try_variant_get(c, "$.parValue", "double").alias("par_value"),
            get_str(c, "$.currency").alias("currency"),
            get_bool(c, "$.hasRightsOrRestrictions").alias("special_rights_flag"),
            F.transform(F.coalesce(get_array(c, "$.series"), F.array().cast("array<variant>")), series).alias("series"))

    return F.transform(F.coalesce(get_array(v, path), F.array().cast("array<variant>")), share_class)


def name_translations(v: Column, path: str) -> Column:
    """Translations at ``path``: (id, upper-cased name) pairs."""
    return F.transform(F.coalesce(get_array(v, path), F.array().cast("array<variant>")),
                       lambda t: F.struct(get_int(t, "$.id").alias("id"), F.upper(get_str(t, "$.name")).alias("name")))
