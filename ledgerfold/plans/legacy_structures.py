"""Offices, names, share structures, resolutions and restrictions of legacy corporations.

Each attribute row of a corporation was started by one event and may have been
ended by another. The structure now is what no event has ended; the structure of
an event is what that event started.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.tables import Tables

OFFICES = {"RG": "registeredOffice", "RC": "recordsOffice", "FO": "businessOffice"}
NAMES = {"CO": "company", "NB": "numbered", "AS": "assumed", "TR": "translation"}


def _named(codes: dict[str, str], code: Column) -> Column:
    """The name of a code; unknown codes stay as they are."""
    return F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in codes.items() for x in pair)), code), code)


def _office(o: Column) -> Column:
    return F.struct(o["office_id"].alias("id"), _named(OFFICES, o["office_typ_cd"]).alias("office_type"),
                    o["mailing_addr"].alias("mailing_address"), o["delivery_addr"].alias("delivery_address"))


def _name(n: Column) -> Column:
    return F.struct(n["corp_name_id"].alias("id"), _named(NAMES, n["corp_name_typ_cd"]).alias("name_type"), n["corp_nme"].alias("name"))


def _share_class(c: Column) -> Column:
    """The stored indicator says 'N' where the number of shares is limited."""
    def series(s: Column) -> Column:
        limited = s["max_share_ind"] == "N"
        return F.struct(s["series_id"].alias("id"), s["series_nme"].alias("name"), limited.alias("has_maximum"),
                        F.when(limited, s["share_quantity"]).alias("max_shares"), (s["spec_right_ind"] == "Y").alias("has_special_rights"))

    limited, par = c["max_share_ind"] == "N", c["par_value_ind"] == "Y"
    return F.struct(
        c["share_class_id"].alias("id"), c["class_nme"].alias("name"), limited.alias("has_maximum"), F.when(limited, c["share_quantity"]).alias("max_shares"),
        par.alias("has_par_value"), F.when(par, c["par_value_amt"]).alias("par_value"), F.when(par, c["currency_typ_cd"]).alias("currency"),
        (c["spec_rights_ind"] == "Y").alias("has_special_rights"), F.transform(c["series"], series).alias("series"))


def _resolution(r: Column) -> Column:
    return F.struct(r["resolution_id"].alias("id"), r["resolution_dt"].cast("date").alias("resolution_date"))


def _restriction(r: Column) -> Column:
    return F.struct(r["restriction_id"].alias("id"), (r["restriction_ind"] == "Y").alias("restricted"))


LISTS: dict[str, Callable[[Column], Column]] = {
    "offices": _office, "names": _name, "share_classes": _share_class, "resolutions": _resolution, "restrictions": _restriction,
}


def structures_now(corporations: DataFrame) -> DataFrame:
    """Each corporation's rows that no event has ended, by id; read from the row itself, without a shuffle."""
    def open_rows(name: str) -> Column:
        return F.array_sort(F.transform(F.filter(name, lambda x: x["end_event_id"].isNull()), LISTS[name]))
    return corporations.select(F.trim("corp_num").alias("corp_num"), F.lit(None).cast("bigint").alias("event_id"), *(open_rows(n).alias(n) for n in LISTS))


def structures_by_event(corporations: DataFrame) -> DataFrame:
    """What each event started. Rows are dealt to events once, so a long history costs no more than its length."""
    def started(name: str) -> DataFrame:
        item = F.explode(name).alias("x")
        rows = corporations.select(F.trim("corp_num").alias("corp_num"), item).where("x.start_event_id is not null")
        types = {n: structures_now(corporations).schema[n].dataType.elementType for n in LISTS}
        return rows.select("corp_num", F.col("x.start_event_id").alias("event_id"),
                           *((LISTS[n](F.col("x")) if n == name else F.lit(None).cast(types[n])).alias(n) for n in LISTS))

    first, *others = map(started, LISTS)
    for other in others:
        first = first.union(other)
    return first.groupBy("corp_num", "event_id").agg(*(F.array_sort(F.collect_list(n)).alias(n) for n in LISTS))


def legacy_structures(corporations: DataFrame) -> DataFrame:
    """Structures of every corporation now (event_id null) and as started by each of its events."""
    return structures_now(corporations).unionByName(structures_by_event(corporations))


def run_legacy_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices, names, share classes, resolutions and restrictions of all legacy corporations."""
    return legacy_structures(Tables(spark, data_dir).legacy_corporations)
