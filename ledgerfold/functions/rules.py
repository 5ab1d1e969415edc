"""Registry rule tables that results must agree with, written out as literal rows.

Each table is small and fixed, so jobs turn it into a tiny DataFrame (or a
literal map) that Spark broadcasts by its known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fee code per legal filing and legal type: (filing, title, legal type, fee code).
# Court orders, registrar's orders and notations carry NOFEE for every business.
FEE_CODES = (
    ("affidavit", "Affidavit", "CP", "AFDVT"),
    ("alteration", "Notice of Alteration Filing", "BC", "ALTER"),
    ("alteration", "Notice of Alteration Filing", "BEN", "ALTER"),
    ("annualReport", "Annual Report Filing", "CP", "OTANN"),
    ("annualReport", "Annual Report Filing", "BEN", "BCANN"),
    ("changeOfAddress", "Change of Address Filing", "CP", "OTADD"),
    ("changeOfAddress", "Change of Address Filing", "BEN", "BCADD"),
    ("changeOfDirectors", "Change of Directors Filing", "CP", "OTCDR"),
    ("changeOfDirectors", "Change of Directors Filing", "BEN", "BCCDR"),
    ("correction", "Correction", "BEN", "CRCTN"),
    ("correction", "Correction", "CP", "CRCTN"),
    ("dissolution", "Voluntary dissolution", "CP", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "BC", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "BEN", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "ULC", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "CC", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "LLC", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "SP", "DIS_VOL"),
    ("dissolution", "Voluntary dissolution", "GP", "DIS_VOL"),
    ("incorporationApplication", "Incorporation Application", "BEN", "BCINC"),
    ("incorporationApplication", "Incorporation Application", "BC", "BCINC"),
    ("incorporationApplication", "Incorporation Application", "ULC", "BCINC"),
    ("incorporationApplication", "Incorporation Application", "CC", "BCINC"),
    ("incorporationApplication", "Incorporation Application", "CP", "OTINC"),
    ("registration", "Registration", "SP", "FRREG"),
    ("registration", "Registration", "GP", "FRREG"),
    ("conversion", "Conversion Ledger", "SP", "FMCONV"),
    ("conversion", "Conversion Ledger", "GP", "FMCONV"),
    ("specialResolution", "Special Resolution", "CP", "SPRLN"),
    ("transition", "Transition", "BC", "TRANS"),
    ("transition", "Transition", "BEN", "TRANS"),
    ("changeOfRegistration", "Change of Registration", "SP", "FMCHANGE"),
    ("changeOfRegistration", "Change of Registration", "GP", "FMCHANGE"),
)

# Director changes that only rename or re-address directors are free: (legal type, fee code).
FREE_DIRECTOR_CHANGE_CODES = (("CP", "OTFDR"), ("BEN", "BCFDR"))

NO_FEE_FILINGS = ("courtOrder", "registrarsNotation", "registrarsOrder")

# Titles of legal filings without a fee code.
EXTRA_TITLES = (
    ("changeOfName", "Change of Name Filing"),
    ("courtOrder", "Court Order"),
    ("registrarsNotation", "Registrars Notation"),
    ("registrarsOrder", "Registrars Order"),
)

# Display name of each filing type, and of those whose name depends on the legal type.
DISPLAY_NAMES = (
    ("alteration", "Alteration"),
    ("annualReport", "Annual Report"),
    ("changeOfAddress", "Address Change"),
    ("changeOfDirectors", "Director Change"),
    ("changeOfName", "Legal Name Change"),
    ("correction", "Correction"),
    ("courtOrder", "Court Order"),
    ("dissolution", "Voluntary Dissolution"),
    ("registrarsNotation", "Registrar's Notation"),
    ("registrarsOrder", "Registrar's Order"),
    ("specialResolution", "Special Resolution"),
    ("transition", "Transition Application"),
)
DISPLAY_NAMES_BY_LEGAL_TYPE = (
    ("changeOfRegistration", "SP", "Change of Proprietor Registration"),
    ("changeOfRegistration", "GP", "Change of Partnership Registration"),
    ("conversion", "BEN", "Conversion"),
    ("conversion", "SP", "Record Conversion"),
    ("conversion", "GP", "Record Conversion"),
    ("incorporationApplication", "BC", "Incorporation Application"),
    ("incorporationApplication", "BEN", "BC Benefit Company Incorporation Application"),
    ("incorporationApplication", "CP", "Incorporation Application"),
    ("registration", "SP", "BC Sole Proprietorship Registration"),
    ("registration", "GP", "BC General Partnership Registration"),
)

# Documents that a completed filing section yields besides its own copy: (section, legal types, documents).
SECTION_DOCUMENTS = (
    ("alteration", ("BC", "BEN"), ("noticeOfArticles",)),
    ("changeOfAddress", ("BEN",), ("noticeOfArticles",)),
    ("changeOfDirectors", ("BEN",), ("noticeOfArticles",)),
    ("changeOfName", ("BEN",), ("noticeOfArticles",)),
    ("changeOfRegistration", ("SP", "GP"), ("amendedRegistrationStatement",)),
    ("correction", ("CP", "BEN"), ("noticeOfArticles",)),
    ("dissolution", ("CP",), ("certificateOfDissolution", "affidavit")),
    ("dissolution", ("BC", "BEN", "CC", "ULC", "LLC", "SP", "GP"), ("certificateOfDissolution",)),
    ("incorporationApplication", ("CP",), ("certificate", "certifiedRules", "certifiedMemorandum")),
    ("incorporationApplication", ("BC", "BEN"), ("noticeOfArticles", "certificate")),
    ("transition", ("BC", "BEN"), ("noticeOfArticles",)),
)

# Legacy registry filing type code per registry filing and legacy corporation type:
# (filing, corporation type, code). CP = cooperative, BEN = benefit company,
# BC = BC company, ULC = unlimited liability company, CC = community contribution company.
LEGACY_FILING_CODES = (
    ("annualReport", "CP", "OTANN"), ("annualReport", "BEN", "ANNBC"), ("annualReport", "BC", "ANNBC"),
    ("annualReport", "ULC", "ANNBC"), ("annualReport", "CC", "ANNBC"),
    ("changeOfDirectors", "CP", "OTCDR"), ("changeOfDirectors", "BEN", "NOCDR"), ("changeOfDirectors", "BC", "NOCDR"),
    ("changeOfDirectors", "ULC", "NOCDR"), ("changeOfDirectors", "CC", "NOCDR"),
    ("changeOfAddress", "CP", "OTADD"), ("changeOfAddress", "BEN", "NOCAD"), ("changeOfAddress", "BC", "NOCAD"),
    ("changeOfAddress", "ULC", "NOCAD"), ("changeOfAddress", "CC", "NOCAD"),
    ("incorporationApplication", "CP", "OTINC"), ("incorporationApplication", "BEN", "BEINC"),
    ("incorporationApplication", "BC", "ICORP"), ("incorporationApplication", "ULC", "ICORU"),
    ("incorporationApplication", "CC", "ICORC"),
    ("conversion", "BC", "CONVL"), ("conversion", "ULC", "CONVL"), ("conversion", "CC", "CONVL"),
    ("alteration", "BEN", "NOALR"), ("alteration", "BC", "NOALA"), ("alteration", "ULC", "NOALA"),
    ("alteration", "CC", "NOALA"),
    ("correction", "BEN", "CRBIN"),
    ("specialResolution", "CP", "OTSPE"),
    ("amalgamationApplication", "CP", "OTAMA"),
    ("dissolved", "CP", "OTDIS"),
    ("amendedAGM", "CP", "OTCGM"),
    ("voluntaryDissolution", "CP", "OTVDS"),
    ("dissolution", "CP", "OTVDS"), ("dissolution", "BEN", "ADVD2"), ("dissolution", "BC", "ADVD2"),
    ("dissolution", "ULC", "ADVD2"), ("dissolution", "CC", "ADVD2"),
    ("changeOfName", "CP", "OTNCN"),
    ("restorationApplication", "CP", "OTRES"),
    ("amendedAnnualReport", "CP", "OTAMR"),
    ("amendedChangeOfDirectors", "CP", "OTADR"),
    ("voluntaryLiquidation", "CP", "OTVLQ"),
    ("appointReceiver", "CP", "OTNRC"),
    ("continuedOut", "CP", "OTCON"),
    ("transition", "BC", "TRANS"),
    ("registrarsNotation", "BC", "REGSN"),
    ("registrarsOrder", "BC", "REGSO"),
    ("courtOrder", "BC", "COURT"),
)

# Firm filing codes used by the legacy registry for sole proprietorships and partnerships.
LEGACY_FIRM_CODES = (
    ("FRREG", "registration"),
    ("FRCHG", "changeOfRegistration"),
    ("FRCCH", "changeOfRegistration"),
    ("FRMEM", "changeOfRegistration"),
)

# Registrars of companies and their terms (local wall-clock bounds; the last term is open).
REGISTRARS = (
    ("RON TOWNSHEND", "Registrar of Companies", "1970-01-01 00:00:00", "2012-05-31 23:59:59"),
    ("ANGELO COCCO", "A/Registrar of Companies", "2012-06-01 00:00:00", "2012-07-12 23:59:59"),
    ("CAROL PREST", "Registrar of Companies", "2012-07-13 00:00:00", "2022-05-31 23:59:59"),
    ("KAINE SPARKS", "Registrar of Companies", "2022-06-01 00:00:00", None),
)


def fee_code_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(FEE_CODES), "filing string, title string, legal_type string, fee_code string")


def title_table(spark: SparkSession) -> DataFrame:
    rows = {(f, t) for f, t, _, _ in FEE_CODES} | set(EXTRA_TITLES)
    return spark.createDataFrame(sorted(rows), "filing string, title string")


def legacy_code_table(spark: SparkSession) -> DataFrame:
    corp = [(f, c, code) for f, c, code in LEGACY_FILING_CODES]
    return spark.createDataFrame(corp, "filing string, corp_type string, code string")


def registrar_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(REGISTRARS), "name string, title string, start_text string, end_text string") \
        .selectExpr("name", "title", "CAST(start_text AS TIMESTAMP_NTZ) AS start_local",
                    "CAST(end_text AS TIMESTAMP_NTZ) AS end_local")


# Filings each role may submit, by business state and legal type: (role, state, filing, sub type, legal types).
_CORPS = ("CP", "BC", "BEN", "CC", "ULC", "LLC")
ALLOWED_FILINGS = (
    ("staff", "ACTIVE", "alteration", None, ("BC", "BEN", "ULC")),
    ("staff", "ACTIVE", "annualReport", None, ("CP", "BEN")),
    ("staff", "ACTIVE", "changeOfAddress", None, ("CP", "BEN")),
    ("staff", "ACTIVE", "changeOfDirectors", None, ("CP", "BEN")),
    ("staff", "ACTIVE", "changeOfRegistration", None, ("SP", "GP")),
    ("staff", "ACTIVE", "conversion", None, ("SP", "GP", "BEN")),
    ("staff", "ACTIVE", "correction", None, ("CP", "BEN")),
    ("staff", "ACTIVE", "courtOrder", None, _CORPS),
    ("staff", "ACTIVE", "dissolution", None, _CORPS + ("SP", "GP")),
    ("staff", "ACTIVE", "incorporationApplication", None, ("CP", "BC", "BEN")),
    ("staff", "ACTIVE", "registration", None, ("SP", "GP")),
    ("staff", "ACTIVE", "specialResolution", None, ("CP",)),
    ("staff", "ACTIVE", "transition", None, ("BC", "BEN")),
    ("staff", "ACTIVE", "registrarsNotation", None, _CORPS),
    ("staff", "ACTIVE", "registrarsOrder", None, _CORPS),
    ("staff", "HISTORICAL", "courtOrder", None, _CORPS),
    ("staff", "HISTORICAL", "registrarsNotation", None, _CORPS),
    ("staff", "HISTORICAL", "registrarsOrder", None, _CORPS),
    ("staff", "HISTORICAL", "restoration", "fullRestoration", _CORPS),
    ("staff", "HISTORICAL", "restoration", "limitedRestoration", ("BC", "BEN", "CC", "ULC", "LLC")),
    ("user", "ACTIVE", "alteration", None, ("BC", "BEN", "ULC")),
    ("user", "ACTIVE", "annualReport", None, ("CP", "BEN")),
    ("user", "ACTIVE", "changeOfAddress", None, ("CP", "BEN")),
    ("user", "ACTIVE", "changeOfDirectors", None, ("CP", "BEN")),
    ("user", "ACTIVE", "changeOfRegistration", None, ("SP", "GP")),
    ("user", "ACTIVE", "dissolution", None, _CORPS + ("SP", "GP")),
    ("user", "ACTIVE", "incorporationApplication", None, ("CP", "BC", "BEN")),
    ("user", "ACTIVE", "registration", None, ("SP", "GP")),
    ("user", "ACTIVE", "specialResolution", None, ("CP",)),
    ("user", "ACTIVE", "transition", None, ("BC", "BEN")),
)

# Submitter roles that act as staff.
STAFF_SUBMITTER_ROLES = ("staff", "system")


def allowed_filing_table(spark: SparkSession) -> DataFrame:
    rows = [(role, state, filing, sub, lt) for role, state, filing, sub, types in ALLOWED_FILINGS for lt in types]
    return spark.createDataFrame(rows, "role string, state string, filing_type string, sub_type string, "
                                       "legal_type string")
