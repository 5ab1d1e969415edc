"""Loading the industry classification from its published CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRUCTURE_CSV_SCHEMA = ("level int, hierarchical_structure string, code string, class_title string, "
                        "superscript string, class_definition string")
ELEMENT_CSV_SCHEMA = "level int, code string, class_title string, element_type_label string, element_description string"

# Element labels of the published files and the element types they become.
ELEMENT_TYPES = {
    "All examples": "ALL_EXAMPLES",
    "Illustrative example(s)": "ILLUSTRATIVE_EXAMPLES",
    "Inclusion(s)": "INCLUSIONS",
    "Exclusion(s)": "EXCLUSIONS",
}


def _uuid_from(*cols) -> F.Column:
    h = F.sha2(F.concat_ws("|", *cols), 256)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def load_industry_codes(spark: SparkSession, structures_csv: str, elements_csv: str, year: int = 2022,
                        version: int = 1, encoding: str = "UTF-8") -> DataFrame:
    """Classes with their elements: year and version stamped, a stable key per class, labels mapped
    to element types. Both files have a header row and may hold quoted multi-line text."""
    def read(path: str, schema: str) -> DataFrame:
        return (spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("encoding", encoding).option("escape", '"').csv(path))

    labels = F.create_map(*[x for k, v in ELEMENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    elements = (read(elements_csv, ELEMENT_CSV_SCHEMA)
                .select("level", "code", F.struct(
                    F.xxhash64(F.lit(year), F.lit(version), "code", "element_type_label", "element_description")
                    .alias("id"), F.col("code"),
                    F.try_element_at(labels, F.col("element_type_label")).alias("element_type"),
                    F.col("element_description")).alias("e"))
                .groupBy("level", "code").agg(F.array_sort(F.collect_list("e")).alias("elements")))
    structures = read(structures_csv, STRUCTURE_CSV_SCHEMA)
    return (structures.join(elements, ["level", "code"], "left").select(
        F.xxhash64(F.lit(year), F.lit(version), "level", "code").alias("id"),
        _uuid_from(F.lit(str(year)), F.lit(str(version)), F.col("level").cast("string"), F.col("code"))
        .alias("naics_key"),
        "level", "code", F.lit(year).alias("year"), F.lit(version).alias("version"), "class_title", "class_definition",
        F.coalesce("elements", F.array().cast(elements.schema["elements"].dataType)).alias("elements")))
