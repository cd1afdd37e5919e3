"""Source validation: per table and column counts that check the promises the
jobs rely on (non-null keys, unique first columns, no exact copies) before they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perinatal.config import Config
from perinatal.plans.flowsheets import stay_measures
from perinatal.sources.schemas import PROMISED_KEYS, SCHEMAS
from perinatal.sources.tables import Sources


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct non-null values, repeated rows, first-column repeats."""
    cols = df.columns
    first = cols[0]
    whole = F.struct(*[F.col(c) for c in cols])
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(whole).alias("distinct_rows"),
        (F.count_distinct(F.col(first)) + F.max(F.col(first).isNull().cast("int"))).alias("distinct_first"),
    ]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d__{c}"))
    stats = df.agg(*aggs)
    per_col = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"), F.col(f"d__{c}").alias("distinct_values")) for c in cols]
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        F.explode(per_col).alias("c"),
        "n_rows",
        (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("n_rows") - F.coalesce(F.col("distinct_first"), F.lit(0))).alias("first_column_repeats"),
    ).select(
        "table_name",
        F.col("c.column_name").alias("column_name"),
        F.col("n_rows").cast("bigint"),
        F.col("c.nulls").cast("bigint").alias("nulls"),
        F.col("c.distinct_values").cast("bigint").alias("distinct_values"),
        F.col("repeated_rows").cast("bigint"),
        F.col("first_column_repeats").cast("bigint"),
    )


def source_profile(src: Sources, cfg: Config) -> DataFrame:
    """Profile of the twelve source tables, one row per (table, column)."""
    out = None
    for name in SCHEMAS:
        p = profile_table(name, src.table(name))
        out = p if out is None else out.unionByName(p)
    return out


def broken_key_promises(profile: DataFrame) -> DataFrame:
    """Tables promised to have a unique first column whose first column repeats."""
    unique_tables = [t for t, unique in PROMISED_KEYS.items() if unique]
    return (
        profile.where(F.col("table_name").isin(unique_tables) & (F.col("first_column_repeats") > 0))
        .select("table_name", "first_column_repeats")
        .distinct()
    )


def configured_codes(cfg: Config) -> dict[str, list]:
    """The site's codes that the jobs look for, by the source column that they occur in."""
    codes = cfg.codes
    grouped = lambda groups: [code for members in groups.values() for code in members]
    return {
        "financial_class": grouped(codes.insurance_groups),
        "race": grouped(codes.race_groups),
        "ethnicity": grouped(codes.ethnicity_groups),
        "flowsheet": stay_measures(cfg),
        "lab": [
            codes.gbs_component,
            *codes.glucose_tolerance.values(),
            *grouped(codes.lab_analytes),
            *codes.glucose_components,
            *codes.abo_components,
            *codes.rh_components,
            codes.rh_from_type_component,
        ],
        "blood_product": list(codes.blood_products.values()),
        "generic": [
            *grouped(codes.generic_classes),
            *codes.antibiotic_excluded_generics,
            *codes.anesthetic_generics,
            codes.methergine_generic,
            codes.hemabate_generic,
            codes.cytotec_generic,
            *codes.txa_generics,
        ],
        "drug_group": [*codes.antibiotic_groupers, codes.anticoagulant_grouper],
        "medication": [codes.magnesium_medication_id],
        "action": list(codes.dosing_actions),
        "concentration": list(codes.concentration_factors),
    }


def site_code_coverage(src: Sources, cfg: Config) -> DataFrame:
    """Every code that is configured or occurs, with the number of rows holding it: 0 for codes that the site never uses.

    Codes with ``configured`` 0 are in the data but in no list, so the jobs ignore them. Each table is read once.
    """
    one = lambda column: F.array(F.col(column).cast("string"))
    many = lambda column: F.array_distinct(F.col(column).cast("array<string>"))
    columns = {
        "hospital_stays": {"financial_class": one("financial_class")},
        "patients": {"race": many("race_c"), "ethnicity": one("ethnic_group_c")},
        "flowsheet_values": {"flowsheet": one("flo_meas_id")},
        "lab_results": {"lab": one("component_id")},
        "blood_units": {"blood_product": one("proc_id")},
        "medication_catalog": {"generic": one("simple_generic_c"), "drug_group": many("grouper_ids"), "medication": one("medication_id")},
        "medication_admins": {"action": one("mar_action_c"), "concentration": one("medinfo.conc_name_c")},
    }
    known = sorted({(name, str(code)) for name, codes in configured_codes(cfg).items() for code in codes})
    found = src.spark.createDataFrame(known, "code_list string, code string").select("*", F.lit(1).alias("configured"), F.lit(0).cast("bigint").alias("n_rows"))
    for table, lists in columns.items():
        tagged = F.array(*[F.struct(F.lit(name).alias("code_list"), values.alias("codes")) for name, values in lists.items()])
        held = src.table(table).select(F.inline(tagged)).select("code_list", F.explode("codes").alias("code")).where(F.col("code").isNotNull())
        found = found.unionByName(held.groupBy("code_list", "code").agg(F.lit(0).alias("configured"), F.count(F.lit(1)).alias("n_rows")))
    return found.groupBy("code_list", "code").agg(F.max("configured").alias("configured"), F.sum("n_rows").alias("n_rows"))
