"""Standardize city names so that regional reports aggregate correctly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import (
    normalize_alphanumeric,
    single_deletion_variants,
    tidy,
)
from tillstar.operators.joins import skew_join
from tillstar.session import checkpoint
from tillstar.sources.declared import CUSTOMERS, SELLERS
from tillstar.sources.raw import RawTables

ZIPS_PER_AREA = 100
# A name that occurs more than once is treated as a typo only if the correction is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 3


def city_spelling_cleanup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Map each raw customer and seller ``city`` and ``state`` to a canonical city and state.

    Case, accents, spacing and a trailing state code are ignored. A missing state is inferred from the zip prefix.
    A rare name is a typo of a common one if they are one edit apart and in the same state and zip area;
    similar names elsewhere are not merged. The canonical name is the most frequent spelling, in lower case.
    ``correction`` is none, format or typo. Join the result on ``city`` and ``state``, null-safe for ``state``.
    """
    spellings = checkpoint(_get_city_spellings(RawTables.open(spark, raw_dir)))
    area_states = _mode_by_group(spellings, ["area"], "clean_state").toDF(
        "area", "area_state"
    )
    imputed_state = F.coalesce("clean_state", "area_state", F.lit(""))
    imputed_df = checkpoint(
        skew_join(spellings, area_states, "area").withColumn(
            "clean_state", imputed_state
        )
    )
    corrected_df = skew_join(
        imputed_df, _find_typo_corrections(imputed_df), ["clean_state", "name"]
    ).withColumn("name", F.coalesce("meant", "name"))
    clean_names = _mode_by_group(
        imputed_df, ["clean_state", "name"], "tidy"
    ).withColumnRenamed("tidy", "clean_city")
    clean_state = F.nullif("clean_state", F.lit(""))
    is_unchanged = (F.col("city") == F.col("clean_city")) & F.col("state").eqNullSafe(
        clean_state
    )
    return skew_join(corrected_df, clean_names, ["clean_state", "name"]).select(
        "city",
        "state",
        "clean_city",
        clean_state.alias("clean_state"),
        F.when(F.col("meant").isNotNull(), "typo")
        .when(is_unchanged, "none")
        .otherwise("format")
        .alias("correction"),
        "customer_rows",
        "seller_rows",
    )


def _get_city_spellings(raw: RawTables) -> DataFrame:
    """Return one row per raw city and state, with its median zip ``area`` and a normalized ``name`` for matching."""
    addresses = (
        raw[CUSTOMERS]
        .select(
            "customer_city", "customer_state", "customer_zip_code_prefix", F.lit(True)
        )
        .union(
            raw[SELLERS].select(
                "seller_city", "seller_state", "seller_zip_code_prefix", F.lit(False)
            )
        )
        .toDF("city", "state", "zip", "is_customer")
    )
    # Repair values split at the wrong hyphen: city 'ralu' and state 'sul-ZL' should be 'ralu-sul' and 'ZL'.
    full_city = F.concat_ws(
        "-", "city", F.nullif(F.regexp_extract("state", "(.*)-", 1), F.lit(""))
    )
    state_suffix_pattern = r"\s*([,/(]|\s-)\s*\p{L}{2}\)?\z"
    return (
        addresses.dropna(subset="city")
        .groupBy("city", "state")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_customer").alias("customer_rows"),
            F.count_if(~F.col("is_customer")).alias("seller_rows"),
            F.percentile_approx(
                F.floor(F.col("zip").try_cast("int") / ZIPS_PER_AREA), 0.5
            ).alias("area"),
        )
        .withColumn(
            "clean_state",
            F.nullif(F.upper(F.trim(F.substring_index("state", "-", -1))), F.lit("")),
        )
        .withColumn("tidy", F.regexp_replace(tidy(full_city), state_suffix_pattern, ""))
        .withColumn("name", normalize_alphanumeric(F.col("tidy")))
    )


def _find_typo_corrections(spellings: DataFrame) -> DataFrame:
    """Map each misspelled name to its correction in the ``meant`` column, using symmetric delete matching.

    Names one edit apart share a single-deletion variant. Each name is compared only with the most frequent
    name for each of its variants in the same or an adjacent zip area, which avoids pairwise comparison.
    """
    name_counts = spellings.groupBy("clean_state", "name").agg(
        F.sum("rows").alias("rows"),
        F.max(F.struct(F.col("area").isNotNull(), "rows", "area")).area.alias("area"),
    )
    variants = name_counts.withColumn(
        "form", F.explode(single_deletion_variants(F.col("name")))
    )
    rank_key = F.struct("rows", F.length("name").alias("length"), "name")
    blocking_keys = ["clean_state", "area", "form"]
    top_candidates = (
        variants.withColumn(
            "area", F.explode(F.sequence(F.col("area") - 1, F.col("area") + 1))
        )
        .groupBy(*blocking_keys)
        .agg(F.max(rank_key).alias("winner"))
    )
    is_rare = (F.col("rows") == 1) | (
        F.col("rows") * TYPO_FREQUENCY_RATIO <= F.col("winner.rows")
    )
    typos = checkpoint(
        skew_join(variants, top_candidates, blocking_keys, "inner")
        .filter((F.col("winner.name") != F.col("name")) & is_rare)
        .groupBy("clean_state", "name")
        .agg(F.max("winner")["name"].alias("meant"))
    )
    misspelled_names = typos.select("clean_state", F.col("name").alias("meant"))
    return skew_join(typos, misspelled_names, ["clean_state", "meant"], "left_anti")


def _mode_by_group(
    spellings: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    value_counts = (
        spellings.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.sum("rows").alias("rows"))
    )
    return value_counts.groupBy(*group_cols).agg(
        F.max(F.struct("rows", value_col))[value_col].alias(value_col)
    )
