"""Encodings of the customer summary for segmentation and the spend model.

Everything here is computed over all customers with aggregations whose
results are one row (statistics) or one row per category level (levels);
per-customer work is a map over the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import sanitize_feature_name
from encore.operators.running import ranked_running_sum
from encore.plans.features import _SUMMARY_CTE, CATEGORY_COLUMNS, NUMERIC_COLUMNS

_COL_INDEX = {c: i for i, c in enumerate(CATEGORY_COLUMNS)}


def standardize(df: DataFrame, columns: list[str], key: str = "customer_id") -> DataFrame:
    """Replace each column by (x − mean) / population std; 0 where the std is 0.

    The statistics are one row, broadcast to every customer.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns],
    )
    z = [
        F.when(F.col(f"_s_{c}") == 0, F.lit(0.0))
        .otherwise((F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .alias(c)
        for c in columns
    ]
    return df.crossJoin(F.broadcast(stats)).select(key, *z)


def customer_standardized(summary: DataFrame) -> DataFrame:
    return standardize(summary, NUMERIC_COLUMNS)


def category_cells(summary: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Long form ``customer_id, column, level`` (null kept as a level)."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns]))
    return summary.select("customer_id", cells.alias("_c")).select("customer_id", "_c.column", "_c.level")


def customer_one_hot(summary: DataFrame) -> DataFrame:
    """The one-hot view: each customer's level in each category column."""
    return category_cells(summary)


def first_levels(summary: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column, first`` = the smallest non-null level of each column (one row per column)."""
    return (
        category_cells(summary, columns)
        .filter(F.col("level").isNotNull())
        .groupBy("column")
        .agg(F.min("level").alias("first"))
    )


def customer_dummies(summary: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Dummy cells with the first level of each column dropped; null gives no cell."""
    cells = category_cells(summary, columns).filter(F.col("level").isNotNull())
    kept = cells.join(F.broadcast(first_levels(summary, columns)), "column", "inner").filter(
        F.col("level") != F.col("first")
    )
    return kept.select(
        "customer_id", "column", sanitize_feature_name(F.concat(F.col("column"), F.lit("_"), F.col("level"))).alias("feature")
    )


def category_levels(summary: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct levels per column with their position in the customer vector.

    Order: the numeric columns first, then per column its levels in
    ascending binary order and a null level last when present. Returns
    ``position int, column, level, feature``.
    """
    index = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(_COL_INDEX[c]))])
    levels = category_cells(summary, columns).select("column", "level").distinct()
    levels = levels.withColumn("_ci", index[F.col("column")]).withColumn("_null", F.col("level").isNull().cast("int"))
    ranked = ranked_running_sum(
        levels.withColumn("_one", F.lit(1)),
        [F.col("_ci").asc(), F.col("_null").asc(), F.col("level").asc()],
        "_one",
        position="_p",
        cumulative="_c",
        total=None,
    )
    name = F.concat(F.col("column"), F.lit("_"), F.coalesce(F.col("level"), F.lit("None")))
    return ranked.select(
        (F.col("_p") - 1 + F.lit(len(NUMERIC_COLUMNS))).cast("int").alias("position"), "column", "level",
        name.alias("feature"),
    )


def segmentation_feature_names(summary: DataFrame) -> DataFrame:
    spark = summary.sparkSession
    numeric = spark.createDataFrame([(i, c) for i, c in enumerate(NUMERIC_COLUMNS)], "position int, feature string")
    return numeric.unionByName(category_levels(summary).select("position", "feature"))


# -- SQL checks -----------------------------------------------------------------

#: Z-scores of the nine numeric customer features.
CUSTOMER_STANDARDIZED_SQL = "WITH " + _SUMMARY_CTE + """,
st AS (SELECT """ + ", ".join(f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in NUMERIC_COLUMNS) + """ FROM summary)
SELECT customer_id, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in NUMERIC_COLUMNS
) + "\nFROM summary, st"

_CELLS_SQL = " UNION ALL ".join(
    f"SELECT customer_id, '{c}' AS \"column\", {c} AS level FROM summary" for c in CATEGORY_COLUMNS
)

#: One-hot view: one row per customer and category column.
CUSTOMER_ONE_HOT_SQL = "WITH " + _SUMMARY_CTE + ",\ncells AS (" + _CELLS_SQL + ")\nSELECT * FROM cells"

#: Dummy cells, first level dropped.
CUSTOMER_DUMMIES_SQL = "WITH " + _SUMMARY_CTE + ",\ncells AS (" + _CELLS_SQL + """),
fl AS (SELECT "column", MIN(level) AS first FROM cells WHERE level IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c."column", replace(replace(replace(c."column" || '_' || c.level, '[', '_'), ']', '_'), '<', '_') AS feature
FROM cells c JOIN fl USING ("column") WHERE c.level IS NOT NULL AND c.level <> fl.first"""

#: Ordered feature names of the customer vector.
SEGMENTATION_FEATURE_NAMES_SQL = "WITH " + _SUMMARY_CTE + ",\ncells AS (" + _CELLS_SQL + """),
ci AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORY_COLUMNS)) + """) v("column", idx)),
lv AS (SELECT DISTINCT "column", level FROM cells),
o AS (SELECT lv."column" || '_' || COALESCE(lv.level, 'None') AS feature,
             ROW_NUMBER() OVER (ORDER BY ci.idx, lv.level IS NULL, lv.level) AS rn
      FROM lv JOIN ci USING ("column"))
SELECT * FROM (VALUES """ + ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_COLUMNS)) + """) n(position, feature)
UNION ALL SELECT CAST(rn + """ + str(len(NUMERIC_COLUMNS) - 1) + """ AS INTEGER), feature FROM o"""
