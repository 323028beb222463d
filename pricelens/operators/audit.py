"""Data quality checks for the store: rule violations, price outliers and run summaries."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.money import prices_differ
from pricelens.operators.catalog import build_name_index
from pricelens.operators.history import build_product_timeline
from pricelens.operators.skew import salted_join
from pricelens.operators.timeline import previous_row, running_sum
from pricelens.schemas import PRICES

# The account under which production loads run.
PRODUCTION_USER = "pi"

RULES = (
    "repeated_row",
    "unknown_product",
    "unknown_run",
    "no_change",
    "out_of_order",
    "not_positive",
    "sale_not_lower",
    "no_history",
    "unknown_first_run",
    "shadowed_name",
    "unknown_watch",
)


def offending_rows(
    runs: DataFrame, products: DataFrame, history: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per stored record and violated ``rule``, with a ``violations`` count."""
    duplicates = (
        history.groupBy(*history.columns)
        .agg((F.count("*") - 1).alias("violations"))
        .filter(F.col("violations") > 0)
        .withColumn("rule", F.lit("repeated_row"))
    )
    unmatched_watchlist = (
        watchlist.groupBy(*watchlist.columns)
        .agg(F.count("*").alias("violations"))
        .join(products.select("name").distinct(), "name", "left_anti")
        .withColumn("rule", F.lit("unknown_watch"))
    )
    return _union_by_name(
        duplicates,
        _find_history_violations(runs, products, history),
        _find_product_violations(runs, products, history),
        unmatched_watchlist,
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per rule, including rules with no violations."""
    totals = (
        F.coalesce(
            F.sum(F.when(F.col("rule") == rule, F.col("violations"))), F.lit(0)
        ).alias(rule)
        for rule in RULES
    )
    return violations.agg(*totals).unpivot([], list(RULES), "rule", "violations")


def run_summary(
    runs: DataFrame,
    products: DataFrame,
    history: DataFrame,
    production_user: str = PRODUCTION_USER,
) -> DataFrame:
    """Summarize the products and history rows each run added, including runs that added none."""
    new_product_counts = products.groupBy(F.col("first_run_id").alias("run_id")).agg(
        F.count("*").alias("new_products")
    )
    history_stats = (
        history.drop("price")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("history_rows"),
            F.count_distinct("product_id").alias("products_touched"),
            F.count("sale_price").alias("sale_rows"),
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
        )
    )
    return (
        runs.withColumn("production", F.col("username") == production_user)
        .join(new_product_counts, "run_id", "left")
        .join(history_stats, "run_id", "left")
        .fillna(0, ["new_products", "history_rows", "products_touched", "sale_rows"])
    )


def run_totals(runs: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Return per-table row counts and price sums for every run ID in the store."""
    run_references = _union_by_name(
        runs.select("run_id", F.lit(1).alias("in_runs")),
        products.select(
            F.col("first_run_id").alias("run_id"), F.lit(1).alias("in_products")
        ),
        history.select("run_id", F.lit(1).alias("in_history"), *PRICES),
    )
    return run_references.groupBy("run_id").agg(
        F.count("in_runs").alias("run_rows"),
        F.count("in_products").alias("product_rows"),
        F.count("in_history").alias("history_rows"),
        F.sum("price").alias("price_sum"),
        F.sum("sale_price").alias("sale_sum"),
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts for each column."""
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a row count and order-independent checksum to detect lost, added or modified rows."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*df.columns, *(F.isnull(column) for column in df.columns))
    return df.agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    )


def most_repriced_products(
    history: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return products with at least ``1 / share_denominator`` of history rows, by exact count."""
    return (
        history.groupBy("product_id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", history.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") * share_denominator >= F.col("total_rows"))
    )


def price_outliers(history: DataFrame, factor: int = 5) -> DataFrame:
    """Return rows with a list price at least ``factor`` times above or below the product median."""
    timeline = build_product_timeline(history.drop("sale_price"))
    price_counts = (
        timeline.rows.filter(F.col("price") > 0).groupBy("product_id", "price").count()
    )
    cumulative_counts = timeline.derive(
        price_counts, ["product_id"], ["price"]
    ).compute(up_to=running_sum("count"), from_here=running_sum("count", ahead=True))
    # The lower median is the lowest price with no more rows above it than at or below it.
    medians = (
        cumulative_counts.rows.filter(
            F.col("from_here") - F.col("count") <= F.col("up_to")
        )
        .groupBy("product_id")
        .agg(F.min("price").alias("median_price"))
    )
    outlier_type = F.when(
        F.col("price") >= factor * F.col("median_price"), "high"
    ).when(factor * F.col("price") <= F.col("median_price"), "low")
    return (
        timeline.join(medians)
        .filter(outlier_type.isNotNull())
        .rows.select(
            "run_id",
            "seq",
            "product_id",
            "observed_at",
            "price",
            "median_price",
            outlier_type.alias("kind"),
        )
    )


def _find_history_violations(
    runs: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    enriched_history = (
        build_product_timeline(history)
        .compute(before=previous_row("run_id", *PRICES))
        .join(products.select("product_id", F.lit(True).alias("has_product")), "left")
        .rows
    )
    orphans = salted_join(
        history, runs.select("run_id"), ["run_id"], "left_anti"
    ).distinct()
    violations = _evaluate_rules(
        enriched_history,
        history.columns,
        unknown_product=F.col("has_product").isNull(),
        no_change=F.col("before").isNotNull() & ~prices_differ("before"),
        out_of_order=F.col("run_id") < F.col("before.run_id"),
        not_positive=F.least(*PRICES) <= 0,
        sale_not_lower=F.col("sale_price") >= F.col("price"),
    )
    return violations.union(
        _evaluate_rules(orphans, history.columns, unknown_run=F.lit(True))
    )


def _find_product_violations(
    runs: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    name_index = build_name_index(products).withColumnRenamed(
        "product_id", "answering_id"
    )
    ids_with_history = history.select(
        "product_id", F.lit(True).alias("has_history")
    ).distinct()
    run_ids = runs.select(F.col("run_id").alias("first_run_id"))
    orphans = salted_join(products, run_ids, ["first_run_id"], "left_anti")
    violations = _evaluate_rules(
        salted_join(products, name_index, ["name"]).join(
            ids_with_history, "product_id", "left"
        ),
        products.columns,
        no_history=F.col("has_history").isNull(),
        shadowed_name=F.col("product_id") < F.col("answering_id"),
    )
    return violations.union(
        _evaluate_rules(orphans, products.columns, unknown_first_run=F.lit(True))
    )


def _evaluate_rules(df: DataFrame, columns: list[str], **rules: Column) -> DataFrame:
    """Evaluate all rules in one pass and emit a row per violation."""
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    return (
        df.filter(reduce(lambda left, right: left | right, rules.values()))
        .select(*columns, F.explode(violated_rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .withColumn("violations", F.lit(1).cast("bigint"))
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
