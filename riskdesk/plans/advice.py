"""Product recommendations for every scorable record, and catalogue coverage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import FLAG_COLUMNS
from riskdesk.functions.values import zero_if_null
from riskdesk.operators.advice import count_matching_flags
from riskdesk.operators.records import get_latest_updates
from riskdesk.operators.scoring import scorable, score
from riskdesk.sources.tables import TableReader


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scorable record to every product that suits its needs and predicted risk."""
    tables = TableReader(spark, data_dir)
    matches_df = tables.catalogue().matches(
        tables.scored().select("id", *FLAG_COLUMNS, "risk_propensity")
    )
    product_risk = F.col("product.risk").alias("product_risk")
    return matches_df.select(
        "id", "product.product_id", product_risk, "risk_propensity"
    )


def count_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suitable products per scorable record, including zero, without generating pairs."""
    tables = TableReader(spark, data_dir)
    counts_df = tables.catalogue().with_count(tables.scored())
    return counts_df.select("id", "risk_propensity", "product_count")


def top_products_per_need(
    spark: SparkSession, data_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Return each record's top suitable products, by most matching flags, then highest risk."""
    tables = TableReader(spark, data_dir)
    sort_keys = F.transform(
        "products",
        lambda product: F.struct(
            (-count_matching_flags(product)).alias("minus_flags"),
            (-product["risk"]).alias("minus_risk"),
            product["product_id"].alias("product_id"),
        ),
    )
    top_products = F.slice(F.sort_array(sort_keys), 1, top_n)
    return (
        tables.catalogue()
        .with_summaries(tables.scored(), shortlist=top_products)
        .select("id", F.posexplode("shortlist").alias("index", "pick"))
        .select(
            "id",
            (F.col("index") + 1).alias("place"),
            "pick.product_id",
            (-F.col("pick.minus_flags")).alias("flags_matched"),
            (-F.col("pick.minus_risk")).alias("product_risk"),
        )
    )


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's matching records and clients, and records with no other match.

    Records are pre-aggregated before matching against the catalogue. Records with the same
    flags and product count match the same products, and a client's matches are determined by
    its highest risk propensity for each flag combination.
    """
    tables = TableReader(spark, data_dir)
    catalogue = tables.catalogue()
    grouping_sets = [[*FLAG_COLUMNS, "product_count"], [*FLAG_COLUMNS, "client_id"]]
    grouped_df = (
        catalogue.with_count(tables.scored())
        .groupingSets(grouping_sets, *FLAG_COLUMNS, "product_count", "client_id")
        .agg(
            F.count("*").alias("size"),
            F.max("risk_propensity").alias("risk_propensity"),
        )
    )
    reach_df = (
        catalogue.matches(grouped_df)
        .groupBy("product.product_id")
        .agg(
            F.sum(F.when(F.col("product_count") > 0, F.col("size"))).alias("records"),
            F.count_distinct("client_id").alias("clients"),
            F.sum(F.when(F.col("product_count") == 1, F.col("size"))).alias(
                "only_option"
            ),
        )
    )
    total_records = scorable(tables.read("needs")).agg(F.count("*")).scalar()
    return (
        tables.read("products")
        .join(reach_df, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            *(
                zero_if_null(name).alias(name)
                for name in ("records", "clients", "only_option")
            ),
            F.try_divide(zero_if_null("records"), total_records).alias("share"),
        )
    )


def advice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unmatched records and the lowest available product risk per flag combination."""
    tables = TableReader(spark, data_dir)
    catalogue = tables.catalogue()
    is_unserved = F.col("product_count") == 0
    gaps_df = (
        catalogue.with_count(tables.scored())
        .groupBy(*FLAG_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_unserved).alias("unserved"),
            F.count_distinct(F.when(is_unserved, F.col("client_id"))).alias(
                "unserved_clients"
            ),
            F.avg(F.when(is_unserved, F.col("risk_propensity"))).alias(
                "mean_unserved_risk"
            ),
        )
    )
    unbounded_risk_df = gaps_df.withColumn(
        "any_risk", F.lit(float("inf")).cast("float")
    )
    min_risk = F.array_min("products.risk")
    return catalogue.with_summaries(
        unbounded_risk_df, "any_risk", safest_risk=min_risk
    ).drop("any_risk")


def advice_changes_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each record gains or loses if its latest update overrides the model."""
    tables = TableReader(spark, data_dir)
    catalogue = tables.catalogue()
    override_columns = (*FLAG_COLUMNS, "risk_propensity")
    updates_df = get_latest_updates(tables.read("risk_updates"))
    updated_needs_df = tables.read("needs").join(
        updates_df.select(
            "id", "update_id", F.struct(*override_columns).alias("adviser")
        ),
        "id",
    )
    product_ids = F.col("products.product_id")
    model_advice_df = catalogue.with_summaries(
        score(updated_needs_df, tables.model()), old=product_ids
    )
    comparison_df = catalogue.with_summaries(
        model_advice_df.select("id", "update_id", "old", "adviser.*"), new=product_ids
    )
    changes = F.create_map(
        F.lit("gained"),
        F.array_except("new", "old"),
        F.lit("lost"),
        F.array_except("old", "new"),
    )
    changes_df = comparison_df.select(
        "id", "update_id", F.explode(changes).alias("change", "product_ids")
    )
    return changes_df.select(
        "id", F.explode("product_ids").alias("product_id"), "change", "update_id"
    )
