"""Match scored records against the product catalogue.

A product matches a record if either of its two flags equals the record's and its risk is at
most the record's risk propensity. Risks are compared as floats, and a comparison with
null or NaN is false.

Advice depends only on a record's profile: its two flags and its risk rounded down to the nearest
product risk. It is therefore computed once per profile and joined back to the records. Counts use
cumulative sums over the products, which avoids generating record-product pairs.
"""

import itertools
import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.features import FLAG_COLUMNS
from riskdesk.functions.values import literal_array, zero_if_null
from riskdesk.operators.running import (
    preceding_max,
    running_sum,
    with_bucket_index,
    with_running_aggregates,
)
from riskdesk.operators.skew import BROADCAST_ROWS, get_salt_bucket_count, salted_join
from riskdesk.workspace import materialize, create_small_dataframe

# Catalogues of up to MAX_BROADCAST_PRODUCTS are collected to the driver. The lookup table for all
# profiles is broadcast to avoid shuffling records if it holds at most MAX_BROADCAST_ENTRIES counts
# or products. Above either limit, the executors compute it for the profiles present in the data.
MAX_BROADCAST_PRODUCTS = BROADCAST_ROWS
MAX_BROADCAST_ENTRIES = 1 << 19

# A prediction row with its advice.
ADVICE_SCHEMA = (
    "id long, risk_propensity float, income_investment int, accumulation_investment int, "
    "financial_status float, product_count long, product_ids array<long>"
)

OFFER_SCHEMA = schemas.select_fields(
    schemas.PRODUCTS, "product_id", "income", "accumulation", "risk"
)

_PROFILE_SCHEMA = "_profile int, income_investment int, accumulation_investment int, risk_propensity float"


def count_matching_flags(product: Column) -> Column:
    """Count how many of a product's two flags equal the record's."""
    income_matches = product["income"] == F.col("income_investment")
    accumulation_matches = product["accumulation"] == F.col("accumulation_investment")
    return zero_if_null(income_matches.cast("int")) + zero_if_null(
        accumulation_matches.cast("int")
    )


def _is_within_risk_tolerance(product: Column) -> Column:
    return (product["risk"] <= F.col("risk_propensity")) & ~F.isnan("risk_propensity")


class _ProfileIndex:
    """Assigns an integer id to every profile that a collected catalogue can distinguish.

    Each of the three axes holds the distinct product values, indexed from 1.
    Index 0 represents any other flag value, or a risk below that of every product.
    """

    def __init__(self, spark: SparkSession, offers: pa.Table) -> None:
        self._spark, self.offers = spark, offers
        # Adding 0 normalizes -0.0 to 0.0.
        self._columns = [
            offers["income"],
            offers["accumulation"],
            pc.add(offers["risk"], 0),
        ]
        self._axes = [column.unique().drop_null().sort() for column in self._columns]
        self._shape = [len(axis) + 1 for axis in self._axes]
        self.count = math.prod(self._shape)
        self.listed_products = self.count * len(offers)

    def with_number(self, records: DataFrame, risk_col: str) -> DataFrame:
        """Add each record's profile id as ``_profile``."""
        *flag_axes, (risk_levels, risk_axis_size) = zip(self._literals, self._shape)
        flag_index = F.lit(0)
        for flag, (values, axis_size) in zip(FLAG_COLUMNS, flag_axes):
            flag_index = flag_index * axis_size + zero_if_null(
                F.array_position(values, F.col(flag))
            )
        bucketed = with_bucket_index(
            records, _nan_to_null(risk_col), risk_levels, risk_axis_size - 1, "_profile"
        )
        return bucketed.withColumn(
            "_profile", (flag_index * risk_axis_size + F.col("_profile")).cast("int")
        )

    @cached_property
    def _literals(self) -> list[Column]:
        return [F.lit(axis.to_numpy()) for axis in self._axes]

    @cached_property
    def menus(self) -> DataFrame:
        """Lookup table of the matching ``products`` for each profile."""
        axes = ([None, *axis.to_pylist()] for axis in self._axes)
        rows = [
            (profile_id, *profile)
            for profile_id, profile in enumerate(itertools.product(*axes))
        ]
        matching_products = F.filter(
            literal_array(self.offers.to_pylist(), OFFER_SCHEMA),
            lambda product: (count_matching_flags(product) > 0)
            & _is_within_risk_tolerance(product),
        )
        return create_small_dataframe(self._spark, rows, _PROFILE_SCHEMA).withColumn(
            "products", matching_products
        )

    @cached_property
    def counts(self) -> DataFrame:
        """Lookup table of each profile's product ``_count``, by inclusion-exclusion on the flags."""
        indices = [
            pc.index_in(column, axis).fill_null(-1).to_numpy() + 1
            for column, axis in zip(self._columns, self._axes)
        ]
        offer_counts = np.zeros(self._shape, np.int64)
        np.add.at(offer_counts, tuple(indices), 1)
        offer_counts = offer_counts.cumsum(axis=2)
        match_counts = np.zeros(self._shape, np.int64)
        match_counts[1:] += offer_counts[1:].sum(axis=1, keepdims=True)
        match_counts[:, 1:] += offer_counts[:, 1:].sum(axis=0, keepdims=True)
        match_counts[1:, 1:] -= offer_counts[1:, 1:]
        profile_ids = np.arange(self.count, dtype=np.int32)
        table = pa.table({"_profile": profile_ids, "_count": match_counts.ravel()})
        return self._spark.createDataFrame(table)


def _nan_to_null(risk_col: str) -> Column:
    """Replace NaN with null, since Spark would sort NaN above every product risk."""
    return F.when(~F.isnan(risk_col), F.col(risk_col))


def _explode_flag_join_keys(income: Column, accumulation: Column) -> Column:
    """Explode to one row per flag, with a join key that encodes both the flag and its value."""
    return F.explode(
        F.array(income.cast("long") * 2, accumulation.cast("long") * 2 + 1)
    )


def _join_offers(records: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per record and matching ``product``, for a catalogue of any size.

    An OR condition on the flags would need a nested loop join. Instead, both sides are exploded
    by flag and equi-joined, and pairs that match on both flags are deduplicated by keeping the
    income match. Flags have low cardinality, so the join is also salted to avoid skew.
    """
    product = F.col("product")
    num_buckets = get_salt_bucket_count(records.sparkSession)
    keyed_records = records.withColumn(
        "_need", _explode_flag_join_keys(*map(F.col, FLAG_COLUMNS))
    )
    keyed_records = keyed_records.withColumn(
        "_lane", F.pmod(F.hash(*records.columns), F.lit(num_buckets))
    )
    keyed_offers = (
        offers.select(F.struct(*OFFER_SCHEMA.names).alias("product"))
        .withColumn(
            "_need", _explode_flag_join_keys(product["income"], product["accumulation"])
        )
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
    )
    income_matches = F.coalesce(
        product["income"] == F.col("income_investment"), F.lit(False)
    )
    is_first_match = (F.col("_need") % 2 == 0) | ~income_matches
    pairs = keyed_records.join(keyed_offers, ["_need", "_lane"]).filter(
        is_first_match & _is_within_risk_tolerance(product)
    )
    return pairs.select(*records.columns, product)


def _count_matching_products(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each profile's ``_count`` from running counts per flag and per pair of flags."""

    def stack_signed_keys(income_col: str, accumulation_col: str) -> Column:
        return F.expr(
            f"""stack(3, 'income ' || {income_col}, 1, 'accumulation ' || {accumulation_col}, 1,
                                   {income_col} || ' and ' || {accumulation_col}, -1) AS (need, sign)"""
        )

    offer_keys = offers.select(
        "risk", stack_signed_keys("income", "accumulation")
    ).dropna()
    profile_keys = profiles.select(
        "_profile",
        F.col("risk_propensity").alias("risk"),
        stack_signed_keys(*FLAG_COLUMNS),
    )
    combined = (
        offer_keys.groupBy("need", "risk")
        .count()
        .unionByName(profile_keys, allowMissingColumns=True)
    )
    order = ["risk", "_profile"]
    running_counts = with_running_aggregates(
        materialize(combined), "need", order, n=running_sum("count")
    )
    total = zero_if_null(F.sum(F.col("sign") * F.col("n"))).alias("_count")
    return (
        running_counts.filter(F.col("_profile").isNotNull())
        .groupBy("_profile")
        .agg(total)
    )


def _collect_matching_products(profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate each profile's matching products into a ``products`` array."""
    return (
        _join_offers(profiles, offers)
        .unionByName(profiles, allowMissingColumns=True)
        .groupBy("_profile", *FLAG_COLUMNS)
        .agg(F.collect_list("product").alias("products"))
    )


class Catalogue:
    """The products available for recommendation, as structs of id, flags and risk.

    Input records must have both flag columns and a float risk column. They are
    evaluated only once, regardless of catalogue size.
    """

    def __init__(
        self, products: DataFrame, broadcast_limit: int = MAX_BROADCAST_PRODUCTS
    ) -> None:
        self._offers = products.to(OFFER_SCHEMA).filter(
            "risk IS NOT NULL AND NOT isnan(risk)"
        )
        head = self._offers.limit(broadcast_limit + 1).toArrow()
        is_small = head.num_rows <= broadcast_limit
        self._profiles = (
            _ProfileIndex(products.sparkSession, head) if is_small else None
        )

    def is_known_to_equal(self, other: "Catalogue") -> bool:
        """Return whether both catalogues were small enough to collect and hold the same products."""
        index = self._profiles
        other_index = other._profiles
        return (
            index is not None
            and other_index is not None
            and index.offers.equals(other_index.offers)
        )

    @property
    def _has_short_menus(self) -> bool:
        return (
            self._profiles is not None
            and self._profiles.listed_products <= MAX_BROADCAST_ENTRIES
        )

    def with_summaries(
        self, records: DataFrame, risk_col: str = "risk_propensity", **summaries: Column
    ) -> DataFrame:
        """Add columns that summarize each record's matching products.

        A summary expression may reference the two flags and ``products``, an unordered array
        of the matching products. It is evaluated once per profile.
        """
        columns = [
            "_profile",
            *(summary.alias(name) for name, summary in summaries.items()),
        ]
        if self._has_short_menus:
            return self._by_broadcast(
                records, risk_col, self._profiles.menus.select(columns)
            )
        return self._by_join(
            records,
            risk_col,
            lambda *dfs: _collect_matching_products(*dfs).select(columns),
        )

    def matches(self, records: DataFrame) -> DataFrame:
        """Return one row per record and matching ``product``."""
        if not self._has_short_menus:
            return _join_offers(records, self._offers)
        with_products = self.with_summaries(records, products=F.col("products"))
        return with_products.select(
            *records.columns, F.explode("products").alias("product")
        )

    def with_count(
        self,
        records: DataFrame,
        risk_col: str = "risk_propensity",
        output_col: str = "product_count",
    ) -> DataFrame:
        """Add the number of matching products for each record."""
        if self._profiles is not None and self._profiles.count <= MAX_BROADCAST_ENTRIES:
            with_counts = self._by_broadcast(records, risk_col, self._profiles.counts)
        else:
            with_counts = self._by_join(records, risk_col, _count_matching_products)
        return with_counts.withColumnRenamed("_count", output_col)

    def advise(self, records: DataFrame) -> DataFrame:
        """Add the stored advice columns, ``product_ids`` and ``product_count``."""
        return self.with_summaries(
            records,
            product_count=F.size("products").cast("long"),
            product_ids=F.sort_array("products.product_id"),
        )

    def _by_broadcast(
        self, records: DataFrame, risk_col: str, lookup: DataFrame
    ) -> DataFrame:
        keyed_records = self._profiles.with_number(records, risk_col)
        return keyed_records.join(F.broadcast(lookup), "_profile", "left").drop(
            "_profile"
        )

    def _by_join(
        self,
        records: DataFrame,
        risk_col: str,
        build_lookup: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Round risks down to product risks with a sort, then join a per-profile lookup table."""
        risk_levels = self._offers.selectExpr(
            "risk AS _risk", "risk AS _offered"
        ).distinct()
        indexed_records = records.withColumns(
            {"_risk": _nan_to_null(risk_col), "_row": F.monotonically_increasing_id()}
        )
        combined = materialize(
            indexed_records.unionByName(risk_levels, allowMissingColumns=True)
        )
        rounded = with_running_aggregates(
            combined, None, ["_risk", "_row"], _level=preceding_max("_offered")
        )
        profile_key = F.struct(*FLAG_COLUMNS, "_level").cast("string").alias("_profile")
        keyed_records = materialize(
            rounded.filter("_row IS NOT NULL").select(
                *records.columns, "_row", "_level", profile_key
            )
        )
        profiles = keyed_records.select(
            "_profile", *FLAG_COLUMNS, F.col("_level").alias("risk_propensity")
        )
        lookup = build_lookup(profiles.distinct(), self._offers)
        joined = salted_join(keyed_records, lookup, "_profile", "left", salt_by="_row")
        return joined.drop("_profile", "_row", "_level")


def make_catalogue_loader(products: Callable[[], DataFrame]) -> Callable[[], Catalogue]:
    """Return a loader that reuses the cached catalogue if its products are known to be unchanged."""
    cached = None

    def load_catalogue() -> Catalogue:
        nonlocal cached
        latest = Catalogue(products())
        if cached is None or not latest.is_known_to_equal(cached):
            cached = latest
        return cached

    return load_catalogue
