"""Enforce a lifetime quota: admit each client's earliest requests and refuse the rest.

Requests with a null client id share one quota. Every request counts against the quota,
including duplicates and requests for records that do not exist.

Admission avoids a full sort. It counts requests per client, finds the first refused
request for the few clients that exceed their quota, and uses that as a cutoff.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.functions.values import zero_if_null
from riskdesk.operators.running import running_row_number, with_running_aggregates
from riskdesk.operators.skew import (
    collect_if_small,
    join_by_client,
    compute_salt,
    get_salt_bucket_count,
)

DEFAULT_QUOTA = 5000

# A client with more requests than this is a hot key and is never sorted in a single task.
_REQUESTS_PER_TASK = 100_000

# Merge fan-in: salt buckets merged per task, each holding at most one quota's worth of requests.
_LANES_PER_MERGE = 256

_CUTOFF_SCHEMA = pa.schema({"client_id": pa.int64(), "_first_refused": pa.int64()})


def aggregate_client_demand(
    requests: DataFrame, prior_usage: DataFrame | None = None, order: str = "msg_offset"
) -> DataFrame:
    """Return each client's ``requests`` count, ``first`` request and previously ``used`` quota.

    ``prior_usage`` has columns ``client_id`` and ``used``; its clients appear even with no requests.
    """
    df = requests.select("client_id", order, F.lit(None).cast("long").alias("used"))
    if prior_usage is not None:
        df = df.unionByName(
            prior_usage.select("client_id", "used"), allowMissingColumns=True
        )
    return df.groupBy("client_id").agg(
        F.count(order).alias("requests"),
        F.min(order).alias("first"),
        zero_if_null(F.sum("used")).alias("used"),
    )


def get_nth_request(
    requests: DataFrame, targets: DataFrame | pa.Table, order: str = "msg_offset"
) -> DataFrame:
    """Return the ``nth`` request of each client in ``targets``.

    ``targets`` is the output of ``aggregate_client_demand`` with an added ``nth`` column.

    A hot client's requests are salted into buckets, each bucket keeps its earliest ``nth`` rows,
    and the buckets are merged in stages. The target request is retained at every stage, and no
    single task processes all of a hot client's requests.
    """
    nth = F.col("nth")
    is_hot = F.col("requests") > _REQUESTS_PER_TASK

    def with_rank(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy("client_id", *salt).orderBy(order)
        return df.withColumn("_rank", F.row_number().over(window))

    clients = targets.select(["client_id", "requests", "nth", "first"])
    candidates = join_by_client(requests, clients, "inner", salt_by=order)
    candidates = candidates.filter((nth > 1) | (F.col(order) == F.col("first")))
    if (
        isinstance(targets, DataFrame)
        or pc.max(targets["requests"]).as_py() > _REQUESTS_PER_TASK
    ):
        hot_df = candidates.filter(is_hot)
        num_buckets = get_salt_bucket_count(requests.sparkSession)
        while num_buckets > 1:
            hot_df = (
                with_rank(hot_df, compute_salt(order, num_buckets))
                .filter(F.col("_rank") <= nth)
                .drop("_rank")
            )
            num_buckets //= _LANES_PER_MERGE
        candidates = candidates.filter(~is_hot).union(hot_df)
    return with_rank(candidates).filter(F.col("_rank") == nth).select(*requests.columns)


def _first_refused(
    requests: DataFrame, over_quota: DataFrame, order: str
) -> DataFrame | pa.Table:
    """Return the cutoff for each over-quota client: its ``nth`` request, the first one refused.

    Requests only need to be searched for clients that exhaust their quota within this batch.
    """
    requests = requests.select("client_id", order)
    clients = collect_if_small(over_quota)
    if clients is None:
        return get_nth_request(requests, over_quota, order).toDF(*_CUTOFF_SCHEMA.names)
    cutoffs = [clients.filter(pc.field("nth") == 1).select(["client_id", "first"])]
    if partially_admitted := clients.filter(pc.field("nth") > 1):
        cutoffs.append(get_nth_request(requests, partially_admitted, order).toArrow())
    cutoffs = [pa.table(table.columns, schema=_CUTOFF_SCHEMA) for table in cutoffs]
    return pa.concat_tables(cutoffs).combine_chunks()


def apply_quota(
    requests: DataFrame,
    quota: int = DEFAULT_QUOTA,
    demand: DataFrame | None = None,
    order: str = "msg_offset",
) -> DataFrame:
    """Add an ``admitted`` flag to requests, ordering them by the unique column ``order``.

    If clients have prior quota usage, pass the output of ``aggregate_client_demand`` as ``demand``.
    ``requests`` is read several times, so it should be materialized or cached.
    """
    if quota < 0:
        raise ValueError("a quota cannot be negative")
    if demand is None:
        demand = aggregate_client_demand(requests, order=order)
    remaining_quota = F.greatest(quota - F.col("used"), F.lit(0))
    over_quota = demand.filter(F.col("requests") > remaining_quota).withColumn(
        "nth", remaining_quota + 1
    )
    cutoffs = _first_refused(requests, over_quota, order)
    if isinstance(cutoffs, pa.Table) and not cutoffs:
        return requests.withColumn("admitted", F.lit(True))
    is_admitted = F.coalesce(F.col(order) < F.col("_first_refused"), F.lit(True))
    with_cutoffs = join_by_client(requests, cutoffs, "left", salt_by=order)
    return with_cutoffs.select(*requests.columns, is_admitted.alias("admitted"))


def filter_admitted(decided: DataFrame) -> DataFrame:
    """Return the requests admitted by ``apply_quota``."""
    return decided.filter("admitted").drop("admitted")


def number_requests(requests: DataFrame) -> DataFrame:
    """Add ``request_no``, a 1-based row number per client in arrival order."""
    return with_running_aggregates(
        requests, "client_id", ["msg_offset"], request_no=running_row_number()
    )


def number_admitted_requests(admitted: DataFrame, demand: DataFrame) -> DataFrame:
    """Add ``request_no`` to admitted requests, continuing from the quota ``used`` in ``demand``.

    The quota bounds each client's row count, so a regular window is safe from skew.
    """
    window = Window.partitionBy("client_id").orderBy(F.asc_nulls_first("msg_offset"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        admitted.withColumn("used", F.lit(1))
        .unionByName(demand.select("client_id", "used"), allowMissingColumns=True)
        .select(
            *admitted.columns,
            F.sum("used").over(running_window).cast("int").alias("request_no"),
        )
        .filter(F.col("msg_offset").isNotNull())
    )
