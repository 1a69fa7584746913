"""Batch jobs that score records and publish a new version of ``needs``."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.features import is_scorable, advice_flag_columns
from riskdesk.model.registry import LIVE
from riskdesk.operators.advice import ADVICE_SCHEMA
from riskdesk.operators.messages import (
    INVALID_MESSAGE_SCHEMA,
    select_invalid_messages,
    parse_messages,
    drop_request_payloads,
)
from riskdesk.operators.outcomes import admit_messages, classify_outcome
from riskdesk.operators.quota import (
    DEFAULT_QUOTA,
    apply_quota,
    aggregate_client_demand,
    filter_admitted,
)
from riskdesk.operators.records import apply_sparse_updates
from riskdesk.operators.scoring import (
    UNSCORABLE_SCHEMA,
    compute_score_columns,
    rescore,
    scorable,
    select_unscorable,
)
from riskdesk.operators.sieve import split_by_bloom_filter
from riskdesk.operators.skew import salted_join
from riskdesk.operators.throughput import describe_throughput
from riskdesk.sinks.tables import VersionedTable
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import run_concurrently, get_job_folder, materialize

log = logging.getLogger(__name__)


def serve_requests_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    model: str = LIVE,
    models_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the serving logic as a batch over the stored messages and return each message's outcome.

    Writes ``needs``, ``advice``, ``invalid_messages`` and ``unscorable_records`` under
    ``output``; ``needs`` gains a boolean ``requested`` column. The job is idempotent
    because the output tables depend only on the inputs.
    """
    tables = TableReader(spark, data_dir, models_dir)
    folder = get_job_folder(spark, output)
    tables.check("notifications", "needs")
    parsed_df = parse_messages(tables.read_spread("notifications"))
    network, catalogue, messages_df = run_concurrently(
        spark,
        lambda: tables.model(model),
        tables.catalogue,
        lambda: materialize(drop_request_payloads(parsed_df)),
    )

    def publish(name: str, schema: str, df: DataFrame) -> DataFrame:
        return VersionedTable(folder / name, schema).publish(df)

    decisions_df = admit_messages(
        messages_df.select("msg_offset", "id", "client_id"), quota
    )
    requested_ids_df = (
        filter_admitted(decisions_df)
        .select("id")
        .distinct()
        .withColumn("requested", F.lit(True))
    )
    flagged_df = (
        tables.read("needs")
        .join(requested_ids_df, "id", "left")
        .fillna(False, ["requested"])
    )
    rescored_df = rescore(flagged_df, network, only=F.col("requested"))
    published_df = publish(
        "needs", f"{schemas.NEEDS.toDDL()}, requested boolean", rescored_df
    )

    requested_df = published_df.filter("requested").withColumns(advice_flag_columns())
    new_advice_df = catalogue.advise(scorable(requested_df))
    advice_df, unscorable_df, _ = run_concurrently(
        spark,
        lambda: publish("advice", ADVICE_SCHEMA, new_advice_df),
        lambda: publish(
            "unscorable_records", UNSCORABLE_SCHEMA, select_unscorable(requested_df)
        ),
        lambda: publish(
            "invalid_messages",
            INVALID_MESSAGE_SCHEMA,
            select_invalid_messages(messages_df),
        ),
    )

    result_columns = [*schemas.SCORE_COLUMNS, "product_count"]
    results_df = advice_df.select(
        "id", F.lit(True).alias("scorable"), *result_columns
    ).unionByName(
        unscorable_df.select("id", F.lit(False).alias("scorable")),
        allowMissingColumns=True,
    )
    joined_df = salted_join(
        decisions_df,
        results_df,
        "id",
        "left",
        salt_by="msg_offset",
        sample_from=messages_df,
    )
    return joined_df.select(
        "msg_offset",
        "id",
        "client_id",
        classify_outcome().alias("outcome"),
        *(
            F.when(F.col("admitted"), F.col(name)).alias(name)
            for name in result_columns
        ),
    )


def rescore_needs_table(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = LIVE,
    models_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rescore every record, e.g. after a model release, and return the published table.

    Writes ``needs`` and ``unscorable_records`` under ``output``. Unscorable records keep
    their existing values. Scores are computed within each row, so no join is needed.
    """
    start_time = time.monotonic()
    tables = TableReader(spark, data_dir, models_dir)
    folder = get_job_folder(spark, output)
    tables.check("needs")
    rescored_df = rescore(tables.read_spread("needs"), tables.model(model))
    quarantine = VersionedTable(folder / "unscorable_records", UNSCORABLE_SCHEMA)
    quarantine.publish(select_unscorable(tables.read("needs")))
    published_df = VersionedTable(folder / "needs", schemas.NEEDS).publish(rescored_df)
    log.info(
        "rescoring: %s",
        describe_throughput(published_df.count(), time.monotonic() - start_time),
    )
    return published_df


def catch_up_missed_inserts(
    spark: SparkSession,
    data_dir: str,
    *,
    quota: int = DEFAULT_QUOTA,
    model: str = LIVE,
    models_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Process records missing from the notification feed and return each record's outcome.

    Records are admitted in ascending id order against the quota left after their client's requests.
    Writes ``needs`` under ``output``.
    """
    tables = TableReader(spark, data_dir, models_dir)
    tables.check("needs")
    needs_df = tables.read("needs")
    score_columns = compute_score_columns(tables.model(model))
    with tables.bounded_tasks("needs"):
        requests_df = materialize(
            tables.requests().select("id", "client_id"), compact=True
        )
        # Anti-join on ids only to avoid shuffling full records that already have a notification.
        notified_ids_df = requests_df.select("id").distinct()
        missed_ids_df = materialize(
            needs_df.select("id").join(notified_ids_df, "id", "left_anti")
        )
        candidates_df, _ = split_by_bloom_filter(needs_df, missed_ids_df)
        is_missed = F.col("id").eqNullSafe(F.col("missed_id"))
        missed_df = materialize(
            candidates_df.join(missed_ids_df.toDF("missed_id"), is_missed, "left_semi")
        )
    quota_usage_df = requests_df.groupBy("client_id").agg(F.count("*").alias("used"))
    decisions_df = apply_quota(
        missed_df,
        quota,
        aggregate_client_demand(missed_df, quota_usage_df, order="id"),
        order="id",
    )

    is_scored = F.col("outcome") == "scored"
    results_df = materialize(
        decisions_df.withColumn("scorable", is_scorable())
        .withColumn("outcome", classify_outcome())
        .withColumns(
            {name: F.when(is_scored, value) for name, value in score_columns.items()}
        )
        .select("id", "client_id", "outcome", *score_columns)
    )
    needs_table = VersionedTable(get_job_folder(spark, output) / "needs", schemas.NEEDS)
    needs_table.publish(apply_sparse_updates(needs_df, results_df.filter(is_scored)))
    return results_df
