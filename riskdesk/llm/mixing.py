"""Mix data sources according to target weights, with exact word budgets.

Each source's budget consists of full epochs plus a remainder. To fill the remainder, documents are
ordered by a pseudorandom hash key and selected until their cumulative word count reaches it. The
cumulative sum is computed in two levels, across key ranges and within a range, so only the range
containing the cutoff is sorted. All other texts avoid a shuffle, regardless of source size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskdesk.functions.values import literal_array
from riskdesk.llm.frames import lookup, temp_column_names, uniform_hash
from riskdesk.operators.running import running_row_number, with_running_aggregates
from riskdesk.operators.skew import get_salt_bucket_count
from riskdesk.workspace import materialize, create_small_dataframe

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Either a mapping from source to weight (0 for unlisted sources), or a sequence of weights
# assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")


def truncate_to_words(text: Column | str, max_words: Column) -> Column:
    """Truncate the text after its first ``max_words`` words."""
    max_words = max_words.cast("int")
    segments = F.split(
        text,
        F.lit(f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
        max_words + 1,
    )
    return F.array_join(F.slice(segments, 1, max_words), "")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to (doc_id, text, source) rows.

    A budget of ``volume`` times the total word count is allocated to the sources by weight. Each
    ``target`` is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources. ``taken`` is the number of words sampled from the row across all epochs.
    Per source, it sums to the rounded target.

    Null is treated as its own source, and null text has size 0. Duplicate rows are each counted.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError(
            "the volume must not be negative, and max_epochs must be positive"
        )
    sort_key = uniform_hash(F.lit(seed), "doc_id", "text")
    key_range = F.floor(sort_key * get_salt_bucket_count(docs.sparkSession))
    total_words = F.sum(word_count("text")).alias("words")
    ranges = materialize(
        docs.groupBy("source", key_range.alias("range")).agg(total_words)
    )
    cutoffs = materialize(
        _compute_source_cutoffs(
            ranges, _compute_source_targets(ranges, weights, volume, max_epochs)
        )
    )

    plan_col, offset_col = temp_column_names(docs, "plan", "side")
    plan = F.col(plan_col)
    range_offset = F.col(offset_col)
    size = F.col("size")
    joined = lookup(
        docs, F.col("source"), cutoffs, plan_col, salt_by="doc_id"
    ).withColumns(
        {
            offset_col: F.coalesce(key_range - plan["cut_range"], F.lit(1)),
            "size": word_count("text"),
        }
    )

    def with_allocation(df: DataFrame, extra_words: Column) -> DataFrame:
        source_columns = {name: plan[name] for name in ("source_size", "target")}
        return df.withColumns(
            source_columns | {"taken": plan["epochs"] * size + extra_words}
        )

    source_window = Window.partitionBy("source").orderBy(sort_key, "doc_id")
    preceding_words = (
        F.sum(size).over(source_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    boundary_words = F.least(size, F.greatest(plan["left"] - preceding_words, F.lit(0)))
    non_boundary = with_allocation(
        joined.filter(range_offset != 0), F.when(range_offset < 0, size).otherwise(0)
    )
    return non_boundary.union(
        with_allocation(joined.filter(range_offset == 0), boundary_words)
    ).drop(plan_col, offset_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture described by ``plan_mixture``, with the same columns as ``docs``.

    A document appears once for each epoch that samples it. At most one row per source is
    truncated to meet the word budget exactly, and its ``n_chars`` is updated if that column
    exists. Documents with no words contribute nothing to a budget and are dropped.
    """
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mixture(
        packed, weights, volume=volume, max_epochs=max_epochs, seed=seed
    )
    size = F.col("size")
    remaining_words = F.col("left")
    remaining_by_epoch = F.when(
        F.col("taken") > 0, F.sequence(F.col("taken"), F.lit(1), -size)
    )
    exploded = planned.select(
        "row", "size", F.explode(remaining_by_epoch).alias("left")
    )
    truncated_text = truncate_to_words("row.text", remaining_words)
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        length = F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", length)
    row = F.when(remaining_words < size, truncated_row).otherwise(F.col("row"))
    return exploded.select(row.alias("row")).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be a weight, and none may be negative")
    if isinstance(weights, Mapping):
        pairs = list(zip(weights, values))
        weights_df = create_small_dataframe(
            sources.sparkSession, pairs, "source string, weight double"
        )
        sources = lookup(
            sources, F.col("source"), weights_df, "given", salt_by="source"
        )
        weight = F.coalesce("given.weight", F.lit(0.0))
    else:
        sources = sources.withColumn("is_null", F.isnull("source"))
        sources = with_running_aggregates(
            sources, None, ["is_null", "source"], number=running_row_number()
        )
        weight_index = ((F.col("number") - 1) % len(values)).cast("int")
        weight = F.get(literal_array(values, DoubleType()), weight_index)
    return sources.select("source", "source_size", weight.alias("weight"))


def _compute_source_targets(
    ranges: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size and target word count by water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(_with_weights(sizes, weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (volume * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_source_cutoffs(ranges: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full epochs, cutoff key range and remaining word budget in that range."""
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    budgets = targets.select(
        "source",
        "source_size",
        "target",
        F.call_function("div", budget, size).alias("epochs"),
        (budget % size).alias("rest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    )
    range_bounds = ranges.select(
        F.col("source").alias("of_source"),
        F.col("range").alias("cut_range"),
        (cumulative_words - F.col("words")).alias("start"),
        cumulative_words.alias("end"),
    )
    remainder = F.col("rest")
    join_condition = [
        F.col("source").eqNullSafe(F.col("of_source")),
        F.col("start") <= remainder,
        remainder < F.col("end"),
    ]
    remaining_words = (remainder - F.col("start")).alias("left")
    return budgets.join(range_bounds, join_condition, "left").select(
        *budgets.columns[:-1], "cut_range", remaining_words
    )
