"""Reports on the stored ``topic_weights`` of a saved model's documents and terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from topicloom.functions.mixtures import (
    are_valid_counts,
    dominant_topic,
    dominant_and_weakest_topics,
    is_valid_mixture,
    total_weight,
)
from topicloom.operators.ranking import prefilter_top_candidates, top_per_group
from topicloom.sources.workspace import materialize

# Weights equal to this many decimal places are tied, so floating-point error doesn't affect the ranking.
RANK_DECIMALS = 9


def get_dominant_and_weakest_topics(
    documents: DataFrame, keys: Sequence[str], n_topics: int
) -> DataFrame:
    """Return each document's dominant and weakest topics, or nulls if its weights are not a valid mixture."""
    weights = col("topic_weights")
    validated = documents.withColumn(
        "topic_weights", when(is_valid_mixture(weights, n_topics), weights)
    )
    return validated.select(
        *keys, *dominant_and_weakest_topics(weights, total_weight(weights, n_topics))
    )


def compute_topic_sizes(df: DataFrame, n_topics: int) -> DataFrame:
    """Validate the topic counts and return one summary row per topic, even for empty input.

    ``n_rows`` and ``n_bad`` count the valid and invalid rows. ``total`` sums the topic's weight over valid rows,
    ``share`` is its fraction of the overall weight, and ``n_dominant`` counts the rows where it is dominant.
    """
    weights = col("topic_weights")
    validated = df.select(
        when(are_valid_counts(weights, n_topics), weights).alias("topic_weights")
    )
    with_dominant_topic = validated.withColumn(
        "leader", when(array_max(weights) > 0, dominant_topic(weights))
    )
    summary = with_dominant_topic.agg(
        count(weights).alias("n_rows"),
        count_if(weights.isNull()).alias("n_bad"),
        array(*(zeroifnull(F.sum(weights[topic])) for topic in range(n_topics))).alias(
            "totals"
        ),
        array(*(count_if(col("leader") == topic) for topic in range(n_topics))).alias(
            "leads"
        ),
    )
    return summary.select("*", posexplode("totals").alias("topic", "total")).select(
        "topic",
        "n_rows",
        "n_bad",
        "total",
        try_divide("total", total_weight(col("totals"), n_topics)).alias("share"),
        get("leads", "topic").alias("n_dominant"),
    )


def rank_documents_by_topic(
    documents: DataFrame, key: str, n_topics: int, top_n: int = 10
) -> DataFrame:
    """Return each topic's ``top_n`` documents by normalized weight, breaking ties by ascending key."""
    weights = col("topic_weights")
    valid_df = documents.filter(is_valid_mixture(weights, n_topics)).withColumn(
        "doc_total", total_weight(weights, n_topics)
    )
    exploded = valid_df.select(
        key, "doc_total", posexplode(weights).alias("topic", "weight")
    )
    normalized = exploded.withColumn("weight", col("weight") / col("doc_total"))
    # Avoid ``round``: it converts every weight to a decimal first, which costs more than the rest of the query.
    rounded = floor(col("weight") * 10**RANK_DECIMALS + 0.5)
    return top_per_group(
        prefilter_top_candidates(normalized, "topic", key, rounded, top_n),
        ["topic"],
        [rounded.desc(), key],
        top_n,
    )


def aggregate_by_dominant_topic(
    documents: DataFrame, group_col: str, n_topics: int, top_n: int = 100
) -> DataFrame:
    """Aggregate by dominant topic within the ``top_n`` non-null groups with the most documents.

    ``group_count`` is the group's total document count. ``doc_count`` and ``mean_weight`` cover only
    the documents in which the topic is dominant.
    """
    doc_topics = get_dominant_and_weakest_topics(
        documents.filter(col(group_col).isNotNull()), [group_col], n_topics
    )
    topic_stats = materialize(
        doc_topics.groupBy(group_col, col("dominant_topic").alias("topic")).agg(
            count("*").alias("doc_count"), avg("dominant_weight").alias("mean_weight")
        )
    )
    group_counts = topic_stats.groupBy(group_col).agg(
        F.sum("doc_count").alias("group_count")
    )
    top_groups = group_counts.orderBy(desc("group_count"), group_col).limit(top_n)
    return topic_stats.filter(col("topic").isNotNull()).join(
        broadcast(top_groups), group_col
    )
