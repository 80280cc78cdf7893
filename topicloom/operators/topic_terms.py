"""Top terms, coherence and alignment of model topics.

``models`` is a table of model, term_index, term and weights; ``documents`` have a ``text`` column, which is
tokenized with the ``pattern`` that the models were fitted with.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from topicloom.cluster import broadcast_if_small, materialize
from topicloom.functions.aggregates import total
from topicloom.functions.assignment import solve_linear_assignment
from topicloom.functions.text import ASCII_TOKEN_PATTERN, tokens
from topicloom.operators.terms import WordList
from topicloom.operators.vocabulary import explode_terms
from topicloom.settings import TOP_TERMS

# How strongly relevance discounts a term's corpus frequency: 1 - lambda in Sievert and Shirley, "LDAvis", 2014.
FREQUENCY_DISCOUNT = 0.4
_TOPIC_KEY = ["model", "topic"]


def explode_topic_weights(terms: DataFrame) -> DataFrame:
    """Explode the ``weights`` array to one row per term and topic, with columns ``topic`` and ``weight``."""
    return terms.select("*", posexplode("weights").alias("topic", "weight")).drop(
        "weights"
    )


def describe_topics(models: DataFrame, top_n: int = TOP_TERMS) -> DataFrame:
    """Return the top terms per model and topic as aligned term_indices, term_weights (probabilities) and term_words."""
    weights = explode_topic_weights(models)
    top_terms = _with_probability(_top_n_per_topic(weights, "weight", top_n), weights)
    sorted_terms = sort_array(
        collect_list(struct("rank", "term_index", "probability", "term"))
    )
    return top_terms.groupBy(*_TOPIC_KEY).agg(
        sorted_terms["term_index"].alias("term_indices"),
        sorted_terms["probability"].alias("term_weights"),
        sorted_terms["term"].alias("term_words"),
    )


def find_distinctive_terms(
    models: DataFrame,
    documents: DataFrame,
    top_n: int = TOP_TERMS,
    pattern: str = ASCII_TOKEN_PATTERN,
) -> DataFrame:
    """Find the top terms per model and topic by relevance: probability in the topic, discounted by corpus frequency."""
    occurrences = explode_terms(
        documents.select(tokens("text", pattern).alias("terms"))
    )
    matched = occurrences.join(
        broadcast_if_small(models.select("term")), "term", "left_semi"
    )
    observed_terms = materialize(
        models.join(matched.groupBy("term").agg(count("*").alias("term_count")), "term")
    )
    model_tokens = observed_terms.groupBy("model").agg(
        F.sum("term_count").alias("tokens")
    )
    # The normalizing totals are constant within a topic, so normalization can be deferred until after ranking.
    score = log("weight") - FREQUENCY_DISCOUNT * log("term_count")
    top_terms = _top_n_per_topic(
        explode_topic_weights(observed_terms).withColumn("score", score), "score", top_n
    )
    relevance = log("probability") - FREQUENCY_DISCOUNT * log(
        col("term_count") / col("tokens")
    )
    normalized = _with_probability(top_terms, explode_topic_weights(models)).join(
        model_tokens, "model"
    )
    return normalized.select(
        *_TOPIC_KEY, "rank", "term", "term_count", relevance.alias("relevance")
    )


def compute_coherence(
    models: DataFrame,
    documents: DataFrame,
    top_n: int = TOP_TERMS,
    pattern: str = ASCII_TOKEN_PATTERN,
) -> DataFrame:
    """Compute UMass and NPMI coherence of the top terms per model and topic, and count those found in no document."""
    # Each top term is paired with itself, which yields its document frequency, and with the terms ranked below it.
    ranked = describe_topics(models, top_n).select(
        *_TOPIC_KEY, "term_words", posexplode("term_words").alias("position", "upper")
    )
    remaining_terms = F.slice("term_words", col("position") + 1, top_n)
    pairs = materialize(
        ranked.select(*_TOPIC_KEY, "upper", explode(remaining_terms).alias("lower"))
    )
    cooccurrences = _count_cooccurrences(pairs, documents, pattern)
    pair_counts = pairs.join(cooccurrences, ["upper", "lower"], "left").fillna(
        {"both": 0}
    )

    is_self_pair = col("upper") == col("lower")
    joint_count = col("both")
    doc_freq = F.max(when(is_self_pair, joint_count.cast("double")))
    pair_counts = pair_counts.repartition(*_TOPIC_KEY).withColumns(
        {
            f"{side}_count": doc_freq.over(Window.partitionBy(*_TOPIC_KEY, side))
            for side in ("upper", "lower")
        }
    )
    upper_count = col("upper_count")
    lower_count = col("lower_count")
    num_docs = lit(float(documents.count()))
    npmi = (
        when(joint_count == 0, -1.0)
        .when(joint_count == num_docs, 1.0)
        .otherwise(
            log(num_docs * joint_count / (upper_count * lower_count))
            / log(num_docs / joint_count)
        )
    )
    return pair_counts.groupBy(*_TOPIC_KEY).agg(
        total(
            log((joint_count + 1) / upper_count), ~is_self_pair & (upper_count > 0)
        ).alias("umass"),
        avg(when(~is_self_pair, npmi)).alias("npmi"),
        count_if(is_self_pair & (joint_count == 0)).cast("int").alias("unseen_terms"),
    )


def align_topics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two models' term tables: left_topic, right_topic, their Hellinger ``distance``, and ``matched``.

    The matched pairs are the one-to-one assignment that minimizes total distance. A term that only one model lists has
    probability 0 in the other.
    """
    left_totals = _topic_totals(left)
    right_totals = _topic_totals(right)
    sqrt_probs = left.select(
        "term", _sqrt_probabilities(left_totals).alias("left")
    ).join(
        right.select("term", _sqrt_probabilities(right_totals).alias("right")),
        "term",
        "full",
    )
    by_left_topic = sqrt_probs.select(
        posexplode(coalesce("left", lit([0.0] * len(left_totals)))).alias(
            "topic", "root"
        ),
        coalesce("right", lit([0.0] * len(right_totals))).alias("right"),
    ).groupBy("topic")
    diffs = (col("root") - col("right")[topic] for topic in range(len(right_totals)))
    rows = by_left_topic.agg(
        array(*(sqrt(F.sum(diff * diff) / 2) for diff in diffs))
    ).collect()

    distances = np.array([row[1] for row in sorted(rows)]).clip(max=1.0)
    matched = np.zeros(distances.shape, dtype=bool)
    matched[tuple(zip(*solve_linear_assignment(distances)))] = True
    left_topic, right_topic = np.indices(distances.shape, dtype=np.int32)
    columns = {
        "left_topic": left_topic,
        "right_topic": right_topic,
        "distance": distances,
        "matched": matched,
    }
    return left.sparkSession.createDataFrame(
        pa.table({name: matrix.ravel() for name, matrix in columns.items()})
    )


def compute_term_probabilities(terms: DataFrame) -> DataFrame:
    """Replace ``weights`` in a single model's term table with ``probabilities``, P(term|topic) for each topic."""
    return terms.withColumn("probabilities", _probabilities(_topic_totals(terms))).drop(
        "weights"
    )


def _top_n_per_topic(weights: DataFrame, order_column: str, top_n: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_TOPIC_KEY).orderBy(desc(order_column), "term_index")
    )
    return weights.withColumn("rank", rank).filter(col("rank") <= top_n)


def _with_probability(weights: DataFrame, all_weights: DataFrame) -> DataFrame:
    totals = all_weights.groupBy(*_TOPIC_KEY).agg(F.sum("weight").alias("topic_total"))
    return weights.join(totals, _TOPIC_KEY).withColumn(
        "probability", col("weight") / col("topic_total")
    )


def _topic_totals(terms: DataFrame) -> list[float]:
    """Return the total weight of each of a single model's k topics."""
    return [
        row[1]
        for row in sorted(
            explode_topic_weights(terms).groupBy("topic").sum("weight").collect()
        )
    ]


def _probabilities(totals: list[float]) -> Column:
    return zip_with(
        "weights",
        lit(totals).cast("array<double>"),
        lambda weight, topic_total: weight / topic_total,
    )


def _sqrt_probabilities(totals: list[float]) -> Column:
    return transform(_probabilities(totals), lambda probability: sqrt(probability))


def _count_cooccurrences(
    pairs: DataFrame, documents: DataFrame, pattern: str
) -> DataFrame:
    """Count the documents that contain both terms of each given pair. Returns upper, lower and both.

    Each document is filtered to the requested terms, and each of those is joined to its paired terms. This avoids
    shuffling documents and generates only the requested pairs.
    """
    pair_lookup = pairs.groupBy("upper").agg(collect_set("lower").alias("partners"))
    requested_terms = WordList(pairs.select(col("upper").alias("word")).distinct())
    doc_terms = requested_terms.keep(
        documents.select(tokens("text", pattern).alias("held")), "held", "held"
    )
    doc_terms = doc_terms.withColumn("held", array_distinct("held"))
    joined = doc_terms.select("held", explode_outer("held").alias("upper")).join(
        broadcast_if_small(pair_lookup), "upper"
    )
    cooccurrences = joined.select(
        "upper", explode(array_intersect("partners", "held")).alias("lower")
    )
    return cooccurrences.groupBy("upper", "lower").agg(count("*").alias("both"))
