"""A naive Bayes classifier over text tokens.

Token counts stay in a DataFrame that is joined to the input, so the vocabulary size is unbounded.
Only the labels, such as the accounts in a chart of accounts, are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.amounts import coalesce_zero
from postloom.operators.joins import lookup_join
from postloom.storage import materialize

SMOOTHING = 0.05
# Log lifts are summed as decimals and probabilities are compared at a fixed precision, so that
# tie-breaking does not depend on summation order.
EXACT_DECIMAL_TYPE = "decimal(18,12)"
PROBABILITY_DIGITS = 9


def classify(train_df: DataFrame, input_df: DataFrame, overlap: int = 1) -> DataFrame:
    """Add the `predicted` label and its probability, `confidence`, to each row of `input_df`.

    Both inputs have a `tokens` array; `train_df` also has `label` and `weight`. Both are scanned
    twice, so they should be materialized. Out-of-vocabulary tokens are ignored, and ties go to the
    smallest label. If `train_df` is empty, both new columns are null.

    Correlated tokens make the model overconfident. `overlap` is the number of tokens that carry
    each piece of evidence, and is used as the softmax temperature.
    """
    label_type = train_df.schema["label"].dataType
    train_df = train_df.withColumn("tokens", F.array_distinct("tokens"))
    label_aggs = F.sum("weight"), F.expr("sum(weight * size(tokens))")
    label_stats = sorted(train_df.groupBy("label").agg(*label_aggs).collect())
    if not label_stats:
        null = F.lit(None)
        return input_df.withColumns(
            {"predicted": null.cast(label_type), "confidence": null.cast("double")}
        )
    vocabulary = materialize(_compute_token_log_lifts(train_df))
    smoothing_mass = SMOOTHING * max(vocabulary.count(), 1)
    labels = F.lit([label for label, _, _ in label_stats]).cast(
        f"array<{label_type.simpleString()}>"
    )
    log_priors = F.lit([math.log(weight) for _, weight, _ in label_stats])
    unseen_log_probs = F.lit(
        [math.log(SMOOTHING / (count + smoothing_mass)) for _, _, count in label_stats]
    )
    num_known = coalesce_zero("known")
    lifts = F.col("lifts")
    scores = F.transform(
        labels,
        lambda label, i: log_priors[i]
        + num_known * unseen_log_probs[i]
        + coalesce_zero(lifts[label]),
    )
    exp_scores = F.transform(
        "scores", lambda score: F.exp((score - F.array_max("scores")) / overlap)
    )
    probs = F.transform(
        "tempered", lambda p: F.round(p / F.col("whole"), PROBABILITY_DIGITS)
    )
    best_position = F.array_position("odds", F.array_max("odds")).cast("int")
    keyed_df = input_df.withColumn("case_key", F.sha2(F.to_json("tokens"), 256))
    return (
        lookup_join(keyed_df, _sum_lifts_per_case(keyed_df, vocabulary), ["case_key"])
        .withColumn("scores", scores)
        .withColumn("tempered", exp_scores)
        .withColumn(
            "whole", F.aggregate("tempered", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("odds", probs)
        .select(
            *input_df.columns,
            F.element_at(labels, best_position).alias("predicted"),
            F.array_max("odds").alias("confidence"),
        )
    )


def _compute_token_log_lifts(train_df: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of each `token` to an unseen token, per label."""
    lift_sql = f"CAST(log1p(weight / {SMOOTHING}) AS {EXACT_DECIMAL_TYPE})"
    return (
        train_df.select(F.explode("tokens").alias("token"), "label", "weight")
        .groupBy("token", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("token")
        .agg(F.expr(f"map_from_entries(collect_list((label, {lift_sql}))) AS lifts"))
    )


def _sum_lifts_per_case(keyed_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count in-vocabulary tokens (`known`) and sum their `lifts` by label for each `case_key`."""
    tokens = keyed_df.select("case_key", F.explode("tokens").alias("token")).distinct()
    return (
        lookup_join(tokens, vocabulary, ["token"], "inner", salt_by="case_key")
        .selectExpr("case_key", "posexplode(lifts) AS (place, label, lift)")
        .groupBy("case_key", "label")
        .agg(F.sum("lift").alias("lift"), F.expr("count_if(place = 0) AS known"))
        .groupBy("case_key")
        .agg(
            F.sum("known").alias("known"),
            F.expr("map_from_entries(collect_list((label, double(lift)))) AS lifts"),
        )
    )
