"""Predict missing accounts and VAT codes with classifiers trained on labelled lines.

Both jobs hold some labelled data out of training and publish their accuracy on it as the one-row
table `accuracy`.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.feeds import LEASE
from postloom.functions.amounts import coalesce_zero
from postloom.operators.accounts import find_single_account_codes
from postloom.operators.classifier import classify
from postloom.operators.joins import lookup_join
from postloom.sinks.editions import new_edition
from postloom.sources.tables import InputTables
from postloom.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

CHARGE_CODE_KEY = ["feed", "charge_code"]
HOLD_OUT_CODE_EVERY = 5
HOLD_OUT_ROW_EVERY = 10
NGRAM_LENGTH = 4


def account_suggestions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest an account for every lease charge code from its text similarity to mapped codes.

    Codes are compared by character n-grams, which are robust to typos and compound words.
    """
    tables = InputTables(spark, input_dir)
    lines = tables.lines(LEASE).where("billed_code IS NOT NULL")
    used_codes = materialize(
        lines.groupBy(*CHARGE_CODE_KEY).agg(F.count("*").alias("line_count"))
    )

    # This window is bounded by the manually maintained mapping, however many codes the lines use.
    row_number = F.row_number().over(Window.partitionBy("feed").orderBy("charge_code"))
    labelled_codes = materialize(
        find_single_account_codes(tables.mapping(LEASE))
        .join(used_codes, CHARGE_CODE_KEY, "left_semi")
        .select(*CHARGE_CODE_KEY, F.col("account").alias("known_account"))
        .withColumn("held_out", row_number % HOLD_OUT_CODE_EVERY == 0)
    )
    examples = labelled_codes.where("NOT held_out").withColumns(
        {
            "tokens": _char_ngrams(),
            "label": F.col("known_account"),
            "weight": F.lit(1.0),
        }
    )
    codes = (
        used_codes.join(labelled_codes, CHARGE_CODE_KEY, "left")
        .fillna({"held_out": False})
        .drop("feed")
    )
    features = codes.withColumn("tokens", _char_ngrams())
    suggestions = classify(examples, features, overlap=NGRAM_LENGTH).drop("tokens")

    folder = resolve_output_folder(spark, output_dir, "account_suggestions")
    _publish_accuracy(folder, suggestions.where("held_out"), "known_account", F.lit(1))
    return suggestions.withColumnRenamed("predicted", "suggested_account")


def vat_code_prediction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the VAT code of the lines that have none, and of the held-out lines.

    The features are a line's charge code and the VAT percentage implied by its amounts. Lines are
    pre-aggregated by both, so the model trains on and scores each combination only once.
    """
    feature_cols = [*CHARGE_CODE_KEY, "percent"]
    lines = InputTables(spark, input_dir).all_lines()
    lines = lines.selectExpr(
        "*",
        "floor(try_divide(100 * double(vat), double(billed_net)) + 0.5) AS percent",
        f"vat_code IS NULL OR row_no % {HOLD_OUT_ROW_EVERY} = 0 AS to_predict",
    )
    tokens_sql = """array(
        concat_ws(':', 'code', feed, charge_code),
        concat_ws(':', 'percent', percent))"""
    features = materialize(
        lines.groupBy(*feature_cols, "vat_code", "to_predict").count()
    )
    features = features.withColumn("tokens", F.expr(tokens_sql))

    training = features.where("NOT to_predict")
    examples = training.selectExpr("tokens", "vat_code AS label", "count AS weight")
    scored = materialize(
        classify(examples, features.where("to_predict")).drop("tokens")
    )
    folder = resolve_output_folder(spark, output_dir, "vat_code_prediction")
    _publish_accuracy(
        folder, scored.where("vat_code IS NOT NULL"), "vat_code", F.col("count")
    )

    predictions = scored.selectExpr(
        *feature_cols, "vat_code", "predicted AS predicted_code", "confidence"
    )
    joined = lookup_join(
        lines.where("to_predict"),
        predictions,
        [*feature_cols, "vat_code"],
        salt_by="row_no",
    )
    return joined.select(
        "snapshot", "feed", "row_no", "vat_code", "predicted_code", "confidence"
    )


def _char_ngrams() -> Column:
    """Extract all n-grams of `NGRAM_LENGTH` characters from the lower-cased, space-padded code."""
    padded_code = F.concat(
        F.lit(" "), F.lower("charge_code"), F.lit(" " * (NGRAM_LENGTH - 1))
    )
    return F.regexp_extract_all(padded_code, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."))


def _publish_accuracy(
    folder: str, held_out: DataFrame, label_col: str, weight: Column
) -> None:
    is_correct = F.col("predicted") == F.col(label_col)
    metrics = held_out.agg(
        coalesce_zero(F.sum(weight)).alias("held_out"),
        coalesce_zero(F.sum(F.when(is_correct, weight))).alias("correct"),
    ).withColumn("accuracy", F.try_divide("correct", "held_out"))
    with new_edition(held_out.sparkSession, folder) as edition:
        row = edition.write("accuracy", metrics).first()
    log.info(
        "%s: right in %d of %d held-out cases", label_col, row.correct, row.held_out
    )
