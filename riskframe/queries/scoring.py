"""Queries on stored models: batch and streaming inference, evaluation and SHAP explanations."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.models import explain
from riskframe.models.bundle import Bundle, find_bundle
from riskframe.models.scoring import (
    RESPONSE_COLUMNS,
    score_requests,
    learning_curves,
    score,
)
from riskframe.operators.evaluation import compare_models, extract_report_metrics
from riskframe.operators.partitioning import repartition_small_input
from riskframe.operators.prepare import filter_labelled
from riskframe.plans.evaluation import evaluate_bundle
from riskframe.plans.training import attribution_record
from riskframe.schema import CHALLENGER, CHAMPION
from riskframe.sources.outputs import Table
from riskframe.sources.storage import materialize, generate_temp_path
from riskframe.sources.tables import read_table, read_table_stream
from riskframe.streaming import serving


def _bundle(spark: SparkSession, sf_dir: str, name: str) -> Bundle:
    return find_bundle(read_table(spark, sf_dir, "model_bundles"), name)


def _read_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, sf_dir, "transactions"))


def score_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all transactions with the challenger and write the fraud probabilities and predictions to a table."""
    scored_df = score(_read_payments(spark, sf_dir), _bundle(spark, sf_dir, CHALLENGER))
    return Table.write(
        scored_df.select("txn_id", "score", "prediction"),
        generate_temp_path(spark, "scoring"),
        "scores",
    )


def evaluate_model_bundle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the challenger against the champion on all labelled transactions and write the report."""
    report = evaluate_bundle(
        _bundle(spark, sf_dir, CHALLENGER),
        read_table(spark, sf_dir, "transactions"),
        generate_temp_path(spark, "evaluation"),
        champion=_bundle(spark, sf_dir, CHAMPION),
    )
    return extract_report_metrics(report)


def compare_bundles_by_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both models' cost and average precision per portfolio, flagging where the challenger wins."""
    scored_df = filter_labelled(_read_payments(spark, sf_dir))
    columns = ["portfolio_id", "label"]
    for name in (CHAMPION, CHALLENGER):
        scored_df = score(
            scored_df, _bundle(spark, sf_dir, name), prefix=f"{name.lower()}_"
        )
        columns += [f"{name.lower()}_score", f"{name.lower()}_prediction"]
    return compare_models(materialize(scored_df.select(*columns)), ["portfolio_id"])


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average precision of both stored models after every 50 trees."""
    return learning_curves(
        _read_payments(spark, sf_dir),
        [_bundle(spark, sf_dir, name) for name in (CHAMPION, CHALLENGER)],
    )


def shap_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the champion's log-odds for each transaction, with SHAP values for the 29 features."""
    shap_df = explain.shap_values(
        _read_payments(spark, sf_dir), _bundle(spark, sf_dir, CHAMPION)
    )
    return shap_df.select("txn_id", "base_value", "margin", "attributions")


def shap_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the champion's features by mean absolute SHAP value and write the summary as JSON."""
    importance_df = explain.shap_importance(
        _read_payments(spark, sf_dir), _bundle(spark, sf_dir, CHAMPION)
    )
    attribution_record(spark, generate_temp_path(spark, "attribution")).overwrite(
        explain.attribution_summary(importance_df)
    )
    return importance_df


def explain_flagged_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five features raising the fraud score of each transaction flagged by the champion."""
    return explain.explain_flagged(
        _read_payments(spark, sf_dir), _bundle(spark, sf_dir, CHAMPION)
    )


def answer_stored_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch-score stored requests with the champion. Returns the same responses as the stream but writes nothing."""
    requests_df = read_table(spark, sf_dir, "scoring_requests").dropDuplicates(
        ["request_id"]
    )
    responses_df = score_requests(
        requests_df, champion=_bundle(spark, sf_dir, CHAMPION)
    )
    return responses_df.select("request_id", "accepted", *RESPONSE_COLUMNS)


def serve_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve the request stream with the champion and return each request's response or rejection status."""
    work_dir = generate_temp_path(spark, "serving")
    request_stream = read_table_stream(spark, sf_dir, "scoring_requests")
    serving.start_serving(
        request_stream, work_dir, champion=_bundle(spark, sf_dir, CHAMPION)
    ).awaitTermination()
    return serving.served_answers(spark, work_dir)


def serve_canary_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve the request stream with 10% routed to the challenger and return each valid request's variant and scores."""
    work_dir = generate_temp_path(spark, "canary")
    champion, challenger = (
        _bundle(spark, sf_dir, name) for name in (CHAMPION, CHALLENGER)
    )
    request_stream = read_table_stream(spark, sf_dir, "scoring_requests")
    serving.start_serving(
        request_stream, work_dir, champion, challenger
    ).awaitTermination()
    responses_df = serving.responses_table(spark, work_dir).read()
    return responses_df.selectExpr(
        "request_id",
        "variant_name",
        "BIGINT(size(probabilities)) AS n_instances",
        "probabilities",
        "n_flagged",
    )
