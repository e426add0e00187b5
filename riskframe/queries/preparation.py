"""Training data preparation queries: deduplication, scaling, splits, folds, class weights and sampling."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.stages import RobustScale, StandardScale
from riskframe.operators import prepare, scaling, splitting
from riskframe.operators.aggregates import union_by_name
from riskframe.plans import preparation
from riskframe.sources.storage import materialize, generate_temp_path
from riskframe.sources.tables import read_table

# Row limit for each explanation sample: either a total, or per-label limits with the fraud class first.
EXPLANATION_SAMPLES = {"first_rows": 2000, "by_class": {1: 200, 0: 800}}


def deduplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the lowest ID and the occurrence count of each."""
    deduped_df = preparation.remove_copies(
        read_table(spark, sf_dir, "transactions"),
        generate_temp_path(spark, "deduplication"),
    )
    return deduped_df.select(
        "txn_id", "portfolio_id", "time_s", "amount", "label", "n_copies"
    )


def prepare_training_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated, scaled, stratified splits and a drift baseline, and return each transaction's split."""
    splits_df = preparation.prepare_splits(
        read_table(spark, sf_dir, "transactions"),
        generate_temp_path(spark, "preparation"),
    )
    return splits_df.selectExpr("txn_id", "split", "label", "amount AS scaled_amount")


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and fraud rate of the 70/15/15 splits of the deduplicated transactions."""
    labelled_df = prepare.filter_labelled(read_table(spark, sf_dir, "transactions"))
    deduped_df = materialize(
        prepare.aggregate_duplicate_groups(
            labelled_df, ["label"], "min(txn_id) AS txn_id"
        )
    )
    return splitting.summarize_splits(splitting.stratified_split(deduped_df))


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign labelled transactions to five shuffled, stratified folds."""
    return splitting.stratified_folds(
        read_table(spark, sf_dir, "transactions").select("txn_id", "label")
    )


def scale_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale amounts with a robust and a standard scaler, and save both fitted scalers for reuse."""
    transactions_df = read_table(spark, sf_dir, "transactions")
    scalers = {
        "robust": scaling.fit_robust(transactions_df),
        "standard": scaling.fit_standard(transactions_df),
    }
    scaling.save_scalers(spark, generate_temp_path(spark, "scaling"), **scalers)
    return transactions_df.selectExpr(
        "txn_id",
        *(f"{scaler.sql} AS {name}_amount" for name, scaler in scalers.items()),
    )


def scale_amounts_in_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit both scalers as ML pipeline stages, save and reload the pipeline, and use it to scale amounts."""
    transactions_df = read_table(spark, sf_dir, "transactions")
    model_path = generate_temp_path(spark, "scaling")
    scaler_classes = {"robust_amount": RobustScale, "standard_amount": StandardScale}
    stages = [
        scaler_cls(inputCol="amount", outputCol=column)
        for column, scaler_cls in scaler_classes.items()
    ]
    Pipeline(stages=stages).fit(transactions_df).write().session(spark).save(model_path)
    return (
        PipelineModel.read()
        .session(spark)
        .load(model_path)
        .transform(transactions_df)
        .select("txn_id", *scaler_classes)
    )


def tame_amount_tails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return three versions of each amount: capped at 2,000, clipped to the 1st and 99th percentiles, and log1p."""
    transformed_df = prepare.add_tail_transforms(
        read_table(spark, sf_dir, "transactions")
    )
    return transformed_df.select(
        "txn_id", "capped_amount", "clipped_amount", "log_amount"
    )


def weighted_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature vector and the ratio and balanced class weights for each labelled transaction."""
    return prepare.build_weighted_vectors(read_table(spark, sf_dir, "transactions"))


def explanation_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two small samples for fast explanations: the earliest rows overall, and per class to over-represent fraud."""
    transactions_df = read_table(spark, sf_dir, "transactions")
    return union_by_name(
        prepare.take_earliest_payments(transactions_df, row_limits).selectExpr(
            f"'{name}' AS sample_name", "*"
        )
        for name, row_limits in EXPLANATION_SAMPLES.items()
    )
