"""Model selection: cross-validation, hyperparameter grid search and a benchmark of model families.

Input must be labelled, complete and deduplicated, as returned by ``prepare_training_payments``. Every model is trained
on all feature columns in the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.hashing import SEED
from riskframe.functions.literals import double_literal, quoted, text
from riskframe.models.baselines import (
    Forest,
    fit_forest,
    fit_logistic,
    score_with,
    training_matrix,
)
from riskframe.models.boosting import Boosting, Fit, fit_boosted
from riskframe.models.bundle import Bundle
from riskframe.models.scoring import score, staged_average_precision
from riskframe.operators.aggregates import union_by_name
from riskframe.operators.curves import DEFAULT_THRESHOLD
from riskframe.operators.prepare import (
    count_classes,
    data_columns,
    deduplicate,
    get_feature_columns,
    compute_fraud_weight,
    is_trainable_sql,
    alias_features_by_index,
    ensure_txn_id,
)
from riskframe.operators.scaling import fit_robust
from riskframe.operators.splitting import stratified_folds, stratified_split
from riskframe.session import run_concurrently
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize
from riskframe.spec import get_indexed_feature_names

HOLDOUT_FRACTION = 0.2

# The benchmark's boosted model is smaller than the production model and uses no row or feature subsampling.
BENCHMARK_BOOSTING = Boosting(n_trees=200, row_share=1.0, feature_share=1.0)


@dataclass(frozen=True)
class ParamGrid:
    """Candidate values for each boosting hyperparameter."""

    n_trees: tuple[int, ...] = (200, 300)
    max_depth: tuple[int, ...] = (4, 6)
    learning_rate: tuple[float, ...] = (0.05, 0.1)


def prepare_training_payments(payments: DataFrame) -> DataFrame:
    """Filter raw payments to trainable rows, deduplicate them and materialize the result for repeated scans."""
    trainable = ensure_txn_id(payments).filter(
        is_trainable_sql(get_feature_columns(payments))
    )
    columns = ["txn_id", *data_columns(payments)]
    aliased = trainable.select(*map(quoted, columns)).toDF(
        "txn_id", *get_indexed_feature_names(len(columns) - 1)
    )
    return materialize(
        deduplicate(aliased, aliased.columns[1:]).drop("n_copies").toDF(*columns)
    )


def _empty_scores(df: DataFrame) -> DataFrame:
    return df.limit(0).selectExpr("txn_id", "label", "DOUBLE(NULL) AS score")


def fit_fold_models(df: DataFrame, boosting: Boosting, n_folds: int) -> list[Fit]:
    """Return one ``Fit`` per fold, set to train on the other folds. All share a class weight computed from all rows."""
    fraud_weight = compute_fraud_weight(count_classes(df))
    return [
        Fit(boosting, fraud_weight, f"fold != {fold}") for fold in range(1, n_folds + 1)
    ]


def score_folds(
    with_folds: DataFrame, fold_models: Sequence[pa.Table], features: tuple[str, ...]
) -> DataFrame:
    """Return each row's ``fold`` and its ``score`` from the model that held out that fold (see ``fit_fold_models``)."""
    scored = (
        score(with_folds.filter(f"fold = {fold}"), Bundle(nodes, features=features))
        for fold, nodes in enumerate(fold_models, start=1)
    )
    return union_by_name(scored).select("txn_id", "label", "fold", "score")


def out_of_fold_scores(
    df: DataFrame, boosting: Boosting = Boosting(), n_folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the out-of-fold scores. Empty input returns no rows."""
    if df.isEmpty():
        return _empty_scores(df).selectExpr("txn_id", "label", "1 AS fold", "score")
    df, features = alias_features_by_index(df)
    with_folds = stratified_folds(df, n_folds, boosting.seed)
    return materialize(
        score_folds(
            with_folds,
            fit_boosted(with_folds, fit_fold_models(df, boosting, n_folds), features),
            features,
        )
    )


def grid_search_boosting(
    df: DataFrame, grid: ParamGrid = ParamGrid(), boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute validation average precision for every combination and flag the best, preferring the simplest on ties.

    A smaller ensemble is a prefix of a larger one, so each pair of depth and learning rate is fitted only once.
    """
    df, features = alias_features_by_index(df)
    with_split = stratified_split(df, seed=boosting.seed)
    train = with_split.filter("split = 'train'")
    fraud_weight = compute_fraud_weight(count_classes(train))
    tree_counts = sorted(set(grid.n_trees))
    depth_rate_pairs = sorted(set(product(grid.max_depth, grid.learning_rate)))
    configs = [
        replace(boosting, n_trees=tree_counts[-1], max_depth=depth, learning_rate=rate)
        for depth, rate in depth_rate_pairs
    ]
    auprcs = [None] * (len(depth_rate_pairs) * len(tree_counts))
    if not train.isEmpty():
        models = fit_boosted(
            train, [Fit(config, fraud_weight) for config in configs], features
        )
        stages = [(Bundle(nodes, features=features), tree_counts) for nodes in models]
        auprcs = staged_average_precision(with_split.filter("split = 'val'"), stages)

    results = dict(
        zip(
            ((n_trees, *pair) for pair in depth_rate_pairs for n_trees in tree_counts),
            auprcs,
        )
    )
    best_params = max(sorted(results), key=lambda params: results[params] or 0.0)
    n_usable = df.count()
    return create_local_dataframe(
        df.sparkSession,
        [
            (*params, n_usable, auprc, params == best_params)
            for params, auprc in results.items()
        ],
        "n_trees INT, max_depth INT, learning_rate DOUBLE, n_usable BIGINT, val_auprc DOUBLE, is_best BOOLEAN",
    )


def _scale_amount(df: DataFrame) -> DataFrame:
    return fit_robust(df).transform(df) if "amount" in df.columns else df


def logistic_coefficients(df: DataFrame) -> DataFrame:
    """Fit the logistic baseline with the amount robust-scaled and return its coefficients.

    The result is empty unless both classes are present.
    """
    class_counts, terms = count_classes(df), []
    if all(class_counts):
        model = fit_logistic(
            training_matrix(*alias_features_by_index(_scale_amount(df))), class_counts
        )
        terms = [
            *zip(get_feature_columns(df), model.coefficients.toArray().tolist()),
            ("intercept", model.intercept),
        ]
    schema = "term STRING, coefficient DOUBLE, n_rows BIGINT"
    return create_local_dataframe(
        df.sparkSession, [(*term, sum(class_counts)) for term in terms], schema
    )


def _holdout_split(
    df: DataFrame, features: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the train feature matrix, the holdout feature matrix and all input rows with a ``split`` column."""
    with_split = stratified_split(
        df, val_share=0, test_share=HOLDOUT_FRACTION, seed=seed
    )
    matrix = training_matrix(with_split, features, keep=["split"])
    return matrix.filter("split = 'train'"), matrix.filter("split = 'test'"), with_split


def forest_holdout_scores(
    df: DataFrame, forest: Forest = Forest(), seed: int = SEED
) -> DataFrame:
    """Fit the random forest baseline on a stratified 80% split and score the holdout set.

    The result is empty if there are no training rows.
    """
    train, test, _ = _holdout_split(*alias_features_by_index(df), seed)
    scored = (
        _empty_scores(df)
        if train.isEmpty()
        else score_with(fit_forest(train, forest, seed), test)
    )
    return scored.selectExpr(
        "txn_id",
        "label",
        "score",
        f"INT(score >= {double_literal(DEFAULT_THRESHOLD)}) AS prediction",
    )


@dataclass(frozen=True)
class Benchmark:
    """Benchmark results: ``scores`` by ``model_name`` on the same ``held_out`` rows, and the fitted ``boosted`` model."""

    scores: DataFrame
    held_out: DataFrame
    boosted: Bundle | None


def benchmark_models(
    df: DataFrame, boosting: Boosting = BENCHMARK_BOOSTING, forest: Forest = Forest()
) -> Benchmark:
    """Fit logistic regression, a random forest and boosted trees on the same split, with the amount robust-scaled."""
    scaled, feature_aliases = alias_features_by_index(_scale_amount(df))
    train, test, with_split = _holdout_split(scaled, feature_aliases, boosting.seed)
    class_counts = count_classes(train)
    features = get_feature_columns(df)
    aliased_holdout = with_split.filter("split = 'test'").drop("split")
    held_out = aliased_holdout.toDF("txn_id", "label", *features)
    if not sum(class_counts):
        return Benchmark(
            _empty_scores(df).selectExpr("'' AS model_name", "*"), held_out, None
        )
    logistic_model, forest_model, (nodes,) = run_concurrently(
        df.sparkSession,
        [
            partial(fit_logistic, train, class_counts),
            partial(fit_forest, train, forest, boosting.seed),
            partial(
                fit_boosted,
                with_split.filter("split = 'train'"),
                [Fit(boosting, compute_fraud_weight(class_counts))],
                feature_aliases,
            ),
        ],
    )
    scores_by_model = {
        "logistic": score_with(logistic_model, test),
        "forest": score_with(forest_model, test),
        "boosted": score(aliased_holdout, Bundle(nodes, features=feature_aliases)),
    }
    score_dfs = (
        scored.selectExpr(f"{text(name)} AS model_name", "txn_id", "label", "score")
        for name, scored in scores_by_model.items()
    )
    return Benchmark(
        materialize(union_by_name(score_dfs)),
        held_out,
        Bundle(nodes, features=features, name="boosted"),
    )
