"""Score payments and requests with a bundle. Rows are scored within their partition, a few Arrow batches at a time."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.literals import double_literal, names, quoted, text
from riskframe.functions.numeric import as_double
from riskframe.models.bundle import AnyBundle, Bundle, PipelineBundle
from riskframe.models.trees import (
    feature_columns,
    to_row_lists,
    staged_margins,
    unpack_trees,
)
from riskframe.operators.aggregates import aggregate
from riskframe.operators.curves import compute_ranking_metrics
from riskframe.operators.prepare import filter_labelled
from riskframe.operators.requests import parse_requests, route_canary
from riskframe.schema import CHALLENGER, CHAMPION
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize
from riskframe.spec import make_unique_column_name

RESPONSE_COLUMNS = ("predictions", "probabilities", "threshold", "n_flagged")
PROBABILITY_DECIMALS = 6

# Each tree split takes a few NumPy calls. On a single batch, call overhead costs about as much as the computation.
_MAX_CONCURRENT_BATCHES = 4


def model_input(bundle: Bundle, prescaled: bool = False) -> Column:
    """Build the feature array that the trees expect. Set ``prescaled`` if the amount is already scaled."""
    scaled_exprs = {} if prescaled else {bundle.scaler.column: bundle.scaler.sql}
    return F.expr(
        f"array({', '.join(scaled_exprs.get(feature, as_double(feature)) for feature in bundle.features)})"
    )


def margin_to_probability(margin: str) -> str:
    """Return a SQL expression that converts log-odds to a fraud probability."""
    return f"1 / (1 + exp(-{margin}))"


def predict_margins(
    bundle: Bundle, stages: Sequence[int] | None = None, prescaled: bool = False
) -> Column:
    """Return an array column with the log-odds at each tree count in ``stages``, which defaults to the full model."""
    nodes, n_features, stages = (
        bundle.nodes,
        len(bundle.features),
        list(stages or [bundle.n_trees]),
    )

    @F.arrow_udf("array<double>")
    def tree_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = unpack_trees(nodes)
        for batch_group in batched(batches, _MAX_CONCURRENT_BATCHES):
            yield to_row_lists(
                staged_margins(
                    trees,
                    feature_columns(pa.concat_arrays(batch_group), n_features),
                    stages,
                )
            )

    return tree_margins(model_input(bundle, prescaled))


def score_with_pipeline(
    df: DataFrame, bundle: PipelineBundle, passthrough: Column, *extra_columns: Column
) -> DataFrame:
    """Run the pipeline and return ``passthrough`` as ``carried``, the ``score`` and ``extra_columns`` from its output.

    NaN scores become null. Only the features are exposed to the stages, so other input columns cannot collide with
    stage outputs or be modified.
    """
    passthrough_name = make_unique_column_name("_carried", bundle.features)
    features = (
        F.expr(as_double(feature)).alias(feature) for feature in bundle.features
    )
    output = bundle.pipeline.transform(
        df.select(passthrough.alias(passthrough_name), *features)
    )
    probability = F.nanvl(
        vector_to_array(F.col(quoted(bundle.classifier.getProbabilityCol())))[1],
        F.lit(None),
    )
    return output.select(
        F.col(passthrough_name).alias("carried"),
        probability.alias("score"),
        *extra_columns,
    )


def require_features(payments: DataFrame, bundle: AnyBundle) -> None:
    """Raise ``ValueError`` if ``payments`` is missing any of the bundle's features."""
    available = {column.lower() for column in payments.columns}
    if missing := [
        feature for feature in bundle.features if feature.lower() not in available
    ]:
        raise ValueError(
            f"The payments lack features that model {bundle.name} was trained on: {', '.join(missing)}"
        )


def score(
    payments: DataFrame, bundle: AnyBundle, prescaled: bool = False, prefix: str = ""
) -> DataFrame:
    """Add ``score``, the fraud probability, and ``prediction``, which is 1 at or above the bundle's threshold."""
    require_features(payments, bundle)
    if isinstance(bundle, PipelineBundle):
        if prescaled:
            raise ValueError(
                f"Model {bundle.name} scales for itself, and takes only raw rows."
            )
        scored = score_with_pipeline(payments, bundle, F.struct("*"))
        input_columns = "carried.*"
        score_sql = "score"
    else:
        # Explode the single margin so that downstream filters on the score do not evaluate the UDF a second time.
        scored = payments.select(
            "*",
            F.explode(F.array(predict_margins(bundle, prescaled=prescaled)[0])).alias(
                "_margin"
            ),
        )
        input_columns = "* EXCEPT (_margin)"
        score_sql = margin_to_probability("_margin")
    is_flagged = f"INT({score_sql} >= {double_literal(bundle.threshold)})"
    return scored.selectExpr(
        input_columns,
        f"{score_sql} AS {prefix}score",
        f"{is_flagged} AS {prefix}prediction",
    )


def _request_margins(bundle: Bundle, instances_sql: str) -> Column:
    """Return the log-odds of each instance in request body order. A null request produces an empty array."""
    nodes = bundle.nodes
    n_features = len(bundle.features)
    scaled_indices = [
        index
        for index, feature in enumerate(bundle.features)
        if feature == bundle.scaler.column
    ]
    center = bundle.scaler.center
    scale = bundle.scaler.scale

    @F.arrow_udf("array<double>")
    def instance_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = unpack_trees(nodes)
        for requests in batches:
            columns = feature_columns(requests.flatten(), n_features).copy()
            columns[scaled_indices] = (columns[scaled_indices] - center) / scale
            end_offsets = np.cumsum(requests.value_lengths().fill_null(0).to_numpy())
            (margin,) = staged_margins(trees, columns, [len(trees)])
            yield pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32), margin
            )

    return instance_margins(F.expr(instances_sql))


def _with_request_scores(
    requests: DataFrame, bundle: AnyBundle, variant: str
) -> DataFrame:
    """Add a column named after the variant, with the scores of the requests routed to it, in request body order.

    Tree bundles need no shuffle. Pipelines take one instance per row, so requests are exploded and the scores are
    aggregated back per request.
    """
    instances_sql = f"IF(variant_name = {text(variant)}, instances, NULL)"
    if isinstance(bundle, Bundle):
        with_margins = requests.withColumn(
            variant, _request_margins(bundle, instances_sql)
        )
        return with_margins.withColumn(
            variant,
            F.expr(
                f"transform({variant}, margin -> {margin_to_probability('margin')})"
            ),
        )
    key_column = make_unique_column_name("place", bundle.features)
    feature_exprs = (
        f"instance[{index}] AS {quoted(feature)}"
        for index, feature in enumerate(bundle.features)
    )
    exploded = requests.selectExpr(
        "request_id", f"posexplode({instances_sql}) AS (instance_no, instance)"
    )
    instances = exploded.selectExpr(
        f"struct(request_id, instance_no) AS {key_column}", *feature_exprs
    )
    scored = score_with_pipeline(instances, bundle, F.col(key_column)).select(
        "carried.*", "score"
    )
    ordered_scores_sql = (
        f"sort_array(collect_set(struct(instance_no, score))).score AS {variant}"
    )
    return requests.join(
        aggregate(scored, ["request_id"], ordered_scores_sql), "request_id", "left"
    )


def required_serving_features(
    champion: AnyBundle | None, challenger: AnyBundle | None
) -> tuple[str, ...]:
    """Return the features a request must provide. If both models are given, their features must match."""
    feature_sets = {bundle.features for bundle in (champion, challenger) if bundle}
    if len(feature_sets) != 1:
        raise ValueError("Serving needs one model, or two that take the same features.")
    return feature_sets.pop()


def score_requests(
    requests: DataFrame,
    champion: AnyBundle | None = None,
    challenger: AnyBundle | None = None,
    canary_pct: int = 10,
) -> DataFrame:
    """Validate, route and score raw requests with tree or pipeline bundles.

    Adds the columns from ``parse_requests``, plus ``variant_name``, ``model_name`` and ``accepted``. Also adds
    ``RESPONSE_COLUMNS`` and their JSON encoding as ``response``, which are null for rejected requests.
    """
    parsed = parse_requests(
        requests, len(required_serving_features(champion, challenger))
    )
    if challenger:
        routed = route_canary(parsed, canary_pct, has_champion=champion is not None)
    else:
        routed = parsed.selectExpr("*", f"{text(CHAMPION)} AS variant_name")

    bundles = {
        name: bundle
        for name, bundle in ((CHAMPION, champion), (CHALLENGER, challenger))
        if bundle
    }
    scored = (
        materialize(routed)
        if any(isinstance(bundle, PipelineBundle) for bundle in bundles.values())
        else routed
    )
    for variant, bundle in bundles.items():
        scored = _with_request_scores(scored, bundle, variant)

    def case_by_variant(values: Iterable[str]) -> str:
        cases = (
            f"WHEN {text(variant)} THEN {value}"
            for variant, value in zip(bundles, values)
        )
        return f"CASE variant_name {' '.join(cases)} END"

    threshold_sql = case_by_variant(
        double_literal(bundle.threshold) for bundle in bundles.values()
    )
    return (
        scored.selectExpr(
            f"* EXCEPT ({names(bundles)})",
            f"{case_by_variant(text(bundle.name) for bundle in bundles.values())} AS model_name",
            "verdict = 'ok' AS accepted",
            f"IF(verdict = 'ok', {case_by_variant(bundles)}, NULL) AS scores",
            f"IF(verdict = 'ok', {threshold_sql}, NULL) AS threshold",
        )
        .selectExpr(
            "*",
            "transform(scores, score -> INT(score >= threshold)) AS predictions",
            f"transform(scores, score -> bround(score, {PROBABILITY_DECIMALS})) AS probabilities",
            "BIGINT(array_size(filter(scores, score -> score >= threshold))) AS n_flagged",
        )
        .selectExpr(
            "* EXCEPT (scores)",
            f"IF(accepted, to_json(struct({names(RESPONSE_COLUMNS)})), NULL) AS response",
        )
    )


def staged_average_precision(
    payments: DataFrame, stages: Sequence[tuple[Bundle, Sequence[int]]]
) -> list[float | None]:
    """Compute each bundle's average precision at each of its tree counts in one scan, returned in input order."""
    all_margins = F.concat(
        *(predict_margins(bundle, tree_counts) for bundle, tree_counts in stages)
    )
    scored = materialize(
        filter_labelled(payments).select("label", all_margins.alias("margins"))
    )
    metrics = compute_ranking_metrics(
        scored.selectExpr("label", "posexplode(margins) AS (stage, score)"), ["stage"]
    )
    auprc_by_stage = dict(metrics.select("stage", "avg_precision").collect())
    return [
        auprc_by_stage.get(stage)
        for stage in range(sum(len(tree_counts) for _, tree_counts in stages))
    ]


def learning_curves(
    payments: DataFrame, bundles: Sequence[Bundle], step: int = 50
) -> DataFrame:
    """Compute each bundle's average precision every ``step`` trees and after the final tree."""
    stages = [
        (bundle, [*range(step, bundle.n_trees, step), bundle.n_trees])
        for bundle in bundles
    ]
    points = [
        (bundle.name, n_trees)
        for bundle, tree_counts in stages
        for n_trees in tree_counts
    ]
    rows = [
        (*point, auprc)
        for point, auprc in zip(points, staged_average_precision(payments, stages))
    ]
    return create_local_dataframe(
        payments.sparkSession,
        rows,
        "bundle_name STRING, n_trees INT, avg_precision DOUBLE",
    )
