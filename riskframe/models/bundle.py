"""Model bundles: a classifier with its features, scaling and threshold, stored under one location.

A bundle contains either this library's boosted trees or a fitted ``pyspark.ml`` pipeline. Both load through one API.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.curves import DEFAULT_THRESHOLD
from riskframe.operators.scaling import Scaler
from riskframe.schema import FEATURES, TABLE_SCHEMAS
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.outputs import Table

BUNDLE_SCHEMA = f"{TABLE_SCHEMAS['model_bundles']}, features ARRAY<STRING>, amount_column STRING, pipeline STRING"

# The trees are sent to every task. This limit is about 45 MB; 300 full trees of depth 6 have 38,100 nodes.
MAX_NODES = 1_000_000


@dataclass(frozen=True)
class Bundle:
    """Everything needed to score a raw payment. ``nodes`` has the columns of ``riskframe.models.trees.Node``."""

    nodes: pa.Table
    scaler: Scaler = Scaler()
    threshold: float = DEFAULT_THRESHOLD
    features: tuple[str, ...] = FEATURES
    name: str = "model"

    def __post_init__(self) -> None:
        if self.nodes.num_rows > MAX_NODES:
            raise ValueError(
                f"Bundle {self.name} has {self.nodes.num_rows} nodes; the limit is {MAX_NODES}."
            )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.nodes["tree_no"].unique())

    @property
    def features_used(self) -> list[str]:
        """The features used in at least one split, in feature order."""
        used_indices = set(self.nodes["feature_no"].to_pylist())
        return [
            feature
            for index, feature in enumerate(self.features)
            if index in used_indices
        ]

    def renamed(self, features: Sequence[str]) -> "Bundle":
        """Return a copy of the bundle with its features renamed by position."""
        scaled_column = dict(zip(self.features, features, strict=True)).get(
            self.scaler.column
        )
        scaler = (
            replace(self.scaler, column=scaled_column) if scaled_column else Scaler()
        )
        return replace(self, features=tuple(features), scaler=scaler)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle as a single-row table with the schema that ``find_bundle`` expects."""
        scaler_fields = {
            f"amount_{attr}": getattr(self.scaler, attr)
            for attr in ("column", "center", "scale")
        }
        _write_bundle(
            spark,
            folder,
            self,
            threshold=self.threshold,
            nodes=self.nodes.to_pylist(),
            **scaler_fields,
        )


@dataclass(frozen=True)
class PipelineBundle:
    """A fitted pipeline that maps raw ``features`` to class probabilities. ``path`` is where it was loaded from."""

    pipeline: PipelineModel
    features: tuple[str, ...] = FEATURES
    own_threshold: float | None = None
    name: str = "model"
    path: str | None = None

    # Any scaling happens in a pipeline stage, so input rows need no preprocessing.
    scaler = Scaler()

    def __post_init__(self) -> None:
        if not any(stage.hasParam("probabilityCol") for stage in self.pipeline.stages):
            raise ValueError(f"No stage of model {self.name} gives probabilities.")

    @property
    def threshold(self) -> float:
        """The minimum score at which a row is flagged: ``own_threshold`` if set, otherwise 0.5."""
        return DEFAULT_THRESHOLD if self.own_threshold is None else self.own_threshold

    @property
    def classifier(self) -> Transformer:
        """The last pipeline stage with a ``probabilityCol`` param."""
        return next(
            stage
            for stage in reversed(self.pipeline.stages)
            if stage.hasParam("probabilityCol")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the pipeline under a unique name, then the row referencing it, so readers never see a partial write."""
        name = f"pipeline-{uuid.uuid4().hex}"
        self.pipeline.write().session(spark).save(f"{folder}/{name}")
        _write_bundle(spark, folder, self, threshold=self.own_threshold, pipeline=name)


AnyBundle = Bundle | PipelineBundle


def _bundle_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, "bundle", BUNDLE_SCHEMA)


def _write_bundle(
    spark: SparkSession, folder: str, bundle: AnyBundle, **fields: object
) -> None:
    row = {"bundle_name": bundle.name, "features": bundle.features, **fields}
    _bundle_table(spark, folder).overwrite(
        create_local_dataframe(spark, [row], BUNDLE_SCHEMA)
    )


def find_bundle(
    bundles: DataFrame, name: str | None = None, folder: str | None = None
) -> AnyBundle:
    """Load the named bundle from a table with one row per bundle, or the only bundle if ``name`` is None.

    A null threshold defaults to 0.5. Pipeline paths are resolved relative to ``folder``.
    """
    matches = (
        (bundles if name is None else bundles.filter(F.col("bundle_name") == name))
        .limit(2)
        .toArrow()
    )
    if matches.num_rows != 1:
        raise LookupError(
            f"Expected one model bundle named {name or 'anything'}, but found {matches.num_rows}."
        )
    (metadata,) = matches.drop_columns("nodes").to_pylist()
    features = tuple(metadata.get("features") or FEATURES)
    name = metadata["bundle_name"]
    if metadata.get("pipeline"):
        path = f"{folder}/{metadata['pipeline']}"
        pipeline = PipelineModel.read().session(bundles.sparkSession).load(path)
        return PipelineBundle(pipeline, features, metadata["threshold"], name, path)
    return Bundle(
        nodes=pa.Table.from_struct_array(matches["nodes"].combine_chunks().flatten()),
        scaler=Scaler(
            metadata.get("amount_column") or "amount",
            metadata["amount_center"],
            metadata["amount_scale"],
        ),
        threshold=(
            DEFAULT_THRESHOLD
            if metadata["threshold"] is None
            else metadata["threshold"]
        ),
        features=features,
        name=name,
    )


def has_bundle(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a fully saved bundle."""
    return (
        _bundle_table(spark, folder).exists()
        and not _bundle_table(spark, folder).require().isEmpty()
    )


def load_bundle(spark: SparkSession, folder: str) -> AnyBundle:
    """Load the tree or pipeline bundle saved in ``folder``, raising an error if there is none."""
    return find_bundle(_bundle_table(spark, folder).require(), folder=folder)
