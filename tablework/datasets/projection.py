"""Principal component analysis (PCA) of the numeric features of all catalogued datasets at once.

One pass computes each dataset's Gram matrix. Its size depends only on the number of features, so a single task can
compute its eigenvectors. A second pass projects the records onto them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.datasets.catalog import Catalog, is_numeric
from tablework.datasets.models import with_scaled_features
from tablework.operators.joins import lookup_join
from tablework.operators.regression import dot
from tablework.session import repartition_if_small
from tablework.storage.store import Store

# Components with an explained variance ratio below this threshold are dropped as floating-point noise.
_MIN_VARIANCE_SHARE = 1e-9

_COMPONENT_SCHEMA = (
    "dataset_id bigint, component_no int, variance_share double, weights array<double>"
)


def principal_components(
    catalog: Catalog, store: Store, n_components: int = 2
) -> DataFrame:
    """Return each record's ``score`` on its dataset's top components, with each component's ``variance_share``.

    Features are scaled to mean 0 and variance 1; missing or non-numeric cells and constant features become 0. Feature
    weights are stored in ``component_weights``, signed so that each component's largest-magnitude weight is positive.
    """
    records = catalog.attach(
        repartition_if_small(catalog.records, "record_id"),
        catalog.entries.select("dataset_id"),
        "semi",
    )
    points = with_scaled_features(catalog, records, records)
    partial_sums = points.select("dataset_id", "features").mapInArrow(
        _sum_cross_products, "dataset_id bigint, sums array<double>"
    )
    gram_entries = partial_sums.select("dataset_id", F.posexplode("sums")).groupBy(
        "dataset_id", "pos"
    )
    gram_entries = gram_entries.agg(F.sum("col").alias("total")).groupBy("dataset_id")
    top_components = gram_entries.applyInArrow(
        lambda entries: _compute_eigenvectors(n_components, entries), _COMPONENT_SCHEMA
    )

    sorted_variables = F.sort_array(
        F.collect_list(F.struct("var_position", "var_name"))
    ).alias("variables")
    variables = (
        catalog.features()
        .filter(is_numeric())
        .groupBy("dataset_id")
        .agg(sorted_variables)
    )
    with store.transaction() as txn:
        components = txn.replace("components", top_components)
        variable_weight = F.explode(F.arrays_zip("variables", "weights"))
        weights = components.join(variables, "dataset_id").withColumn(
            "of", variable_weight
        )
        weights = weights.selectExpr(
            "dataset_id", "component_no", "of.variables.*", "of.weights AS weight"
        )
        txn.replace("component_weights", weights)

    score = dot("features", "weights")
    projected = lookup_join(points, components, ["dataset_id"], measure=True)
    return projected.select(
        "dataset_id",
        "record_id",
        "component_no",
        score.alias("score"),
        "variance_share",
    )


def _sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dataset_id in pc.unique(batch["dataset_id"]).to_pylist():
            features = batch["features"].filter(
                pc.equal(batch["dataset_id"], dataset_id)
            )
            points = features.flatten().to_numpy().reshape(len(features), -1)
            yield pa.record_batch(
                {"dataset_id": [dataset_id], "sums": [(points.T @ points).ravel()]}
            )


def _compute_eigenvectors(n_components: int, gram_entries: pa.Table) -> pa.Table:
    n_features = round(len(gram_entries) ** 0.5)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_entries.sort_by("pos")["total"].to_numpy().reshape(n_features, n_features)
    )
    variance_shares = eigenvalues[::-1][:n_components] / max(
        eigenvalues.sum(), np.finfo(float).tiny
    )
    components = eigenvectors.T[::-1][: (variance_shares >= _MIN_VARIANCE_SHARE).sum()]
    return pa.table(
        {
            "dataset_id": gram_entries["dataset_id"].slice(0, len(components)),
            "component_no": np.arange(1, len(components) + 1, dtype=np.int32),
            "variance_share": variance_shares[: len(components)],
            "weights": pa.array(
                [row * np.sign(row[np.abs(row).argmax()]) for row in components],
                pa.list_(pa.float64()),
            ),
        }
    )
