"""Jobs that load, profile and train models on the datasets in the catalog."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.datasets import (
    importing,
    information,
    models,
    projection,
    publishing,
    statistics,
)
from tablework.datasets.catalog import Catalog
from tablework.operators.columns import cast_columns_to_string
from tablework.session import create_scratch_folder
from tablework.sources import staging
from tablework.sources.tables import read_table
from tablework.storage.store import Store

# The introductory dataset: four numeric features and three classes.
DEFAULT_DATASET_ID = 53


def dataset_load(
    spark: SparkSession,
    data_dir: str,
    dataset_id: int = DEFAULT_DATASET_ID,
    target: str | None = None,
) -> DataFrame:
    """Write a dataset's ``features``, ``targets`` and ``catalog_entry`` tables and return its values in long format.

    If the catalog entry references dedicated files, ``features`` and ``targets`` each read only the columns they need.
    """
    dataset = Catalog.read(spark, data_dir).dataset(dataset_id)
    with Store(spark, target).transaction() as txn:
        txn.replace("features", dataset.table("Feature"))
        txn.replace("targets", dataset.table("Target"))
        txn.replace("catalog_entry", dataset.entries)
    return dataset.values()


def dataset_features(
    spark: SparkSession,
    data_dir: str,
    dataset_id: int = DEFAULT_DATASET_ID,
    columns: Sequence[str] | None = None,
    use_headers: bool = False,
) -> DataFrame:
    """Return a dataset's records with one typed column per feature, optionally limited to ``columns``."""
    return (
        Catalog.read(spark, data_dir, use_headers)
        .dataset(dataset_id)
        .table("Feature", columns)
    )


def dataset_targets(
    spark: SparkSession,
    data_dir: str,
    dataset_id: int = DEFAULT_DATASET_ID,
    use_headers: bool = False,
) -> DataFrame:
    """Return a dataset's records with one typed column per target."""
    return (
        Catalog.read(spark, data_dir, use_headers).dataset(dataset_id).table("Target")
    )


def dataset_features_by_header(
    spark: SparkSession,
    data_dir: str,
    use_headers: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Write each dataset's typed features and targets using its file's header names, and return the cell values."""
    return publishing.store_tables(
        Catalog.read(spark, data_dir, use_headers), Store(spark, target)
    )


def dataset_publish(
    spark: SparkSession,
    data_dir: str,
    use_headers: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Publish each dataset to dedicated typed files, then count each column's values through the new catalog.

    The other dataset jobs can then use ``target`` as their ``data_dir``.
    """
    store = Store(spark, target)
    publishing.publish(Catalog.read(spark, data_dir, use_headers), store)
    return publishing.count_values(Catalog.stored(store))


def dataset_variables_as_text(
    spark: SparkSession,
    data_dir: str,
    dataset_id: int = DEFAULT_DATASET_ID,
    target: str | None = None,
) -> DataFrame:
    """Return a dataset's data dictionary with all columns cast to string and its ``catalog_entry`` attached.

    The entry is stored in the ``dataset_id`` column metadata. If ``target`` is set, it is also written there.
    """
    dataset = Catalog.read(spark, data_dir).dataset(dataset_id)
    if target:
        Store(spark, target).replace("catalog_entry", dataset.entries)
    entry_json = json.dumps(dataset.metadata.asDict(recursive=True))
    return cast_columns_to_string(dataset.variables).withMetadata(
        "dataset_id", {"catalog_entry": entry_json}
    )


def dataset_import(
    spark: SparkSession, data_dir: str, target: str | None = None, position: int = 26
) -> DataFrame:
    """Import each CSV export as a dataset with its target column at ``position``, and return the variable profiles."""
    store = Store(spark, target)
    scratch_dir = create_scratch_folder(spark, "imports")
    staging.stage_exports(
        read_table(spark, data_dir, "call_csv_lines"), f"{scratch_dir}/files"
    )
    dataset_name = F.format_string("Export %s", "dataset_id")
    importing.import_csv_files(
        store,
        f"{scratch_dir}/files",
        staging.staged_export_id(),
        dataset_name,
        position,
        line_end="\n",
    )
    return store.read("dataset_profiles")


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's size, features, targets and incomplete records."""
    return statistics.summarize_datasets(Catalog.read(spark, data_dir))


def dataset_variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each variable and validate the missing-value metadata declared by the dataset provider."""
    return statistics.profile_variables(Catalog.read(spark, data_dir))


def dataset_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize numeric features by class for each classification dataset."""
    return statistics.summarize_classes(Catalog.read(spark, data_dir))


def dataset_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features of each dataset."""
    return statistics.feature_correlations(Catalog.read(spark, data_dir))


def dataset_feature_ranking(
    spark: SparkSession, data_dir: str, n_levels: int = 10
) -> DataFrame:
    """Rank each dataset's numeric and categorical features by mutual information with each target."""
    return information.rank_features(Catalog.read(spark, data_dir), n_levels)


def dataset_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on each classification dataset and return predictions for its held-out records."""
    return models.classify(Catalog.read(spark, data_dir))


def dataset_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on each regression dataset and return predictions for its held-out records."""
    return models.regress(Catalog.read(spark, data_dir))


def dataset_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Group the records of each clustering dataset into ``k`` clusters."""
    return models.cluster(Catalog.read(spark, data_dir), k)


def dataset_principal_components(
    spark: SparkSession, data_dir: str, n_components: int = 2, target: str | None = None
) -> DataFrame:
    """Project each dataset onto its top principal components and write the ``component_weights`` table."""
    return projection.principal_components(
        Catalog.read(spark, data_dir), Store(spark, target), n_components
    )
