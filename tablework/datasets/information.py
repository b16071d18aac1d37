"""Rank features by their mutual information with the targets, for all datasets at once.

One scan computes the bin boundaries of each numeric variable, and a second computes the joint counts. Both
aggregate before the shuffle, so a dominant dataset or value does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.datasets.catalog import Catalog, cell, is_numeric
from tablework.functions.arrays import let
from tablework.functions.numbers import parse_number
from tablework.operators.joins import lookup_join
from tablework.operators.ordered import OrderedRows
from tablework.session import checkpoint, repartition_if_small

_ROLES = ("Target", "Feature")
_VARIABLE_KEYS = ["dataset_id", "var_position"]
_PAIR_KEYS = ["dataset_id", "target_position", "feature_position"]


def rank_features(catalog: Catalog, n_levels: int = 10) -> DataFrame:
    """Compute ``information_bits`` for each target-feature pair, and its ``feature_rank`` within the target.

    Categorical values are used as is. Numeric values are binned by quantile: the bin is the floor of ``n_levels``
    times the fraction of the variable's values that are smaller. Only the ``n_pairs`` records where both target and
    feature have a valid value are counted. Ties share a rank.
    """
    variables = catalog.variables.join(catalog.entries, "dataset_id", "semi").filter(
        F.col("var_role").isin(*_ROLES)
    )
    with_bounds = variables.join(
        _level_lower_bounds(catalog, variables, n_levels), _VARIABLE_KEYS, "left"
    )
    variable = F.struct("var_position", is_numeric().alias("is_numeric"), "starts")
    by_role = [
        F.collect_list(F.when(F.col("var_role") == role, variable)).alias(role)
        for role in _ROLES
    ]
    layouts = checkpoint(with_bounds.groupBy("dataset_id").agg(*by_role))

    records = lookup_join(
        repartition_if_small(catalog.records, "record_id"),
        layouts,
        ["dataset_id"],
        measure=True,
    )
    joint_counts = (
        records.select(
            "*",
            F.inline(F.transform("Target", _discretize)).alias("target_position", "y"),
        )
        .select(
            "*",
            F.inline(F.transform("Feature", _discretize)).alias(
                "feature_position", "x"
            ),
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*_PAIR_KEYS, "x", "y")
        .count()
    )
    targets = variables.filter("var_role = 'Target'").selectExpr(
        "dataset_id", "var_position AS target_position"
    )
    features = variables.filter("var_role = 'Feature'").withColumnRenamed(
        "var_position", "feature_position"
    )
    scored_pairs = targets.join(features, "dataset_id").join(
        _mutual_information(joint_counts), _PAIR_KEYS, "left"
    )
    rank_window = Window.partitionBy("dataset_id", "target_position").orderBy(
        F.desc("information_bits")
    )
    scores = scored_pairs.select(
        *_PAIR_KEYS, "var_name", "n_pairs", "information_bits"
    ).fillna(0)
    return scores.withColumn("feature_rank", F.rank().over(rank_window))


def _level_lower_bounds(
    catalog: Catalog, variables: DataFrame, n_levels: int
) -> DataFrame:
    """Collect the minimum value of each quantile bin for every numeric variable."""
    cells = catalog.attach(
        catalog.records, variables.filter(is_numeric()).select(*_VARIABLE_KEYS)
    )
    text_counts = cells.groupBy(*_VARIABLE_KEYS, cell().alias("text")).count()
    value_counts = text_counts.groupBy(
        *_VARIABLE_KEYS, parse_number(F.col("text")).alias("number")
    ).agg(F.sum("count").alias("count"))
    value_counts = checkpoint(value_counts.dropna())
    cumulative = (
        OrderedRows.of(value_counts, _VARIABLE_KEYS, ["number"])
        .with_preceding(totals={"n_smaller": "count"})
        .rows
    )
    totals = value_counts.groupBy(*_VARIABLE_KEYS).agg(
        F.sum("count").alias("n_numbers")
    )
    bin_index = F.expr(f"{int(n_levels)} * n_smaller DIV n_numbers")
    bins = (
        lookup_join(cumulative, totals, _VARIABLE_KEYS)
        .groupBy(*_VARIABLE_KEYS, bin_index)
        .agg(F.min("number").alias("start"))
    )
    return bins.groupBy(*_VARIABLE_KEYS).agg(F.collect_list("start").alias("starts"))


def _discretize(variable: Column) -> Column:
    """Return a struct of the variable's position and the record's level: its bin number or category, as a string."""

    def find_bin(number: Column) -> Column:
        return F.when(
            F.isnotnull(number),
            F.size(F.filter(variable["starts"], lambda start: start <= number)),
        )

    text = cell(variable["var_position"])
    level = F.when(
        variable["is_numeric"], let(parse_number(text), find_bin).cast("string")
    ).otherwise(text)
    return F.struct(variable["var_position"].alias("position"), level.alias("level"))


def _mutual_information(joint_counts: DataFrame) -> DataFrame:
    """Compute the mutual information of each target-feature pair, in bits.

    To avoid a join, sum n log n over the joint counts and the grand total, and subtract it over both marginals.
    """
    x, y = F.col("x"), F.col("y")
    grouping_sets = [
        F.struct(F.when(F.lit(by_x), x), F.when(F.lit(by_y), y))
        for by_x in (True, False)
        for by_y in (True, False)
    ]
    grouped = joint_counts.select(
        *_PAIR_KEYS, "count", F.inline(F.array(*grouping_sets)).alias("x", "y")
    ).groupBy(*_PAIR_KEYS, "x", "y")
    bits = F.expr("sum(IF((x IS NULL) = (y IS NULL), n, -n) * log2(n)) / max(n)")
    by_pair = grouped.agg(F.sum("count").alias("n")).groupBy(*_PAIR_KEYS)
    return by_pair.agg(
        F.max("n").alias("n_pairs"),
        F.round(F.greatest(bits, F.lit(0.0)), 6).alias("information_bits"),
    )
