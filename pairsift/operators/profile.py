"""Single-pass data profiling for every attribute of wide CSV lines.

Each profile builds on ``count_field_values``, so values are pre-aggregated before the shuffle and
high-cardinality attributes are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from pairsift.functions.columns import quoted
from pairsift.functions.fields import as_whole, is_integer
from pairsift.functions.metrics import count_where
from pairsift.operators import roc
from pairsift.operators.balance import IS_LABELLED
from pairsift.operators.ordering import compute_quantile_edges
from pairsift.operators.wide import count_field_values
from pairsift.sources.header import Attribute, Header

# Ordered from narrowest to widest.
COLUMN_TYPES = ("int", "bigint", "double", "string")

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a relative standard error of about 0.8%.
REGISTER_BITS = 14

# Spark uses vectorised Parquet reads and whole-stage code generation only for up to 100 columns.
COLUMNS_PER_SCAN = 80


def _join_attribute_stats(
    attributes: Iterable[Attribute], stats: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left-join ``stats`` to the attributes. It has at most one row per ``pos``, so it is safe to broadcast."""
    attributes_df = (
        Header(tuple(attributes))
        .to_frame(stats.sparkSession)
        .select("pos", "attr_name", *extra_cols)
    )
    return attributes_df.join(broadcast(stats), "pos", "left")


def infer_types(lines: DataFrame, header: Header) -> DataFrame:
    """Return each attribute's ``n_null`` and ``inferred_type``, the narrowest of ``COLUMN_TYPES`` that fits all values."""
    text = col("text")
    type_index = (
        when(as_whole(text, "int").isNotNull(), 0)
        .when(as_whole(text, "bigint").isNotNull(), 1)
        .when(isnotnull("number"), 2)
        .when(text.isNotNull(), 3)
    )
    widest_type = get(lit(list(COLUMN_TYPES)), F.max(type_index)).alias("inferred_type")
    stats = (
        count_field_values(lines, header)
        .groupBy("pos")
        .agg(count_where("text IS NULL", "n_null", "n_rows"), widest_type)
    )
    return _join_attribute_stats(header, stats).fillna(
        {"n_null": 0, "inferred_type": "string"}
    )


def check_domains(lines: DataFrame, header: Header) -> DataFrame:
    """Count missing (``n_null``), in-domain (``n_valid``) and out-of-domain (``n_invalid``) values per attribute."""
    text = col("text")
    kind = col("kind")
    in_range = expr("number BETWEEN low AND high")
    in_domain = (
        when(kind == "members", array_contains("members", text))
        .when(kind == "integer", is_integer(text) & in_range)
        .when(kind == "real", in_range)
        .otherwise(True)
    )
    domains = broadcast(header.to_frame(lines.sparkSession))
    validated = (
        count_field_values(lines, header)
        .join(domains, "pos")
        .withColumn("allowed", in_domain)
    )
    stats = validated.groupBy("pos").agg(
        count_where("text IS NULL", "n_null", "n_rows"),
        count_where("text IS NOT NULL AND allowed", "n_valid", "n_rows"),
        count_where("text IS NOT NULL AND allowed IS NOT TRUE", "n_invalid", "n_rows"),
    )
    return _join_attribute_stats(header, stats).fillna(0)


def estimate_distinct(lines: DataFrame, header: Header) -> DataFrame:
    """Return each attribute's exact non-null count ``n_filled`` and a ``distinct_estimate`` of its string values.

    HyperLogLog sketches are shuffled instead of the values.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("text"), REGISTER_BITS))
    by_attribute = (
        count_field_values(lines, header).filter("text IS NOT NULL").groupBy("pos")
    )
    stats = by_attribute.agg(
        F.sum("n_rows").alias("n_filled"), estimate.alias("distinct_estimate")
    )
    return _join_attribute_stats(header, stats).fillna(0)


def compute_attribute_aucs(lines: DataFrame, header: Header) -> DataFrame:
    """Return the univariate ROC ``auc`` and the underlying class counts for each numeric attribute."""
    numeric_counts = count_field_values(
        lines, header, header.numeric, by_class=True
    ).filter(f"number IS NOT NULL AND {IS_LABELLED}")
    aucs = roc.compute_auc_from_counts(
        roc.count_by_score(numeric_counts, ["pos"], "number", copies="n_rows"), ["pos"]
    )
    return _join_attribute_stats(header.numeric, aucs).fillna(
        0, ["negatives", "positives"]
    )


def compute_bin_edges(lines: DataFrame, header: Header, bins: int = 32) -> DataFrame:
    """Return ``n_values`` and ``edge`` per non-empty numeric attribute and ``edge_no`` from 1 to ``bins - 1``.

    Applies ``compute_quantile_edges`` to the value counts, which is exact and cheaper than adding every
    value to a quantile sketch.
    """
    numeric_counts = count_field_values(lines, header, header.numeric).filter(
        "number IS NOT NULL"
    )
    value_counts = numeric_counts.groupBy("pos", col("number").alias("value")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    edges = compute_quantile_edges(value_counts, ["pos"], bins)
    named_edges = edges.join(broadcast(header.to_frame(lines.sparkSession)), "pos")
    return named_edges.select("pos", "attr_name", "edge_no", "n_values", "edge")


def summarise_columns(df: DataFrame, header: Header) -> DataFrame:
    """Compute summary statistics for each column of a typed wide table.

    Returns ``n_filled`` for all columns, and ``min_value``, ``max_value`` and ``abs_total`` for numeric ones.
    """

    def unpivot_column_batch(first_slot: int) -> DataFrame:
        attributes = header.attributes[first_slot : first_slot + COLUMNS_PER_SCAN]
        exprs = (
            (
                f"nvl2({quoted(attr.name)}, 0D, NULL)"
                if attr.nominal
                else quoted(attr.name)
            )
            for attr in attributes
        )
        unpivoted = df.selectExpr(
            f"posexplode(array({', '.join(exprs)})) AS (offset, value)"
        )
        return unpivoted.selectExpr(f"offset + {first_slot + 1} AS pos", "value")

    # Four aggregates over unpivoted rows run several times faster than four aggregates per column.
    unpivoted = reduce(
        DataFrame.union,
        map(unpivot_column_batch, range(0, len(header), COLUMNS_PER_SCAN)),
    )
    aggregates = {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "abs_total": F.sum(F.abs("value")),
    }
    stats = unpivoted.groupBy("pos").agg(
        count("value").alias("n_filled"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    numeric_stat_exprs = (f"if(nominal, NULL, {name}) AS {name}" for name in aggregates)
    summary = _join_attribute_stats(header, stats, "nominal").fillna(0, ["n_filled"])
    return summary.selectExpr("pos", "attr_name", "n_filled", *numeric_stat_exprs)
