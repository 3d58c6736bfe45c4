"""Assign zero-based indices to categories by descending frequency, breaking ties in byte order.

The ordering matches MLlib's ``StringIndexer``, but this index is a table, so it supports any cardinality,
and a null or unseen category maps to null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    when,
)

from pairsift.functions.columns import array_literal
from pairsift.operators.ordering import with_row_number
from pairsift.runtime import create_report_df
from pairsift.sources.files import read_json, write_json
from pairsift.sources.store import write_scratch_table

# Attributes within these category count and length limits are looked up in an array literal, avoiding a join.
MAX_LISTED = 64
MAX_INLINE_BYTES = 1024
# Otherwise, up to this many of the most frequent categories are broadcast, with join keys of at most 65 bytes.
MAX_BROADCAST = 1 << 18
# Up to this many short categories, across all attributes, are collected in order instead of ranked with a shuffle.
MAX_FETCHED = 4096

_SCHEMA = "attribute string, category string, n_rows bigint, category_index int"
_SUMMARY_FILE = "_summary.json"
_IS_SHORT = f"octet_length(category) <= {MAX_INLINE_BYTES} AND is_valid_utf8(category)"


@dataclass(frozen=True, eq=False)
class CategoryIndex:
    """A lookup ``table`` with one row per ``attribute`` and ``category``, holding ``n_rows`` and ``category_index``.

    ``sizes`` holds each attribute's cardinality, and ``leading`` the short categories among its top ``MAX_LISTED``.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    leading: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryIndex:
        """Index the non-null values of each of ``columns``, counted in one aggregation. Strings are not normalized."""
        if not columns:
            return cls(create_report_df(df.sparkSession, [], _SCHEMA), {}, {})
        values_df = df.unpivot([], list(columns), "attribute", "category").filter(
            "category IS NOT NULL"
        )
        return cls.from_counts(
            values_df.groupBy("attribute", "category").agg(count("*").alias("n_rows"))
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> CategoryIndex:
        """Build the index from the ``n_rows`` counts per ``attribute`` and non-null ``category``."""
        order = [desc("n_rows"), asc("category")]
        sorted_df = counts.orderBy(*order).selectExpr(
            "attribute", f"if({_IS_SHORT}, category, NULL) category", "n_rows"
        )
        rows = sorted_df.take(MAX_FETCHED + 1)
        if len(rows) > MAX_FETCHED or any(row.category is None for row in rows):
            return cls._from_ranked(
                with_row_number(counts, ["attribute"], order, "place")
            )

        categories_by_attribute: dict[str, list[str]] = {}
        entries = []
        for row in rows:
            seen_categories = categories_by_attribute.setdefault(row.attribute, [])
            entries.append(row.asDict() | {"category_index": len(seen_categories)})
            seen_categories.append(row.category)
        return cls(
            create_report_df(counts.sparkSession, entries, _SCHEMA),
            sizes={
                attribute: len(categories)
                for attribute, categories in categories_by_attribute.items()
            },
            leading={
                attribute: categories[:MAX_LISTED]
                for attribute, categories in categories_by_attribute.items()
            },
        )

    @classmethod
    def _from_ranked(cls, ranked_df: DataFrame) -> CategoryIndex:
        entries_df = ranked_df.selectExpr(
            "attribute", "category", "n_rows", "int(place - 1) AS category_index"
        )
        table = write_scratch_table(entries_df, "category-index")
        leading_entry = expr(
            f"if(category_index < {MAX_LISTED} AND {_IS_SHORT}, (category_index, category), NULL)"
        )
        leading = sort_array(collect_list(leading_entry))["category"]
        summary = (
            table.groupBy("attribute")
            .agg(count("*").alias("size"), leading.alias("leading"))
            .collect()
        )
        return cls(
            table,
            {row.attribute: row.size for row in summary},
            {row.attribute: row.leading for row in summary},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryIndex:
        return cls(
            spark.read.schema(_SCHEMA).parquet(path),
            **read_json(spark, f"{path}/{_SUMMARY_FILE}"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, which can also be read as a plain Parquet table."""
        is_small = sum(self.sizes.values()) <= MAX_FETCHED
        (self.table.coalesce(1) if is_small else self.table).write.parquet(path)
        write_json(
            self.table.sparkSession,
            f"{path}/{_SUMMARY_FILE}",
            {"sizes": self.sizes, "leading": self.leading},
        )

    def size(self, attribute: str) -> int:
        """Return the number of categories of an attribute."""
        return self.sizes.get(attribute, 0)

    def listed(self, attribute: str) -> list[str] | None:
        """Return all categories of an attribute in index order, or None if they are too many or too long to inline."""
        leading = list(self.leading.get(attribute, ()))
        return leading if len(leading) == self.size(attribute) else None

    def attach(
        self, df: DataFrame, attribute: str, category: Column, output: str
    ) -> DataFrame:
        """Add the index of ``category`` as the int column ``output``. Null and unseen categories map to null."""
        categories = self.listed(attribute)
        if categories is None:
            return self._attach_by_join(df, attribute, category, output)
        position = array_position(array_literal(categories, "array<string>"), category)
        return df.withColumn(output, when(position > 0, position - 1).cast("int"))

    def replace(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Drop each of ``columns`` and append its category index as a double under the same name."""
        for column in columns:
            indexed_df = self.attach(df, column, col(column), "_number").drop(column)
            df = indexed_df.withColumn(column, col("_number").cast("double")).drop(
                "_number"
            )
        return df

    def _attach_by_join(
        self, df: DataFrame, attribute: str, category: Column, output: str
    ) -> DataFrame:
        """Broadcast-join the frequent categories and shuffle-join the rest, keeping hot keys out of the shuffle."""
        lookup_df = self.table.filter(col("attribute") == attribute)
        lookup_df = lookup_df.select(
            _join_key(col("category")).alias("_key"),
            col("category_index").alias(output),
        )
        frequent_df = broadcast(lookup_df.filter(col(output) < MAX_BROADCAST))
        joined_df = df.withColumn("_key", _join_key(category)).join(
            frequent_df, "_key", "left"
        )
        if self.size(attribute) <= MAX_BROADCAST:
            return joined_df.select(*df.columns, output)

        is_resolved = col(output).isNotNull() | col("_key").isNull()
        rare_df = (
            joined_df.filter(~is_resolved)
            .drop(output)
            .join(lookup_df.filter(col(output) >= MAX_BROADCAST), "_key", "left")
        )
        return (
            joined_df.filter(is_resolved)
            .unionByName(rare_df)
            .select(*df.columns, output)
        )


def _join_key(category: Column) -> Column:
    is_short = octet_length(category) <= 64
    return when(is_short, concat(lit("="), category)).otherwise(
        concat(lit("#"), sha2(category, 256))
    )


def flag_categories(df: DataFrame, index: CategoryIndex, column: str) -> DataFrame:
    """Add ``category_index`` and ``status`` (known, missing or unseen) for data the index was not fitted on.

    Missing and unseen categories share the index after the last known category.
    """
    category_index = col("category_index")
    status = (
        when(category_index.isNotNull(), "known")
        .when(col(column).isNull(), "missing")
        .otherwise("unseen")
    )
    indexed_df = index.attach(df, column, col(column), "category_index")
    return indexed_df.withColumns(
        {
            "status": status,
            "category_index": coalesce(category_index, lit(index.size(column))),
        }
    )
