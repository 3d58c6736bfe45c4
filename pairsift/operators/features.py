"""Validate typed rows and assemble them into feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from pairsift.functions.columns import all_of, finite, quoted
from pairsift.operators.balance import IS_LABELLED
from pairsift.operators.category_index import CategoryIndex
from pairsift.spec import LABEL, FeatureSpec

FEATURES = "features"


@dataclass(frozen=True)
class FeatureLayout:
    """A vector's feature names and the cardinality of each categorical feature, keyed by zero-based slot.

    The layout is stored as MLlib attribute metadata on the ``FEATURES`` column so that tree models treat
    categories as unordered. It is preserved through filters and Parquet round trips.
    """

    names: tuple[str, ...]
    arities: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame) -> FeatureLayout:
        attrs_by_type = df.schema[FEATURES].metadata["ml_attr"]["attrs"]
        attrs = sorted(
            (attr for group in attrs_by_type.values() for attr in group),
            key=lambda attr: attr["idx"],
        )
        arities = {
            attr["idx"]: attr["num_vals"] for attr in attrs_by_type.get("nominal", [])
        }
        return cls(tuple(attr["name"] for attr in attrs), arities)

    def metadata(self) -> dict[str, Any]:
        attrs_by_type: dict[str, list[dict[str, Any]]] = {}
        for slot, name in enumerate(self.names):
            if slot in self.arities:
                attrs_by_type.setdefault("nominal", []).append(
                    {"idx": slot, "name": name, "num_vals": self.arities[slot]}
                )
            else:
                attrs_by_type.setdefault("numeric", []).append(
                    {"idx": slot, "name": name}
                )
        return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(self.names)}}

    def describe(self, vector: Column) -> Column:
        """Alias ``vector`` as the ``FEATURES`` column with this layout's metadata."""
        return vector.alias(FEATURES, metadata=self.metadata())


class FeatureRanges(NamedTuple):
    """The minimum and maximum of each feature; None if there are no rows."""

    lows: Sequence[float | None]
    highs: Sequence[float | None]

    @classmethod
    def of(cls, df: DataFrame) -> FeatureRanges:
        feature_cols = [
            expr(f"{FEATURES}[{slot}]")
            for slot in range(len(FeatureLayout.of(df).names))
        ]
        return cls(
            *df.agg(
                array(*map(F.min, feature_cols)), array(*map(F.max, feature_cols))
            ).first()
        )


def has_all_features(spec: FeatureSpec) -> Column:
    """True if no feature is null, NaN or infinite. Never null."""
    return all_of(
        [
            *(f"{quoted(column)} IS NOT NULL" for column in spec.columns),
            *map(finite, spec.numeric_columns),
        ]
    )


def has_known_categories(vectors_df: DataFrame) -> Column:
    """True if all of a row's categories are in the index. Expects the output of ``with_features``. Never null."""
    return all_of(
        f"{FEATURES}[{slot}] IS NOT NULL"
        for slot in FeatureLayout.of(vectors_df).arities
    )


def is_usable(spec: FeatureSpec) -> Column:
    """True if the row is valid for training. Never null."""
    return expr(f"{LABEL} IS NOT NULL AND {IS_LABELLED}") & has_all_features(spec)


def get_validation_errors(spec: FeatureSpec) -> Column:
    """Return a row's errors as an array of ``column_name`` and ``problem`` (missing, not_finite, not_binary)."""
    value_checks = {
        name: f"if({finite(name)}, NULL, 'not_finite')" for name in spec.numeric_columns
    }
    value_checks[LABEL] = f"if({IS_LABELLED}, NULL, 'not_binary')"
    checks = (
        f"('{name}' AS column_name, nvl2({quoted(name)}, {value_checks.get(name, 'NULL')}, 'missing') AS problem)"
        for name in spec.schema.names
    )
    return expr(
        f"filter(array({', '.join(checks)}), fault -> fault.problem IS NOT NULL)"
    )


def with_features(df: DataFrame, spec: FeatureSpec, index: CategoryIndex) -> DataFrame:
    """Add ``FEATURES``, an array of doubles in ``spec`` order, with categories replaced by their indices.

    An element is null if the feature is null or its category is not in the index.
    """
    indexed_df, feature_exprs, arities = df, [], {}
    for slot, column in enumerate(spec.columns):
        source_col = column
        if column in spec.categorical_columns:
            source_col, arities[slot] = f"_number_{slot}", index.size(column)
            indexed_df = index.attach(indexed_df, column, col(column), source_col)
        feature_exprs.append(f"double({quoted(source_col)})")
    vector = FeatureLayout(spec.attributes, arities).describe(
        expr(f"array({', '.join(feature_exprs)})")
    )
    return indexed_df.select("*", vector).drop(*(f"_number_{slot}" for slot in arities))


def build_labelled_vectors(
    df: DataFrame, spec: FeatureSpec, index: CategoryIndex, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``FEATURES`` and the label for every row that is valid for training."""
    passthrough_cols = [column for column in keep if column != LABEL]
    return with_features(df.filter(is_usable(spec)), spec, index).select(
        *passthrough_cols, FEATURES, LABEL
    )


def select_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named features in ``FEATURES``, in the order given."""
    layout = FeatureLayout.of(df)
    unknown = [name for name in names if name not in layout.names]
    if unknown:
        raise ValueError(f"The feature vectors have no entries named {unknown}")
    slots = [layout.names.index(name) for name in names]
    arities = {
        new_slot: layout.arities[old_slot]
        for new_slot, old_slot in enumerate(slots)
        if old_slot in layout.arities
    }
    vector = FeatureLayout(tuple(names), arities).describe(
        array(*(col(FEATURES)[slot] for slot in slots))
    )
    return df.select(
        *(vector if column == FEATURES else column for column in df.columns)
    )
