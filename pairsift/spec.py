"""Model feature specifications and the mapping from file attribute names to table column names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The ground-truth label is named CLASS_ATTRIBUTE in files and LABEL in tables.
CLASS_ATTRIBUTE = "class"
LABEL = "label"
PREDICTION = "prediction"
PROBABILITY = "probability"
RAW_SCORE = "raw_score"


def column_name(attribute: str) -> str:
    """The table column for an attribute, which needs no quoting: ``PSSM_r2_-1_L`` is ``pssm_r2_m1_l``."""
    return re.sub(r"\W", "_", attribute.lower().replace("-", "m"))


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered attributes of a feature vector, and which of them are categorical."""

    attributes: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.attributes:
            raise ValueError("At least one feature attribute is needed")
        unknown_attributes = sorted(set(self.categorical) - set(self.attributes))
        if unknown_attributes:
            raise ValueError(
                f"Categorical attributes that are not features: {unknown_attributes}"
            )
        if len({*self.columns, LABEL, CLASS_ATTRIBUTE}) != len(self.attributes) + 2:
            raise ValueError(
                f"Features must differ from each other and from the class: {self.attributes}"
            )

    @property
    def columns(self) -> list[str]:
        return [column_name(attribute) for attribute in self.attributes]

    @property
    def categorical_columns(self) -> list[str]:
        return [
            column_name(attribute)
            for attribute in self.attributes
            if attribute in self.categorical
        ]

    @property
    def numeric_columns(self) -> list[str]:
        return [
            column_name(attribute)
            for attribute in self.attributes
            if attribute not in self.categorical
        ]

    @property
    def schema(self) -> StructType:
        """The curated row schema: categorical features as strings, numeric features as doubles, then the label."""
        types = (
            StringType() if attribute in self.categorical else DoubleType()
            for attribute in self.attributes
        )
        return StructType(
            [*map(StructField, self.columns, types), StructField(LABEL, IntegerType())]
        )

    @property
    def file_header(self) -> list[str]:
        """The field names of a curated CSV file: the features, then the class."""
        return [*self.attributes, CLASS_ATTRIBUTE]


# A job's features: either a full FeatureSpec, or attribute names whose types are inferred from the data.
Features = FeatureSpec | Sequence[str]

# The six default features for predicting residue contacts.
CONTACT_FEATURES = FeatureSpec(
    attributes=(
        "PredCN_central_2",
        "PredSS_r1_4",
        "PSSM_r1_3_T",
        "AA_freq_central_M",
        "PSSM_r2_-1_L",
        "PSSM_r1_-2_R",
    ),
    categorical=("PredSS_r1_4",),
)
