"""Queries that validate, profile, load and merge the wide raw data."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, transform

from pairsift.functions.columns import quoted
from pairsift.functions.fields import as_decimal
from pairsift.operators import profile, wide
from pairsift.plans import raw_data
from pairsift.plans.redelivery import CuratedTable, split_into_ordered_loads
from pairsift.queries import shared_sql as sql
from pairsift.runtime import new_scratch_path, ensure_min_partitions
from pairsift.sources.files import size_in_bytes
from pairsift.sources.tables import read_header, read_table, table_path

# Curated data is about 1/30 the size of the stored raw data.
RAW_BYTES_PER_BUCKET = 32 << 30
MIN_BUCKETS = 8

_SHAPE_AND_CLASS = MappingProxyType({"PredSS_r2_-1": "shape", "class": "class_text"})


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def validate_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return the location and rejection reason of each."""
    quarantine_result = raw_data.quarantine_invalid_lines(
        _read_raw_lines(spark, folder),
        read_header(spark, folder),
        new_scratch_path(spark, "line-faults"),
    )
    return quarantine_result.lines.select(
        "line_id", "file_name", "line_no", "n_fields", "reason"
    )


VALIDATE_RAW_LINES_SQL = f"""
WITH {sql.ATTRIBUTES}, judged AS (
    SELECT line_id, file_name, line_no, CAST(coalesce(len(fields), 0) AS INTEGER) AS n_fields,
           CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
                WHEN len(fields) < (SELECT count(*) FROM attributes) THEN 'too_few_fields'
                WHEN len(fields) > (SELECT count(*) FROM attributes) THEN 'too_many_fields'
                WHEN trim({sql.field_named("class")}, ' ') NOT IN ('0', '1') THEN 'bad_class' END AS reason
    FROM (SELECT *, string_split(line, ',') AS fields FROM raw_lines)
)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def infer_raw_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer, write and return the schema, with each attribute's narrowest type and null count."""
    path = new_scratch_path(spark, "raw-schema")
    return raw_data.store_inferred_schema(
        _read_raw_lines(spark, folder), read_header(spark, folder), path
    )


INFER_RAW_COLUMN_TYPES_SQL = f"""
WITH {sql.FIELD_CELLS}
SELECT pos, attr_name, count(line_id) - count(value) AS n_null,
       CASE count(value) WHEN 0 THEN 'string'
                         WHEN count({sql.parse_integer("value")}) THEN 'int'
                         WHEN count({sql.parse_integer("value", "BIGINT")}) THEN 'bigint'
                         WHEN count(number) THEN 'double' ELSE 'string' END AS inferred_type
FROM attributes LEFT JOIN cells USING (pos) GROUP BY pos, attr_name"""


def attribute_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, valid and invalid values per attribute against its header domain. Shifted columns show as invalid."""
    return profile.check_domains(
        ensure_min_partitions(_read_raw_lines(spark, folder)),
        read_header(spark, folder),
    )


ATTRIBUTE_DOMAIN_CHECK_SQL = rf"""
WITH {sql.FIELD_CELLS}, declared AS (
    SELECT pos, attr_name, regexp_extract(line, '^\s*\S+\s+\S+\s+(.*?)\s*$', 1) AS declaration FROM attributes
), domains AS (
    SELECT pos, attr_name, declaration LIKE '{{%}}' AS is_listed,
           string_split_regex(trim(declaration[2:-2]), '\s*,\s*') AS members,
           regexp_extract(declaration, '^(real|integer)\s*\[([^,]*),([^,]*)\]$', ['kind', 'low', 'high']) AS bounds
    FROM declared
), judged AS (
    SELECT pos, attr_name, line_id, value, {sql.parse_decimal("bounds.low")} AS low, {sql.parse_decimal("bounds.high")} AS high,
           CASE WHEN is_listed THEN list_contains(members, value)
                WHEN low IS NULL OR high IS NULL THEN true
                ELSE number BETWEEN low AND high AND (bounds.kind = 'real' OR regexp_full_match(value, '[+-]?[0-9]+'))
           END AS allowed
    FROM domains LEFT JOIN cells USING (pos)
)
SELECT pos, attr_name, count(line_id) - count(value) AS n_null, count(value) FILTER (allowed) AS n_valid,
       count(value) FILTER (allowed IS NOT TRUE) AS n_invalid
FROM judged GROUP BY pos, attr_name"""


def load_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw lines to a typed table with all attributes, then read it back and summarise its columns."""
    header = read_header(spark, folder)
    load_result = raw_data.store_wide_table(
        _read_raw_lines(spark, folder), header, new_scratch_path(spark, "wide-table")
    )
    return profile.summarise_columns(load_result.table, header)


LOAD_WIDE_TABLE_SQL = f"""
WITH {sql.FIELD_CELLS}
SELECT pos, attr_name, CASE WHEN nominal THEN count(value) ELSE count(number) END AS n_filled,
       min(number) FILTER (NOT nominal) AS min_value, max(number) FILTER (NOT nominal) AS max_value,
       sum(abs(number)) FILTER (NOT nominal) AS abs_total
FROM attributes LEFT JOIN cells USING (pos) GROUP BY pos, attr_name, nominal"""


def select_attributes_by_name(
    spark: SparkSession,
    folder: str,
    score_prefix: str = "PSSM_r2_-1_",
    texts: Mapping[str, str] = _SHAPE_AND_CLASS,
) -> DataFrame:
    """Select raw attributes by name through a SQL view.

    Attributes starting with ``score_prefix`` are parsed into the numeric ``scores`` array. ``texts`` maps
    the attributes to select as strings to their output column names.
    """
    header = read_header(spark, folder)
    view_name = "raw_attributes"
    wide.create_view(
        ensure_min_partitions(_read_raw_lines(spark, folder)),
        header,
        view_name,
        keep=["line_id"],
    )
    score_names = header.names_starting_with(score_prefix)
    selected_df = wide.select_from_view(
        spark, view_name, list(dict.fromkeys(["line_id", *score_names, *texts]))
    )
    scores = transform(
        array(*map(quoted, score_names)).cast("array<string>"), as_decimal
    )
    aliased_cols = (col(quoted(name)).alias(alias) for name, alias in texts.items())
    return selected_df.select("line_id", scores.alias("scores"), *aliased_cols)


SELECT_ATTRIBUTES_BY_NAME_SQL = f"""
WITH {sql.ACCEPTED_LINES}
SELECT line_id, [{sql.parse_decimal("fields[pos]")} FOR pos IN coalesce(positions, [])] AS scores,
       {sql.text(sql.field_named("PredSS_r2_-1"))} AS shape, {sql.text(sql.field_named("class"))} AS class_text
FROM (
    SELECT *, (SELECT list(pos ORDER BY pos) FROM attributes WHERE starts_with(attr_name, 'PSSM_r2_-1_')) AS positions
    FROM accepted
)"""


def index_nominal_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a frequency-ordered category index for every nominal attribute except the class label."""
    header = read_header(spark, folder)
    index = wide.fit_nominal_index(
        ensure_min_partitions(_read_raw_lines(spark, folder)), header
    )
    index_df = index.table.withColumn("pos", col("attribute").cast("int"))
    named_index_df = index_df.join(broadcast(header.to_frame(spark)), "pos")
    return named_index_df.select(
        "pos", "attr_name", "category", "n_rows", "category_index"
    )


_NOMINAL_INDEX = f"""{sql.FIELD_CELLS}, nominal_index AS (
    SELECT attributes.pos, attr_name, value AS category, count(*) AS n_rows,
           CAST(row_number() OVER (PARTITION BY attributes.pos ORDER BY count(*) DESC, encode(value)) - 1 AS INTEGER)
               AS category_index
    FROM attributes JOIN cells USING (pos)
    WHERE nominal AND attr_name IS DISTINCT FROM 'class' AND value IS NOT NULL
    GROUP BY attributes.pos, attr_name, value
)"""

INDEX_NOMINAL_ATTRIBUTES_SQL = f"WITH {_NOMINAL_INDEX} SELECT * FROM nominal_index"


def assemble_wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a labelled feature vector of all attributes for each line with no missing values."""
    header = read_header(spark, folder)
    output_path = new_scratch_path(spark, "wide-vectors")
    return raw_data.store_wide_vectors(
        _read_raw_lines(spark, folder), header, output_path, ["line_id"]
    ).vectors


ASSEMBLE_WIDE_FEATURES_SQL = f"""
WITH {_NOMINAL_INDEX}, entries AS (
    SELECT line_id, label, cells.pos, CASE WHEN nominal THEN category_index ELSE number END AS entry
    FROM cells JOIN attributes USING (pos)
    LEFT JOIN nominal_index ON nominal_index.pos = cells.pos AND category = value
    WHERE label IS NOT NULL AND attributes.attr_name IS DISTINCT FROM 'class'
)
SELECT line_id, list(entry ORDER BY pos) AS features, label
FROM entries GROUP BY line_id, label HAVING count(entry) = count(*)"""


def attribute_roc_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric attribute's univariate ROC AUC. Values far above or below 0.5 indicate good separation."""
    return profile.compute_attribute_aucs(
        ensure_min_partitions(_read_raw_lines(spark, folder)),
        read_header(spark, folder),
    )


ATTRIBUTE_ROC_AREAS_SQL = f"""
WITH {sql.FIELD_CELLS}, used AS (SELECT * FROM cells WHERE label IS NOT NULL AND number IS NOT NULL)
SELECT attributes.pos, attr_name, {sql.CLASS_COUNTS}, {sql.RANK_SUM_AUC} AS auc
FROM attributes LEFT JOIN {sql.with_mid_rank("used", "pos", "number")} USING (pos)
WHERE NOT nominal GROUP BY attributes.pos, attr_name"""


def attribute_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per numeric attribute, which are candidate split points for a tree."""
    return profile.compute_bin_edges(
        ensure_min_partitions(_read_raw_lines(spark, folder)),
        read_header(spark, folder),
    )


ATTRIBUTE_BIN_EDGES_SQL = f"""
WITH {sql.FIELD_CELLS}, sorted AS (
    SELECT attributes.pos, attr_name, count(*) AS n_values, list(number ORDER BY number) AS numbers
    FROM attributes JOIN cells USING (pos) WHERE NOT nominal AND number IS NOT NULL GROUP BY attributes.pos, attr_name
)
SELECT pos, attr_name, CAST(unnest(range(1, 32)) AS INTEGER) AS edge_no, n_values,
       unnest([numbers[(step * n_values + 31) // 32] FOR step IN range(1, 32)]) AS edge
FROM sorted"""


def attribute_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each attribute's cardinality to identify those that could be treated as categorical."""
    return profile.estimate_distinct(
        ensure_min_partitions(_read_raw_lines(spark, folder)),
        read_header(spark, folder),
    )


def choose_complementary_attributes(
    spark: SparkSession, folder: str, count: int = 6
) -> DataFrame:
    """Return the attributes with maximum relevance to the label and minimum redundancy, in selection order."""
    path = f"{new_scratch_path(spark, 'attribute-choice')}.json"
    return raw_data.store_selected_attributes(
        _read_raw_lines(spark, folder), read_header(spark, folder), path, count
    )


def merge_redelivered_files(
    spark: SparkSession, folder: str, n_batches: int = 2
) -> DataFrame:
    """Merge all raw lines into the curated table in ordered batches and return the result."""
    n_buckets = max(
        MIN_BUCKETS,
        size_in_bytes(spark, table_path(folder, "raw_lines")) // RAW_BYTES_PER_BUCKET,
    )
    header = read_header(spark, folder)
    table = CuratedTable(
        spark, new_scratch_path(spark, "curated-table"), n_buckets=n_buckets
    )
    for batch in split_into_ordered_loads(_read_raw_lines(spark, folder), n_batches):
        table.apply(batch, header)
    return table.read().drop("written_at")


MERGE_REDELIVERED_FILES_SQL = f"""
WITH {sql.ACCEPTED_LINES}
SELECT file_name, line_no, line_id, {sql.CURATED_COLUMNS}
FROM (SELECT * FROM accepted QUALIFY written_at = max(written_at) OVER (PARTITION BY file_name))
QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, line_no)"""
