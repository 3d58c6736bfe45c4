"""Shared DuckDB SQL fragments used to build the queries' ``*_SQL`` statements."""

from __future__ import annotations

SIX_FEATURES = "predcn_central_2, predss_r1_4, pssm_r1_3_t, aa_freq_central_m, pssm_r2_m1_l, pssm_r1_m2_r"

IS_USABLE = """coalesce(label IN (0, 1) AND isfinite(aa_freq_central_m) AND predcn_central_2 IS NOT NULL
    AND predss_r1_4 IS NOT NULL AND pssm_r1_3_t IS NOT NULL AND pssm_r2_m1_l IS NOT NULL
    AND pssm_r1_m2_r IS NOT NULL, false)"""

HASH_SPLIT = (
    "CASE WHEN md5('split|' || pair_id) < 'cccccccc' THEN 'train' ELSE 'test' END"
)

BY_ID = "pair_id"
BY_DIGEST = "md5(CAST(pair_id AS VARCHAR)), pair_id"

CLASS_COUNTS = (
    "count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives"
)

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND round(prediction) = 1) AS tp,
    count(*) FILTER (label = 0 AND round(prediction) = 1) AS fp,
    count(*) FILTER (label = 0 AND round(prediction) <> 1) AS tn,
    count(*) FILTER (label = 1 AND round(prediction) <> 1) AS fn"""

F1_AND_RECALL = (
    "2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, tp / nullif(tp + fn, 0) AS recall"
)

CATEGORIES = """categories AS (
    SELECT predss_r1_4 AS category, count(*) AS n_rows,
           CAST(row_number() OVER (ORDER BY count(*) DESC, encode(predss_r1_4)) - 1 AS INTEGER) AS category_index
    FROM residue_pairs WHERE predss_r1_4 IS NOT NULL GROUP BY predss_r1_4
)"""

LABELLED_VECTORS = f"""{CATEGORIES}, vectors AS (
    SELECT pair_id, label,
           CAST([predcn_central_2, category_index, pssm_r1_3_t, aa_freq_central_m, pssm_r2_m1_l, pssm_r1_m2_r]
                AS DOUBLE[]) AS features
    FROM residue_pairs JOIN categories ON category = predss_r1_4
    WHERE {IS_USABLE}
)"""

ATTRIBUTES = r"""attributes AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS pos, line_no, line, contains(line, '{') AS nominal,
           regexp_extract_all(line, '[^\s\pZ\x0b\x1c-\x1f\x85]+')[2] AS attr_name
    FROM header_lines WHERE contains(line, '@attribute')
)"""

ACCEPTED_LINES = f"""{ATTRIBUTES}, accepted AS (
    SELECT * FROM (SELECT *, string_split(line, ',') AS fields FROM raw_lines)
    WHERE len(fields) = (SELECT count(*) FROM attributes)
)"""


def text(field: str) -> str:
    return f"nullif(nullif(trim({field}, ' '), ''), '?')"


def parse_decimal(field: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_integer(field: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({field} AS {data_type}) END"


def field_named(name: str) -> str:
    return f"fields[(SELECT min(pos) FROM attributes WHERE attr_name = '{name}')]"


CURATED_COLUMNS = f"""
    {parse_decimal(field_named("PredCN_central_2"))} AS predcn_central_2,
    {text(field_named("PredSS_r1_4"))} AS predss_r1_4,
    {parse_decimal(field_named("PSSM_r1_3_T"))} AS pssm_r1_3_t,
    {parse_decimal(field_named("AA_freq_central_M"))} AS aa_freq_central_m,
    {parse_decimal(field_named("PSSM_r2_-1_L"))} AS pssm_r2_m1_l,
    {parse_decimal(field_named("PSSM_r1_-2_R"))} AS pssm_r1_m2_r,
    {parse_integer(field_named("class"))} AS label"""

FIELD_CELLS = f"""{ACCEPTED_LINES}, cells AS (
    SELECT line_id, pos, label, {text("field")} AS value, {parse_decimal("field")} AS number
    FROM (
        SELECT line_id, generate_subscripts(fields, 1) AS pos, unnest(fields) AS field,
               CASE {text(field_named("class"))} WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label
        FROM accepted
    )
)"""


def ranked_in_class(source: str, order_by: str) -> str:
    """Return the ``ranked`` CTE: labelled rows of ``source``, with ``kept`` flagging those undersampling retains."""
    return f"""ranked AS (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY {order_by})
                  <= (SELECT least(count(*) FILTER (label = 0), count(*) FILTER (label = 1)) FROM {source}) AS kept
        FROM {source} WHERE label IN (0, 1)
    )"""


def with_mid_rank(source: str, partition_by: str, score_col: str) -> str:
    """Return a subquery that adds each row's rank by ``score_col`` within its partition, averaging tied ranks."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col})
                  + (count(*) OVER (PARTITION BY {partition_by}, {score_col}) - 1) / 2 AS mid_rank
        FROM {source}
    )"""


# ROC AUC via the Mann-Whitney rank-sum formula, aggregated over the output of ``with_mid_rank``.
RANK_SUM_AUC = """(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""
