"""Rank the most probable contacts per protein and sequence separation band, and compute top-k precision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, zeroifnull

from pairsift.models.predictor import Predictor
from pairsift.operators.features import has_known_categories, with_features
from pairsift.operators.lines import is_trainable, parse_features
from pairsift.operators.ordering import with_row_number
from pairsift.sources.files import write_json
from pairsift.sources.header import Header
from pairsift.sources.store import write_scratch_table, write_table
from pairsift.spec import LABEL, PROBABILITY, FeatureSpec

GAP, CHAIN_LENGTH = "pair_gap", "chain_length"
# Bucket residue pairs into short-, medium- and long-range bands by sequence separation.
SEPARATION_BAND = (
    f"CASE WHEN {GAP} < 12 THEN 'short' WHEN {GAP} < 24 THEN 'medium' ELSE 'long' END"
)
RANKING_KEYS = ["protein_id", "band"]


def store_top_contacts(
    lines: DataFrame,
    header: Header,
    predictor: Predictor,
    folder: str,
    residues_per_entry: int = 10,
) -> DataFrame:
    """Store the top-k lines per protein and band under ``lists`` in a new ``folder``, and return each group's precision.

    k is the chain length divided by ``residues_per_entry``, rounded up and clamped between 1 and the group's row
    count. Ties are broken by ascending ``line_id``. ``report.json`` counts the lines that could not be scored.
    """
    scored = write_scratch_table(
        _score_lines(lines, header, predictor), "contact-scores"
    )
    write_json(
        lines.sparkSession,
        f"{folder}/report.json",
        {"lines_left_out": lines.count() - scored.count()},
    )

    group_stats = scored.groupBy(*RANKING_KEYS).agg(
        count("*").alias("n_pairs"),
        F.sum(LABEL).alias("n_contacts"),
        F.max(CHAIN_LENGTH).alias(CHAIN_LENGTH),
    )
    k_expr = (
        f"max({CHAIN_LENGTH}) OVER (PARTITION BY protein_id) / {residues_per_entry}"
    )
    group_limits = write_scratch_table(
        group_stats.withColumn(
            "n_top", expr(f"ceil(least(greatest({k_expr}, 1), n_pairs))")
        ),
        "lists",
    )

    # Ranking splits very large proteins to handle skew. Filter to the largest k first to reduce the join input.
    [max_k] = group_limits.agg(zeroifnull(F.max("n_top"))).first()
    ranked = with_row_number(
        scored, RANKING_KEYS, [desc(PROBABILITY), asc("line_id")], "rank"
    ).filter(col("rank") <= max_k)
    top_k_rows = ranked.join(
        group_limits.select(*RANKING_KEYS, "n_top"), RANKING_KEYS
    ).filter("rank <= n_top")
    top_contacts = write_table(
        top_k_rows.select(*RANKING_KEYS, "rank", "line_id", PROBABILITY, LABEL),
        f"{folder}/lists",
    )

    true_positives = top_contacts.groupBy(*RANKING_KEYS).agg(
        F.sum(LABEL).alias("top_contacts")
    )
    return (
        group_limits.drop(CHAIN_LENGTH)
        .join(true_positives, RANKING_KEYS)
        .withColumn("top_precision", col("top_contacts") / col("n_top"))
    )


def _score_lines(lines: DataFrame, header: Header, predictor: Predictor) -> DataFrame:
    spec = predictor.spec
    required_spec = FeatureSpec(
        tuple(dict.fromkeys([*spec.attributes, GAP, CHAIN_LENGTH])), spec.categorical
    )
    valid_rows = parse_features(
        lines.select("line_id", "protein_id", "line"), header, required_spec
    ).filter(is_trainable(required_spec))
    vectors = with_features(valid_rows, spec, predictor.index)
    scored = predictor.model.score(vectors.filter(has_known_categories(vectors)))
    return scored.select(
        "line_id",
        "protein_id",
        expr(f"{SEPARATION_BAND} AS band"),
        CHAIN_LENGTH,
        LABEL,
        PROBABILITY,
    )
