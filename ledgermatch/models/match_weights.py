"""Unsupervised estimation of per-field Fellegi-Sunter match weights for record pairs.

A weight compares a field's agreement rate among true matches (m) with its chance rate (u).

- u is computed over all pairs without a cross join: the number of agreeing pairs is the sum, over
  the field's values, of switch rows times bank rows.
- m is estimated from pairs that share a blocking key, which are counted the same way.
  Expectation-maximization uses the remaining fields to separate matches from non-matches.
  Candidate pairs grow quadratically with block size, so each is weighted by one over the row count
  of its block's larger side. A block's true matches then have a total weight of at most one.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import COLLECT_SALTS_EXPR, join_salted, with_salt
from ledgermatch.functions.expressions import aggregate
from ledgermatch.functions.references import canonical_utr
from ledgermatch.functions.rules import SIDE_COUNT_EXPRS, payee_prefix
from ledgermatch.sources.workspace import materialize

# Comparison fields and the SQL expression compared for each. Nulls never agree.
FIELDS = {
    "reference": f"nullif({canonical_utr('utr')}, '')",
    "amount": "amount_minor",
    "payee": payee_prefix(),
    "settlement_date": "settlement_date",
    "currency": "currency",
    "status": "status",
}

# The fields in each blocking key. Every field is left out of at least one rule.
BLOCKING_RULES = (
    ("reference",),
    ("amount", "payee"),
    ("amount", "settlement_date"),
    ("payee", "settlement_date"),
)

EM_ITERATIONS = 200


def select_comparison_fields(
    records: DataFrame, fields: Mapping[str, str] = FIELDS
) -> DataFrame:
    """Select `side` and each comparison field cast to string."""
    return records.selectExpr(
        "side", *(f"string({fields[name]}) AS {name}" for name in fields)
    )


def chance_agreement(df: DataFrame) -> DataFrame:
    """Count all switch-bank pairs (`couples`) and agreeing pairs (`agreeing_couples`) per field."""
    unpivoted = df.unpivot("side", None, "field", "value")
    switch_rows = "cast(switch_rows AS decimal(19, 0))"
    return aggregate(
        aggregate(unpivoted, ["value", "field"], *SIDE_COUNT_EXPRS),
        ["field"],
        f"sum(if(value IS NULL, 0, {switch_rows} * bank_rows)) AS agreeing_couples",
        f"sum({switch_rows}) * sum(bank_rows) AS couples",
    )


def block_agreement(df: DataFrame, blockings: Sequence[Sequence[str]]) -> DataFrame:
    """Count weighted within-block pairs (`couples`) agreeing on at least the fields in each `mask`.

    Bit i of a mask represents field i. Blocks are grouped by `fixed`, the blocking rule's mask, and
    `crowd`, the log2 row count of the larger side. All blocks with rows on both sides are included.
    """
    names = df.drop("side").columns
    masks = ", ".join(
        str(sum(1 << names.index(name) for name in rule)) for rule in blockings
    )

    def hash_fields(mask: str) -> str:
        field_hashes = (
            f"if(getbit({mask}, {bit}) = 1, xxhash64({name}), 0)"
            for bit, name in enumerate(names)
        )
        return f"xxhash64({', '.join(field_hashes)})"

    non_null_mask = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(names)
    )
    rows = df.selectExpr(
        "*", f"{non_null_mask} AS known", "monotonically_increasing_id() AS row_no"
    )
    rows = rows.selectExpr("*", f"explode(array({masks})) AS fixed").where(
        "fixed & known = fixed"
    )
    rows = with_salt(rows.selectExpr("*", f"{hash_fields('fixed')} AS block"), "row_no")
    blocks = aggregate(rows, ["block", "fixed"], *SIDE_COUNT_EXPRS, COLLECT_SALTS_EXPR)
    block_rows = join_salted(
        rows, blocks.where("least(switch_rows, bank_rows) > 0"), ["block", "fixed"]
    )
    masked = block_rows.selectExpr(
        "* EXCEPT (switch_rows, bank_rows)",
        "int(log2(greatest(switch_rows, bank_rows))) AS crowd",
        "greatest(switch_rows, bank_rows) AS larger_side",
        f"explode(sequence(0, {2 ** len(names) - 1})) AS mask",
    ).where("mask & fixed = fixed AND mask & known = mask")
    group_cols = ["fixed", "crowd", "mask"]
    groups = aggregate(
        masked, [hash_fields("mask"), *group_cols, "larger_side"], *SIDE_COUNT_EXPRS
    )
    weighted_pairs = (
        "cast(double(switch_rows) * bank_rows / larger_side AS decimal(28, 14))"
    )
    return aggregate(groups, group_cols, f"double(sum({weighted_pairs})) AS couples")


def count_exact_patterns(
    agreement_counts: pd.DataFrame, num_fields: int
) -> pd.DataFrame:
    """Count the pairs that agree on exactly the fields in each mask, using inclusion-exclusion."""
    table = agreement_counts.pivot(
        index=["fixed", "crowd"], columns="mask", values="couples"
    )
    table = (
        table.reindex(columns=range(2**num_fields))
        .astype(float)
        .fillna(0.0)
        .sort_index()
    )
    counts = table.to_numpy(copy=True)
    masks = np.arange(2**num_fields)
    for bit in 1 << np.arange(num_fields):
        masks_without_bit = masks[masks & bit == 0]
        counts[:, masks_without_bit] -= counts[:, masks_without_bit | bit]
    return pd.DataFrame(counts.clip(min=0), table.index)


def _estimate_m_probabilities(patterns: pd.DataFrame, u: np.ndarray) -> np.ndarray:
    """Estimate each field's m by expectation-maximization over the distinct agreement patterns."""
    blocking_masks, log_block_sizes = (
        patterns.index.get_level_values(name).to_numpy(int)
        for name in ("fixed", "crowd")
    )
    counts = patterns.to_numpy()
    bits = 1 << np.arange(len(u))
    agrees = np.arange(2 ** len(u))[:, None] & bits > 0
    # Blocking fields agree by construction, so they provide no evidence.
    is_evidence = blocking_masks[:, None, None] & bits == 0
    # A record has at most one true match, which bounds the match rate within its block.
    max_rate = 0.5 ** log_block_sizes[:, None]

    def likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(is_evidence, np.where(agrees, rates, 1 - rates), 1).prod(axis=2)

    match_rate, m = max_rate / 2, np.full(len(u), 0.9)
    for _ in range(EM_ITERATIONS):
        p_match = match_rate * likelihood(m)
        p_non_match = (1 - match_rate) * likelihood(u)
        matches = (counts * p_match / (p_match + p_non_match))[:, :, None]
        match_rate = np.minimum(
            matches.sum(axis=1) / counts.sum(axis=1, keepdims=True), max_rate
        )
        agreeing_matches, total_matches = (
            (matches * mask).sum(axis=(0, 1))
            for mask in (agrees & is_evidence, is_evidence)
        )
        m = (agreeing_matches + 0.5) / (total_matches + 1)
    return m


def estimate_match_weights(
    records: DataFrame,
    fields: Mapping[str, str] = FIELDS,
    blockings: Sequence[Sequence[str]] = BLOCKING_RULES,
) -> DataFrame:
    """Estimate each field's m and u probabilities and log2 agreement and disagreement weights."""
    values = materialize(select_comparison_fields(records, fields))
    u_pdf = (
        chance_agreement(values)
        .selectExpr(
            "field", "(agreeing_couples + 0.5D) / (couples + 1) AS u_probability"
        )
        .toPandas()
        .sort_values("field")
    )
    patterns = count_exact_patterns(
        block_agreement(values, blockings).toPandas(), len(fields)
    )
    u = u_pdf.set_index("field")["u_probability"].reindex(list(fields))
    m = pd.Series(_estimate_m_probabilities(patterns, u.to_numpy()), u.index)[
        u_pdf["field"]
    ].to_numpy()
    probabilities = records.sparkSession.createDataFrame(
        u_pdf.assign(m_probability=m),
        "field string, u_probability double, m_probability double",
    )
    return probabilities.selectExpr(
        "field",
        "m_probability",
        "u_probability",
        "log2(m_probability / u_probability) AS agreement_weight",
        "log2((1 - m_probability) / (1 - u_probability)) AS disagreement_weight",
    )
