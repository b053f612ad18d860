"""SQL expressions for scorecard statistics, computed from columns of counts or proportions."""

from __future__ import annotations

# Replaces a zero share in the population stability index (PSI) to avoid an infinite logarithm.
EMPTY_BIN_SHARE = 1e-6


def gini(auc: str) -> str:
    return f"(2 * {auc} - 1)"


def weight_of_evidence(n_good: str, n_bad: str, total_good: str, total_bad: str) -> str:
    """Compute the log ratio of a group's good and bad payer shares, with 0.5 additive smoothing to keep it finite."""
    return f"ln((({n_good} + 0.5D) / ({total_good} + 0.5D)) / (({n_bad} + 0.5D) / ({total_bad} + 0.5D)))"


def psi_term(expected_share: str, actual_share: str) -> str:
    """Compute one bin's contribution to the population stability index."""
    return (
        f"(({expected_share} - {actual_share}) * ln({expected_share} / {actual_share}))"
    )


def yates_chi2(cell_count: str, row_total: str, column_total: str, n: str) -> str:
    """Compute the Yates-corrected chi-square of a 2x2 contingency table; null if a marginal total is zero.

    All four cells differ from their expected count by the same amount, so any one cell and its totals are sufficient.
    """
    corrected_diff = f"greatest(abs(double({cell_count}) * {n} - double({row_total}) * {column_total}) - {n} / 2, 0D)"
    marginal_product = f"(double({row_total}) * ({n} - {row_total})) * (double({column_total}) * ({n} - {column_total}))"
    return f"try_divide({n} * pow({corrected_diff}, 2), {marginal_product})"


def corrected_cramers_v(chi2: str, n: str, n_rows: str, n_columns: str) -> str:
    """Compute Cramer's V with Bergsma's (2013) bias correction; null if the table is too small to estimate it."""
    corrected_phi2 = f"greatest(try_divide({chi2}, {n}) - try_divide(({n_rows} - 1D) * ({n_columns} - 1), {n} - 1), 0D)"
    row_dof, column_dof = (
        f"{size} - 1 - try_divide(pow({size} - 1, 2), {n} - 1)"
        for size in (n_rows, n_columns)
    )
    min_dof = f"least({row_dof}, {column_dof})"
    return f"IF({chi2} IS NOT NULL AND {min_dof} > 0, sqrt(try_divide({corrected_phi2}, {min_dof})), NULL)"
