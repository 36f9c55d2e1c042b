"""Per-group logistic regression on categorical factors.

Spark first aggregates the rows to one cell per combination of factor values, so a task's input size depends
on factor cardinality rather than row count. A cell's log-odds are an intercept plus one coefficient per
factor value; nulls contribute nothing. The fit minimizes the negative log-likelihood plus an L2 penalty (half
the sum of squared coefficients), which shrinks rare values toward zero and needs no reference level.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymap.schemas import string_columns_ddl
from tallymap.session import register_module_by_value

register_module_by_value(__name__)

INTERCEPT = "intercept"

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-6

# Sentinel index for nulls. It points to a trailing padding slot, which reads as zero and is sliced off every sum.
_NO_TERM = -1


class _DesignMatrix:
    """Sparse design matrix that stores each cell's term indices, so memory is linear in the number of cells."""

    def __init__(self, cells: pd.DataFrame, factors: Sequence[str]):
        self.terms: list[tuple[str, str | None]] = [(INTERCEPT, None)]
        columns = [np.zeros(len(cells), dtype=int)]
        for factor in factors:
            codes, values = pd.factorize(cells[factor], sort=True)
            columns.append(np.where(codes < 0, _NO_TERM, codes + len(self.terms)))
            self.terms += [(factor, value) for value in values]
        self._numbers = np.column_stack(columns)

    def per_cell(self, term_values: np.ndarray) -> np.ndarray:
        """Sum the term values for each cell: `X @ term_values`."""
        return np.append(term_values, 0)[self._numbers].sum(axis=1)

    def per_term(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum the cell values for each term: `X.T @ cell_values`."""
        sums = np.zeros(len(self.terms) + 1, dtype=cell_values.dtype)
        np.add.at(sums, self._numbers, cell_values[:, None])
        return sums[:_NO_TERM]

    def per_term_pair(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum the values of the cells shared by each pair of terms: `X.T @ diag(cell_values) @ X`."""
        sums = np.zeros((len(self.terms) + 1,) * 2)
        np.add.at(
            sums,
            (self._numbers[:, :, None], self._numbers[:, None, :]),
            cell_values[:, None, None],
        )
        return sums[:_NO_TERM, :_NO_TERM]


def _fit(
    design: _DesignMatrix, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit coefficients with Newton's method, damped so that no cell's log-odds change by more than 1 per step.

    Convergence is quadratic, so the remaining error is about the last step squared. Non-convergence fails the job.
    """
    penalty = np.r_[0.0, np.ones(len(design.terms) - 1)]
    coefficients = np.zeros(len(design.terms))
    coefficients[0] = np.log(successes.sum() / (trials - successes).sum())
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design.per_cell(coefficients)))
        gradient = (
            design.per_term(trials * probability - successes) + penalty * coefficients
        )
        hessian = design.per_term_pair(
            trials * probability * (1 - probability)
        ) + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        max_delta = np.abs(design.per_cell(step)).max()
        coefficients -= step / max(1.0, max_delta)
        if max_delta < _TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"A logistic fit has not converged after {_MAX_NEWTON_STEPS} steps."
    )


def _outcomes(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return cells["trials"].to_numpy(float), cells["successes"].to_numpy(float)


def _cells_by_group(
    df: DataFrame, group_col: str, factors: Sequence[str]
) -> GroupedData:
    sums = [F.sum(column).alias(column) for column in ("trials", "successes")]
    return df.groupBy(group_col, *factors).agg(*sums).groupBy(group_col)


def logistic_coefficients(
    df: DataFrame, group_col: str, factors: Sequence[str]
) -> DataFrame:
    """Fit `trials` and `successes` per group and return each term's `factor`, `value`, `trials` and `coefficient`.

    Groups without both successes and failures have no finite fit and produce no rows.
    """

    def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
        trials, successes = _outcomes(cells)
        if not 0 < successes.sum() < trials.sum():
            return pd.DataFrame()
        design = _DesignMatrix(cells, factors)
        return pd.DataFrame(design.terms, columns=["factor", "value"]).assign(
            trials=design.per_term(cells["trials"].to_numpy()),
            coefficient=_fit(design, trials, successes),
            **{group_col: cells[group_col].iloc[0]},
        )

    schema = f"{string_columns_ddl([group_col, 'factor', 'value'])}, trials bigint, coefficient double"
    return _cells_by_group(df, group_col, factors).applyInPandas(fit_group, schema)


def logistic_log_odds(
    df: DataFrame, group_col: str, factors: Sequence[str]
) -> DataFrame:
    """Fit `trials` and `successes` per group and return each cell's fitted `log_odds`.

    Pseudocounts of 0.5 successes and 0.5 failures are split across a group's cells, so every group has a finite fit.
    """

    def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
        trials, successes = _outcomes(cells)
        design = _DesignMatrix(cells, factors)
        coefficients = _fit(
            design, trials + 1 / len(cells), successes + 0.5 / len(cells)
        )
        return cells[[group_col, *factors]].assign(
            log_odds=design.per_cell(coefficients)
        )

    schema = f"{string_columns_ddl([group_col, *factors])}, log_odds double"
    return _cells_by_group(df, group_col, factors).applyInPandas(fit_group, schema)
