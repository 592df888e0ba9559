"""Helpers for comparing Spark results with DuckDB or pandas reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.schemas import FEATURES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding errors cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; compare floats with `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    elif isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_in_date_order(df: DataFrame, column: str) -> list:
    """Collect one column of a single-stock DataFrame, ordered by trade date."""
    return [row[column] for row in df.orderBy("trade_date").collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from its definition by comparing every positive-negative pair."""
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def build_design_matrix(
    pdf: pd.DataFrame, train_mask: pd.Series, one_hot_tickers: bool
) -> np.ndarray:
    """Build a dense design matrix, standardized on the training rows, with an intercept column."""
    columns = [
        pdf[list(FEATURES)],
        *([pd.get_dummies(pdf.ticker)] if one_hot_tickers else []),
    ]
    values = pd.concat(columns, axis=1).to_numpy(float)
    scales = np.where(
        np.ptp(values[train_mask], axis=0) > 0, values[train_mask].std(axis=0), 1
    )
    return np.column_stack(
        [(values - values[train_mask].mean(axis=0)) / scales, np.ones(len(pdf))]
    )


def fit_reference_model(
    pdf: pd.DataFrame, train_mask: pd.Series, one_hot_tickers: bool = True
) -> pd.DataFrame:
    """Fit L2-regularized logistic regression with damped Newton steps, then score all rows."""
    design = build_design_matrix(pdf, train_mask, one_hot_tickers)
    x_train = design[train_mask]
    y_train = pdf.label[train_mask].to_numpy()
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        probs = np.exp(-np.logaddexp(0, -x_train @ weights))
        gradient = x_train.T @ (probs - y_train) + penalty @ weights
        hessian = x_train.T @ (x_train * (probs * (1 - probs))[:, None]) + penalty
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    scores = np.exp(-np.logaddexp(0, -design @ weights))
    return pdf.assign(prediction=(scores > 0.5).astype(int), score=scores)
