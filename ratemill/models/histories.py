"""Convert full series histories to NumPy matrices for recurrences that window functions cannot express.

A series has at most one row per day, so its array is small. Spark distributes the series across tasks, and each task
fits a vectorised batch with one series per matrix column.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

MAX_MATRIX_CELLS = 200_000


def to_padded_matrices(
    histories: pd.Series,
) -> Iterator[tuple[pd.Index, np.ndarray, np.ndarray]]:
    """Batch series of similar length and yield `(index, matrix, lengths)` for each batch.

    Each matrix is zero-padded and bounded in size, with one column per series.
    """
    lengths = histories.map(len).sort_values(ascending=False)
    while not lengths.empty:
        batch_size = max(MAX_MATRIX_CELLS // lengths.iloc[0], 1)
        batch_lengths = lengths.iloc[:batch_size]
        lengths = lengths.iloc[batch_size:]
        matrix = np.zeros((batch_lengths.iloc[0], len(batch_lengths)))
        for column, values in enumerate(histories[batch_lengths.index]):
            matrix[: len(values), column] = values
        yield batch_lengths.index, matrix, batch_lengths.to_numpy()
