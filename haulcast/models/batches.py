"""Feature vectors for whole Arrow batches, where a join per category would copy each row again."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How MLlib's vector type marks a dense vector.
_DENSE_VECTOR_TYPE = 1


@dataclass(frozen=True)
class BatchEncoder:
    """Each number's mean and deviation, and a row of ``effects`` for each of the ``levels``.

    The row after the last level's is that of unseen levels.
    """

    scales: Sequence[Sequence[float]]
    clip: float | None
    levels: pa.Array
    effects: np.ndarray

    def vectors(self, choices: pa.Array, *inputs: pa.Array) -> pa.Array:
        """Dense vectors from the numbers and then the levels. ``choices`` pick among effects."""
        numbers = inputs[: len(self.scales)]
        levels = inputs[len(self.scales) :]
        columns = [
            self._distances(each, *scale) for each, scale in zip(numbers, self.scales)
        ]
        places = pc.index_in(pa.chunked_array(levels), self.levels).fill_null(
            len(self.levels)
        )
        chosen = self.effects[
            places.to_numpy().reshape(len(levels), -1), choices.to_numpy()
        ]
        return _to_dense_vectors(np.array([*columns, *chosen]).T)

    def _distances(
        self, numbers: pa.Array, mean: float, deviation: float
    ) -> np.ndarray:
        if not deviation:
            return np.zeros(len(numbers))
        distances = (numbers.fill_null(mean).to_numpy() - mean) / deviation
        # As in SQL, NaN lies above any other value.
        return (
            np.fmin(np.maximum(distances, -self.clip), self.clip)
            if self.clip
            else distances
        )


def _to_dense_vectors(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    fields = {
        "type": pa.array(np.full(rows, _DENSE_VECTOR_TYPE, np.int8)),
        "size": pa.nulls(rows, pa.int32()),
        "indices": pa.nulls(rows, pa.list_(pa.int32())),
        "values": pa.ListArray.from_arrays(np.arange(rows + 1) * width, matrix.ravel()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
