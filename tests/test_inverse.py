import numpy as np
import pytest

from tillhouse.operators.inverse import compute_selected_inverse
from tillhouse.session import create_local_df


@pytest.mark.parametrize("tile_states", [16, 512])
def test_selected_inverse_matches_dense_inverse(spark, tile_states):
    rng = np.random.default_rng(0)
    num_states = 60
    dense_size = 24
    matrix = -rng.random((num_states, num_states)) * (
        rng.random((num_states, num_states)) < 0.015
    )
    matrix[:dense_size, :dense_size] = -rng.random((dense_size, dense_size))
    matrix += np.diag(0.1 - matrix.sum(axis=1))
    entries = [
        (f"s{row}", f"s{column}", value)
        for (row, column), value in np.ndenumerate(matrix)
        if value
    ]

    inverse_df = compute_selected_inverse(
        create_local_df(spark, entries, "source string, target string, value double"),
        tile_states,
    )
    dense_inverse = np.linalg.inv(matrix)
    actual = {
        (int(entry.source[1:]), int(entry.target[1:])): entry.value
        for entry in inverse_df.collect()
    }
    assert actual.keys() >= set(map(tuple, np.argwhere(matrix + matrix.T)))
    assert actual == pytest.approx(
        {index: dense_inverse[index] for index in actual}, abs=1e-10
    )
