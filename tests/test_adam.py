import tracemalloc

import numpy as np

from ledgerlens.models.adam import Adam


def test_step_updates_all_weights_in_place():
    gradient = np.random.default_rng(0).choice(np.float32([-1, 1]), (1001, 500))
    optimizer = Adam.start({"w": np.zeros(gradient.shape)}, learning_rate=0.01)
    optimizer.step({"w": gradient})
    tracemalloc.start()
    optimizer.step({"w": gradient})
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < gradient.nbytes / 2
    # With a constant gradient, the magnitude of each update equals the learning rate.
    assert np.allclose(optimizer.parameters, -0.02 * gradient.ravel())
