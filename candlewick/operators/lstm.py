"""NumPy implementation of a small stacked LSTM that runs inside a Spark task.

The cell is that of Hochreiter and Schmidhuber (1997) with the forget gate of Gers et al. (2000).
A network is the list ``[w, u, b, w, u, b, ..., out_w, out_b]``, with biases as column vectors.
Inputs and activations have shape steps x features x sequences, so sequences are processed in batches.
Networks of the same shape can be batched too: a *stack* adds a network axis before the last two
axes of each array.
"""

import json
import sys
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark import cloudpickle

Network = list[np.ndarray]

NUM_FEATURES = 4
SEQUENCE_LENGTH = 5

# The next price is close to the last, so a new network passes its input through and retains little state.
# These are the initial biases of the gates i, f, g and o, and the initial scale of ``u``.
_INITIAL_GATE_BIASES = (2.0, -3.0, 0.0, 2.0)
_RECURRENT_INIT_SCALE = 0.1

# Standardized inputs are divided by this factor to keep them in the near-linear range of tanh.
_HEADROOM = 6.0

# Later epochs use fewer, larger batches, which aids convergence like learning rate decay would.
_INITIAL_NUM_BATCHES = 32
_FINAL_NUM_BATCHES = 4

# L2 penalty that keeps the least-squares output layer from fitting tiny differences between units.
_RIDGE_PENALTY = 1e-3

# Small networks train in stacks of up to this many hidden units to amortize NumPy call overhead.
_MAX_STACK_UNITS = 128


def load(text: str) -> Network:
    """Deserialize a network from JSON."""
    document = json.loads(text)
    params = [layer[name] for layer in document["layers"] for name in "wub"]
    params += [document["out_w"], document["out_b"]]
    return [np.array(param, dtype=float).reshape(len(param), -1) for param in params]


def serialize_network(network: Network) -> str:
    """Serialize a network to compact JSON with sorted keys, so equal networks give identical text."""
    layers = [
        {"w": w.tolist(), "u": u.tolist(), "b": b.ravel().tolist()}
        for w, u, b in _split_layers(network)
    ]
    out_w, out_b = network[-2:]
    document = {
        "layers": layers,
        "out_w": out_w.tolist(),
        "out_b": out_b.ravel().tolist(),
    }
    return json.dumps(document, sort_keys=True, separators=(",", ":"), allow_nan=False)


def _split_layers(network: Network) -> list[Network]:
    return [network[start : start + 3] for start in range(0, len(network) - 2, 3)]


def _split_gates(z: np.ndarray) -> list[np.ndarray]:
    """Return views of the rows for the gates i, f, g and o."""
    n = z.shape[-2] // 4
    return [z[..., start : start + n, :] for start in range(0, 4 * n, n)]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    value = 0.5 * z
    np.tanh(value, out=value)
    value *= 0.5
    value += 0.5
    return value


def _advance(
    network: Network, x: np.ndarray, state: dict, trace: list | None = None
) -> np.ndarray:
    """Run one time step and return the last hidden state. ``state`` starts empty and is updated in place."""
    for layer, (w, u, b) in enumerate(_split_layers(network)):
        h, c = state.get(layer, (None, None))
        z = w @ x
        if h is not None:
            z += u @ h
        z += b
        i, f, g, o = _split_gates(z)
        i = _sigmoid(i)
        f = None if h is None else _sigmoid(f)
        g = np.tanh(g)
        o = _sigmoid(o)
        new_c = i * g
        if h is not None:
            new_c += f * c
        tanh_c = np.tanh(new_c)
        if trace is not None:
            trace.append((x, h, c, i, f, g, o, tanh_c))
        x = o * tanh_c
        state[layer] = x, new_c
    if trace is not None:
        trace.append(x)
    return x


def _forward_step(
    network: Network, x: np.ndarray, state: dict, trace: list | None = None
) -> np.ndarray:
    """Run one time step and return the prediction."""
    return network[-2] @ _advance(network, x, state, trace) + network[-1]


def forecast(
    networks: Sequence[Network], contexts: np.ndarray, horizon: int
) -> np.ndarray:
    """Run networks of the same shape over their contexts from zero state, then forecast autoregressively.

    ``contexts`` has shape networks x contexts x prices, with the prices flattened candle by candle.
    The result has shape networks x contexts x steps x features.
    """
    stacked = [np.stack(matrices) for matrices in zip(*networks, strict=True)]
    state: dict = {}
    for candle in (
        contexts.reshape(*contexts.shape[:2], -1, NUM_FEATURES)
        .transpose(2, 0, 3, 1)
        .copy()
    ):
        hidden = _advance(stacked, candle, state)
    predictions = np.empty((horizon, *candle.shape))
    predictions[0] = stacked[-2] @ hidden + stacked[-1]
    for step in range(1, horizon):
        predictions[step] = _forward_step(stacked, predictions[step - 1], state)
    return predictions.transpose(1, 3, 0, 2)


def _compute_window_states(
    network: Network, blocks: np.ndarray, window_size: int
) -> dict:
    """Compute the final state of each sliding window of ``window_size`` blocks, starting from zero state.

    Each round processes every block from the preceding state, extending each state's history by one
    block. If a state is exactly unchanged, the added block no longer affects it, so the next block
    is skipped: processing it would only repeat the previous round.
    """
    num_blocks = blocks.shape[-1]
    states = [
        np.zeros((2, u.shape[-1], num_blocks + 1)) for _, u, _ in _split_layers(network)
    ]
    pending = np.arange(num_blocks)
    for rounds_left in range(window_size, 0, -1):
        pending = pending[pending <= num_blocks - rounds_left]
        if not len(pending):
            break
        state = {layer: cached.take(pending, -1) for layer, cached in enumerate(states)}
        for candle in blocks.take(pending, -1):
            _advance(network, candle, state)
        pending, changed = pending + 1, np.zeros(len(pending), bool)
        for cached, updated in zip(states, map(np.array, state.values()), strict=True):
            changed |= (cached.take(pending, -1) != updated).any((0, 1))
            cached[..., pending] = updated
        pending = pending[changed]
    return {layer: cached[..., window_size:] for layer, cached in enumerate(states)}


def forecast_from_origins(
    network: Network,
    series: np.ndarray,
    origins: np.ndarray,
    context: int,
    horizon: int,
) -> np.ndarray:
    """Forecast from each of the ascending ``origins``, using up to ``context`` preceding candles.

    The result has shape origins x steps x features. Evenly spaced origins share much of the computation.
    """
    partial_origins = origins[origins < context]
    full_origins = origins[origins >= context]
    forecasts = [
        forecast([network], series[None, None, :origin], horizon)[0]
        for origin in partial_origins
    ]
    if len(full_origins):
        stride = np.gcd.reduce([context, *np.diff(full_origins)])
        blocks = series[full_origins[0] - context : full_origins[-1]].reshape(
            -1, stride, NUM_FEATURES
        )
        states = _compute_window_states(
            network, blocks.transpose(1, 2, 0).copy(), context // stride
        )
        window_indices = (full_origins - full_origins[0]) // stride
        state = {
            layer: cached.take(window_indices, -1) for layer, cached in states.items()
        }
        predictions = [network[-2] @ state[len(state) - 1][0] + network[-1]]
        while len(predictions) < horizon:
            predictions.append(_forward_step(network, predictions[-1], state))
        forecasts.append(np.stack(predictions).transpose(2, 0, 1))
    return np.concatenate(forecasts)


def split_sequences(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split candles into sequences of ``SEQUENCE_LENGTH``, with a mask of the non-padding targets."""
    padded = np.pad(series, ((0, -len(series) % SEQUENCE_LENGTH), (0, 0)), mode="edge")
    mask = (np.arange(len(padded)) < len(series)).reshape(-1, 1, SEQUENCE_LENGTH).T
    return (
        padded.reshape(-1, SEQUENCE_LENGTH, NUM_FEATURES).transpose(1, 2, 0).copy(),
        mask[1:],
    )


def _compute_residuals(
    network: Network, sequences: np.ndarray, mask: np.ndarray, trace: list | None = None
) -> np.ndarray:
    state: dict = {}
    predicted = np.stack(
        [_forward_step(network, candle, state, trace) for candle in sequences[:-1]]
    )
    return (predicted - sequences[1:]) * mask


def mean_squared_error(
    network: Network, sequences: np.ndarray, mask: np.ndarray
) -> float:
    """Compute the MSE of predicting each candle from the earlier ones in its sequence."""
    return float(
        np.square(_compute_residuals(network, sequences, mask)).sum()
        / (NUM_FEATURES * mask.sum())
    )


def compute_gradients(
    network: Network, sequences: np.ndarray, mask: np.ndarray
) -> Network:
    """Compute the gradient of ``mean_squared_error`` for each weight by backpropagation through time."""
    trace: list = []
    num_targets = np.maximum(mask.sum((0, -1), keepdims=True), 1)
    output_grads = _compute_residuals(network, sequences, mask, trace) * (
        2 / (NUM_FEATURES * num_targets)
    )
    grads = [np.zeros(matrix.shape) for matrix in network]
    layers = list(
        enumerate(zip(_split_layers(network), _split_layers(grads), strict=True))
    )
    recurrent_grads: dict = {}
    for dy in output_grads[::-1]:
        grads[-2] += dy @ trace.pop().mT
        grads[-1] += dy.sum(-1, keepdims=True)
        upstream_grad = network[-2].mT @ dy
        for layer, ((w, u, _), (dw, du, db)) in reversed(layers):
            x, h, c, i, f, g, o, tanh_c = trace.pop()
            dh, dc = recurrent_grads.get(layer, (0.0, 0.0))
            dtanh_c = (dh + upstream_grad) * o
            dc = dc + dtanh_c * (1 - tanh_c * tanh_c)
            dcandidate = dc * i
            if h is None:
                df = np.zeros(dc.shape)
            else:
                dc_prev = dc * f
                df = dc_prev * c * (1 - f)
            di = dcandidate * g * (1 - i)
            dg = dcandidate * (1 - g * g)
            dz = np.concatenate([di, df, dg, dtanh_c * tanh_c * (1 - o)], axis=-2)
            dw += dz @ x.mT
            db += dz.sum(-1, keepdims=True)
            if h is not None:
                du += dz @ h.mT
                recurrent_grads[layer] = u.mT @ dz, dc_prev
            if layer:
                upstream_grad = w.mT @ dz
    return grads


def get_weight_shapes(hidden_layers: list[int]) -> list[tuple[int, int]]:
    """Return the shape of each weight and bias matrix for the given hidden layer sizes."""
    shapes = []
    for input_size, n in zip(
        [NUM_FEATURES, *hidden_layers[:-1]], hidden_layers, strict=True
    ):
        shapes += [(4 * n, input_size), (4 * n, n), (4 * n, 1)]
    return [*shapes, (NUM_FEATURES, hidden_layers[-1]), (NUM_FEATURES, 1)]


class _Adam:
    """Adam (Kingma and Ba, 2015) for a stack of randomly initialized networks, each flattened to one row."""

    def __init__(
        self,
        hidden_layers: list[int],
        learning_rates: Sequence[float],
        seeds: Sequence[int],
    ):
        self.rate = np.array(learning_rates)[:, None]
        self.updates = 0
        self.randoms = list(map(np.random.default_rng, seeds))
        self.shapes = get_weight_shapes(hidden_layers)
        self.ends = list(accumulate(rows * columns for rows, columns in self.shapes))
        try:
            self.flat, self.mean, self.square = np.zeros((3, len(seeds), self.ends[-1]))
        except ValueError as error:
            raise MemoryError(f"no array can hold {self.ends[-1]} weights") from error
        for network, rng in zip(map(self.view, self.flat), self.randoms, strict=True):
            for matrix in network:
                bound = 0.1 if matrix.shape[1] == 1 else np.sqrt(3 / matrix.shape[1])
                matrix[:] = rng.uniform(-bound, bound, matrix.shape)
            for _, u, b in _split_layers(network):
                u *= _RECURRENT_INIT_SCALE
                b += np.repeat(_INITIAL_GATE_BIASES, len(b) // 4)[:, None]

    def view(self, params: np.ndarray) -> Network:
        """View one flat parameter row as a network, or several rows as a stack."""
        parts = zip(np.split(params, self.ends[:-1], axis=-1), self.shapes, strict=True)
        return [part.reshape(*params.shape[:-1], *shape) for part, shape in parts]

    def keep(self, indices: list[int]) -> None:
        """Keep only the networks at ``indices`` for further training."""
        self.randoms = [self.randoms[i] for i in indices]
        self.rate, self.flat = self.rate[indices], self.flat[indices]
        self.mean, self.square = self.mean[indices], self.square[indices]

    def one_pass(
        self, sequences: Sequence[np.ndarray], mask: np.ndarray, num_batches: int
    ) -> None:
        """Train each network for one epoch on its own independently shuffled sequences."""
        stack = self.view(self.flat)
        num_sequences = mask.shape[2]
        permutations = np.stack(
            [rng.permutation(num_sequences) for rng in self.randoms]
        )
        for batch in np.array_split(
            permutations, min(num_batches, num_sequences), axis=1
        ):
            inputs = [
                data.take(indices, 2)
                for data, indices in zip(sequences, batch, strict=True)
            ]
            grads = compute_gradients(
                stack, np.stack(inputs, axis=1), mask.take(batch, 2).swapaxes(1, 2)
            )
            flat_grad = np.hstack([grad.reshape(len(batch), -1) for grad in grads])
            self.updates += 1
            self.mean += 0.1 * (flat_grad - self.mean)
            self.square += 0.001 * (flat_grad * flat_grad - self.square)
            step_size = (
                self.rate * np.sqrt(1 - 0.999**self.updates) / (1 - 0.9**self.updates)
            )
            self.flat -= step_size * self.mean / (np.sqrt(self.square) + 1e-10)


def _rescale_network(network: Network, offset: float, scale: float) -> Network:
    """Return a copy whose inputs and outputs are ``offset + scale * x`` where the original uses ``x``."""
    w, u, b, *other_layers, out_w, out_b = (matrix.copy() for matrix in network)
    first_layer = [w / scale, u, b - w.sum(1, keepdims=True) * (offset / scale)]
    return [*first_layer, *other_layers, out_w * scale, out_b * scale + offset]


def _refit_output_layer(
    network: Network, sequences: np.ndarray, mask: np.ndarray
) -> tuple[float, Network]:
    """Return the error and network using the better of the current output layer and a ridge regression fit."""
    state: dict = {}
    hidden = [_advance(network, candle, state) for candle in sequences[:-1]]
    is_target = mask.ravel()
    activations = np.hstack(hidden)[:, is_target]
    targets = np.hstack(sequences[1:])[:, is_target]
    activation_means = activations.mean(1, keepdims=True)
    target_means = targets.mean(1, keepdims=True)
    centered = activations - activation_means
    gram = centered @ centered.T + _RIDGE_PENALTY * np.eye(len(activations))
    out_w = np.linalg.solve(gram, centered @ (targets - target_means).T).T
    candidates = [network[-2:], [out_w, target_means - out_w @ activation_means]]
    errors = [
        float(np.square(w @ activations + b - targets).mean()) for w, b in candidates
    ]
    return min(errors), [*network[:-2], *candidates[np.argmin(errors)]]


class _TrainingState:
    """Training data, error history and best weights for one network.

    Prices vary little around their mean, so training uses standardized values and the
    standardization is folded into the weights. The result takes and predicts plain scaled prices.
    """

    def __init__(self, series: np.ndarray, options: dict, initial_network: Network):
        self.options = options
        self.sequences, self.mask = split_sequences(series)
        self.centre = series.mean()
        self.spread = max(_HEADROOM * series.std(), 1e-4 * self.centre) or 1e-4
        self.standardised = (self.sequences - self.centre) / self.spread
        self.best = _rescale_network(initial_network, self.centre, self.spread)
        self.lowest = mean_squared_error(self.best, self.sequences, self.mask)
        self.errors = [self.lowest]

    def measure(self, network: Network) -> tuple[float, Network]:
        rescaled = _rescale_network(network, self.centre, self.spread)
        return _refit_output_layer(rescaled, self.sequences, self.mask)

    def record(self, error: float, network: Network) -> None:
        if len(self.errors) == 1 or error < self.lowest:
            self.lowest, self.best = error, network
        self.errors.append(error)

    def goes_on(self) -> bool:
        has_epochs_left = len(self.errors) <= self.options["iterations"]
        return has_epochs_left and self.lowest >= self.options["error_thresh"]


def get_max_stack_size(hidden_layers: Sequence[int]) -> int:
    """Return the maximum number of networks of this shape to train in one stack."""
    return max(1, _MAX_STACK_UNITS // sum(hidden_layers))


def fit_stack(
    series: Sequence[np.ndarray], options: Sequence[dict], seeds: Sequence[int]
) -> list[tuple[Network, list[float]]]:
    """Train networks of the same shape on equal-length series. Results match separate ``fit`` calls."""
    adam = _Adam(
        options[0]["hidden_layers"], [opts["learning_rate"] for opts in options], seeds
    )
    runs = active_runs = list(
        map(_TrainingState, series, options, map(adam.view, adam.flat))
    )
    mask = runs[0].mask
    initial_stack = adam.flat.copy()
    adam.one_pass([run.standardised for run in runs], mask, _INITIAL_NUM_BATCHES)
    for run, params, initial_params in zip(runs, adam.flat, initial_stack, strict=True):
        error, network = run.measure(adam.view(params))
        # If the first epoch overshoots, halve its step until the error improves. The learning rate is unchanged.
        step = params - initial_params
        while error >= run.errors[0] and (params != initial_params).any():
            step /= 2
            params[:] = initial_params + step
            error, network = run.measure(adam.view(params))
        run.record(error, network)

    while indices := [i for i, run in enumerate(active_runs) if run.goes_on()]:
        if len(indices) < len(active_runs):
            adam.keep(indices)
            active_runs = [active_runs[i] for i in indices]
        num_batches = max(
            _FINAL_NUM_BATCHES, _INITIAL_NUM_BATCHES // len(active_runs[0].errors)
        )
        adam.one_pass([run.standardised for run in active_runs], mask, num_batches)
        for run, params in zip(active_runs, adam.flat, strict=True):
            run.record(*run.measure(adam.view(params)))
    return [(run.best, run.errors) for run in runs]


def fit(series: np.ndarray, options: dict, seed: int) -> tuple[Network, list[float]]:
    """Train on scaled candles and return the best network, with the initial and per-epoch errors."""
    return fit_stack([series], [options], [seed])[0]


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
