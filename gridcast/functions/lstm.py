"""One-layer LSTM with a linear head, in NumPy, for use inside Spark tasks.

Layout of a stored network (one row of the ``networks`` table):

* ``w_input``: (4*hidden) x n_inputs, row-major; ``w_hidden``: (4*hidden) x
  hidden, row-major; ``bias``: 4*hidden.  Gate g, unit j is row g*hidden + j,
  gates in the order input, forget, candidate, output.
* ``w_head``: (output_len*3) x hidden, row-major; ``b_head``: output_len*3.
  Output index (s-1)*3 + v is step s (1-based) of gauge v, in scaled units.

From a zero state over the input rows: i, f, o = sigmoid(W x + U h + b) rows
of their gate, candidate = tanh(...), c = f*c + i*candidate, h = o*tanh(c).
The head maps the final h to ``output_len`` steps of the three gauges.  The
equations are those of Hochreiter and Schmidhuber (1997) with the forget gate
of Gers et al. (2000).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_GAUGES = 3
# Gates are closed long before 2 to this power, and the product of two such powers doesn't overflow.
MAX_EXPONENT = 400.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


@dataclass
class Network:
    input_len: int
    output_len: int
    hidden: int
    n_inputs: int
    w_input: np.ndarray
    w_hidden: np.ndarray
    bias: np.ndarray
    w_head: np.ndarray
    b_head: np.ndarray

    @classmethod
    def from_row(cls, row) -> "Network":
        h = int(row["hidden"])
        k = int(row["n_inputs"])
        out = int(row["output_len"])
        return cls(
            input_len=int(row["input_len"]),
            output_len=out,
            hidden=h,
            n_inputs=k,
            w_input=np.asarray(row["w_input"], dtype=np.float64).reshape(4 * h, k),
            w_hidden=np.asarray(row["w_hidden"], dtype=np.float64).reshape(4 * h, h),
            bias=np.asarray(row["bias"], dtype=np.float64).reshape(4 * h),
            w_head=np.asarray(row["w_head"], dtype=np.float64).reshape(out * N_GAUGES, h),
            b_head=np.asarray(row["b_head"], dtype=np.float64).reshape(out * N_GAUGES),
        )

    @property
    def shape(self) -> tuple[int, int, int, int]:
        return self.input_len, self.output_len, self.hidden, self.n_inputs


def last_states(w_input: np.ndarray, w_hidden: np.ndarray, bias: np.ndarray,
                windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs each meter's cell over its window (meters x steps x inputs) from a zero state; returns h and c."""
    n = w_hidden.shape[2]
    from_input = windows @ w_input.transpose(0, 2, 1) + bias[:, None]
    h = np.zeros((len(windows), n))
    c = np.zeros((len(windows), n))
    for t in range(windows.shape[1]):
        z = from_input[:, t] + (w_hidden @ h[:, :, None])[:, :, 0]
        i, f, o = _sigmoid(z[:, :n]), _sigmoid(z[:, n : 2 * n]), _sigmoid(z[:, 3 * n :])
        c = f * c + i * np.tanh(z[:, 2 * n : 3 * n])
        h = o * np.tanh(c)
    return h, c


def rollout_many(nets: list[Network], history: np.ndarray, future_calendar: np.ndarray, horizon: int) -> np.ndarray:
    """Forecasts of many meters whose networks have one shape: meters x ``horizon`` x 3 scaled gauges.

    ``history`` (meters x steps x inputs) holds the last ``input_len`` input
    rows: three scaled gauges, then scaled hour and weekday when the networks
    take five inputs.  While fewer than ``horizon`` steps exist, the produced
    steps are appended to the history with the calendar inputs of their own
    timestamps (``future_calendar``, meters x horizon x 2) and the networks
    run again.
    """
    input_len, output_len, _, n_inputs = nets[0].shape
    w_input, w_hidden, w_head = (np.stack([getattr(net, w) for net in nets]) for w in ("w_input", "w_hidden", "w_head"))
    bias, b_head = (np.stack([getattr(net, b) for net in nets]) for b in ("bias", "b_head"))
    window = history
    produced: list[np.ndarray] = []
    for start in range(0, horizon, output_len):
        window = window[:, -input_len:]
        h, _ = last_states(w_input, w_hidden, bias, window)
        block = ((w_head @ h[:, :, None])[:, :, 0] + b_head).reshape(len(nets), output_len, N_GAUGES)
        produced.append(block)
        if start + output_len < horizon:
            if n_inputs > N_GAUGES:
                block = np.concatenate([block, future_calendar[:, start : start + output_len]], axis=2)
            window = np.concatenate([window, block], axis=1)
    return np.concatenate(produced, axis=1)[:, :horizon]


def rollout(net: Network, history: np.ndarray, future_calendar: np.ndarray | None, horizon: int) -> np.ndarray:
    """:func:`rollout_many` for one meter: ``horizon`` x 3 scaled gauges."""
    calendar = np.empty((horizon, 2)) if future_calendar is None else np.asarray(future_calendar, dtype=np.float64)
    return rollout_many([net], np.asarray(history, dtype=np.float64)[None], calendar[None], horizon)[0]


def final_states(net: Network, data: np.ndarray, origins: np.ndarray, block: int = 512) -> np.ndarray:
    """Final hidden states for many windows at once.

    ``data`` is T x n_inputs; window j covers rows origins[j] - input_len + 1
    .. origins[j]; origins are evenly spaced.  Returns len(origins) x hidden.

    A row's share of the gates is the same in every window that covers it, so
    it is computed once.  All gates are taken from powers of two: with p = 1 +
    2^(-z / ln 2), sigmoid(z) = 1 / p, and with q = 1 + 2^(-2 z / ln 2), tanh(z)
    = (2 - q) / q, so the product of both takes one division.  Exponents are
    held below ``MAX_EXPONENT``, where a gate is closed anyway.  Windows lie along
    the columns, ``block`` of them at a time, which keeps them in the cache.
    """
    n = net.hidden
    order = np.r_[2 * n : 3 * n, 0 : 2 * n, 3 * n : 4 * n]  # candidate, input, forget, output
    scale = np.concatenate([np.full(n, -2.0), np.full(3 * n, -1.0)]) / np.log(2.0)
    recurrent = np.ascontiguousarray(net.w_hidden[order] * scale[:, None])
    from_input = np.minimum((data @ net.w_input[order].T + net.bias[order]) * scale, MAX_EXPONENT)
    states = np.empty((len(origins), n))
    starts = origins - net.input_len + 1
    for first in range(0, len(origins), block):
        start = starts[first : first + block]
        inputs = from_input[start[0] : start[-1] + net.input_len]
        # Rows that are a stride apart are neighbours here, as their windows are.
        stride = int(start[1] - start[0]) if len(start) > 1 else 1
        strided = [np.ascontiguousarray(inputs[i::stride].T) for i in range(min(stride, len(inputs)))]
        h, c = np.zeros((n, len(start))), np.zeros((n, len(start)))
        z = np.empty((4 * n, len(start)))
        candidate, i, f, o = z[:n], z[n : 2 * n], z[2 * n : 3 * n], z[3 * n :]
        for t in range(net.input_len):
            np.matmul(recurrent, h, out=z)
            at, phase = divmod(t, stride)
            z += strided[phase][:, at : at + len(start)]
            np.exp2(z, out=z)
            z += 1.0
            i *= candidate
            np.subtract(2.0, candidate, out=candidate)
            candidate /= i
            c /= f
            c += candidate
            np.multiply(c, scale[0], out=h)
            np.minimum(h, MAX_EXPONENT, out=h)
            np.exp2(h, out=h)
            h += 1.0
            o *= h
            np.subtract(2.0, h, out=h)
            h /= o
        states[first : first + block] = h.T
    return states


def fit_network(
    data: np.ndarray,
    seed: int,
    hidden: int = 32,
    input_len: int = 144,
    output_len: int = 144,
    stride: int = 4,
    ridge: float = 1e-4,
) -> Network:
    """Fits a network to one meter's filled, scaled training rows in one process.

    ``data`` is T x n_inputs (three gauges, then optional calendar inputs).
    The cell's weights come from :func:`random_cell` (an echo-state design,
    Jaeger 2001); the linear head, which maps the final state to
    ``output_len`` steps of the three gauges, is the exact ridge regression
    solution over every training window.  The distributed fit computes the
    same normal equations piecewise and sums them.
    """
    data = np.asarray(data, dtype=np.float64)
    net = random_cell(seed, hidden, data.shape[1], input_len, output_len)
    origins = window_origins(len(data), input_len, output_len, stride)
    grams, cross, counts = normal_equations(net, data, 0, origins)
    return solve_head(net, grams, cross, counts, ridge)


def random_cell(seed: int, hidden: int, n_inputs: int, input_len: int, output_len: int) -> Network:
    """The fixed recurrent part of a fitted network, drawn from ``seed``.

    Forget-gate biases are spread evenly so units remember over different
    spans; input weights are standard normal, recurrent weights scaled by
    0.9 / sqrt(hidden).  The head is left at zero.
    """
    rng = np.random.default_rng(seed)
    w_input = rng.normal(0.0, 1.0, (4 * hidden, n_inputs))
    w_hidden = rng.normal(0.0, 0.9 / np.sqrt(hidden), (4 * hidden, hidden))
    bias = np.concatenate(
        [rng.normal(0.0, 0.5, hidden), np.linspace(-2.0, 3.0, hidden), rng.normal(0.0, 0.5, hidden), np.ones(hidden)]
    )
    return Network(input_len, output_len, hidden, n_inputs, w_input, w_hidden, bias,
                   np.zeros((output_len * N_GAUGES, hidden)), np.zeros(output_len * N_GAUGES))


def window_origins(n_rows: int, input_len: int, output_len: int, stride: int, lo: int = 0, hi: int | None = None) -> np.ndarray:
    """Training window origins of a series of ``n_rows`` rows, restricted to [lo, hi).

    Origins sit on one global grid (``input_len - 1`` plus multiples of
    ``stride``) so splitting a series into pieces never changes the set.
    """
    first = input_len - 1
    last = n_rows - output_len  # exclusive: the target needs output_len rows after the origin
    hi = last if hi is None else min(hi, last)
    lo = max(lo, first)
    start = first + -(-(lo - first) // stride) * stride
    return np.arange(start, hi, stride) if hi > start else np.array([], dtype=np.int64)


def normal_equations(net: Network, data: np.ndarray, offset: int, origins: np.ndarray):
    """Per gauge: sums D'D, D'Y and window counts over the given origins.

    ``data`` rows start at series position ``offset``; D is the final state
    with a bias column, Y the next ``output_len`` values of the gauge.
    Windows whose target has a missing value are left out for that gauge.
    """
    k = net.hidden + 1
    grams = np.zeros((N_GAUGES, k, k))
    cross = np.zeros((N_GAUGES, k, net.output_len))
    counts = np.zeros(N_GAUGES)
    if len(origins) == 0:
        return grams, cross, counts
    local = origins - offset
    inputs = np.where(np.isfinite(data), data, 0.0)
    states = final_states(net, inputs, local)
    design = np.concatenate([states, np.ones((len(local), 1))], axis=1)
    for v in range(N_GAUGES):
        y = np.lib.stride_tricks.sliding_window_view(data[:, v], net.output_len)[local + 1]
        rows = np.all(np.isfinite(y), axis=1)
        a = design[rows]
        grams[v] = a.T @ a
        cross[v] = a.T @ y[rows]
        counts[v] = rows.sum()
    return grams, cross, counts


def solve_head(net: Network, grams: np.ndarray, cross: np.ndarray, counts: np.ndarray, ridge: float) -> Network:
    """Sets the head to the ridge solution of the summed normal equations."""
    k = net.hidden + 1
    reg = ridge * np.eye(k)
    reg[-1, -1] = 0.0
    w_head = np.zeros((net.output_len * N_GAUGES, net.hidden))
    b_head = np.zeros(net.output_len * N_GAUGES)
    for v in range(N_GAUGES):
        if counts[v] < 2:
            continue
        sol = np.linalg.solve(grams[v] + reg * counts[v], cross[v])
        cols = np.arange(v, net.output_len * N_GAUGES, N_GAUGES)
        w_head[cols] = sol[:-1].T
        b_head[cols] = sol[-1]
    net.w_head = w_head
    net.b_head = b_head
    return net
