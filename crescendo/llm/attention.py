"""A single-layer causal self-attention network in NumPy, with backpropagation and an Adam optimiser.

Each position attends to itself and earlier positions in its window, with a learned relative position bias. The
attention output is added to the input embedding (a residual connection), and a feed-forward layer maps the result to
a distribution over the next class.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import e, gcd, log2, prod
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Logits use base 2 for speed and are clipped, which saves a pass to find each row's maximum.
_LOG2_E = log2(e)
_MAX_LOGIT = 50

# Multiplying matrices this narrow is about twice as fast in row blocks that fit in the L1 cache.
_BLOCK_ROWS = 128

# NumPy copies a broadcast operand that repeats after fewer elements than this.
_STRIP_VALUES = 8192

# Batches are processed in chunks of this many targets so that the buffers fit in the L2 cache.
_CHUNK_TARGETS = 2048
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: input vocabulary size, output classes, window length, embedding width and hidden width."""

    inputs: int = 2048
    classes: int = 64
    window: int = 16
    width: int = 16
    hidden: int = 32

    def __post_init__(self) -> None:
        if (
            self.window < 2
            or self.window % 2
            or self.inputs < 3
            or min(self.classes, self.width, self.hidden) < 1
        ):
            raise ValueError(
                "Need an even window, at least three inputs, and other sizes of at least 1"
            )

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the parameter names and shapes, in the order they appear in the flat vector."""
        return {
            "embedding": (self.inputs, self.width),
            "projections": (3, self.width, self.width),
            "distance_bias": (self.window,),
            "expand": (self.width, self.hidden),
            "output": (self.hidden, self.classes),
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights, with attention biased towards nearby positions."""
        rng = np.random.default_rng(seed)
        params = {
            name: rng.normal(0, 0.5 / np.sqrt(dims[0]), dims)
            for name, dims in self.layout().items()
        }
        params["embedding"] = rng.normal(0, 0.5, params["embedding"].shape)
        params["projections"] /= np.sqrt(self.width)
        params["distance_bias"] = -0.5 * np.arange(self.window)
        return np.concatenate([param.ravel() for param in params.values()]).astype(
            np.float32
        )

    def views(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named parameter views that share memory with the flat vector."""
        return _split_into_views(flat, self.layout())


class _RowBuffer:
    """A scratch buffer with one row per position, exposed as per-window, per-block, per-strip and 2D views."""

    def __init__(self, windows: np.ndarray):
        count, positions, width = windows.shape
        self.windows = windows
        self.blocks = windows.reshape(-1, gcd(count * positions, _BLOCK_ROWS), width)
        self.strips = windows.reshape(
            -1, gcd(count, max(_STRIP_VALUES // windows[0].size, 1)), positions, width
        )
        self.all = windows.reshape(-1, width)


class _Workspace:
    """Preallocated buffers for a chunk of ``count`` windows, reused across chunks.

    Consecutive windows start ``stride`` inputs apart and share their overlapping inputs.
    """

    def __init__(
        self,
        shape: NetworkShape,
        count: int,
        n_scored: int,
        stride: int,
        dtype: np.dtype,
    ):
        def aligned_zeros(*dims: int) -> np.ndarray:
            return _aligned_copy(np.zeros(dims, dtype))

        def allocate_rows(width: int) -> _RowBuffer:
            return _RowBuffer(aligned_zeros(count, n_scored, width))

        def view_rows(buffer: np.ndarray, width: int, slot: int = 0) -> _RowBuffer:
            return _RowBuffer(
                buffer[slot * width : (slot + 1) * width].reshape(
                    count, n_scored, width
                )
            )

        self.size = (count, n_scored, stride)
        n_inputs = (count - 1) * stride + shape.window
        self.tiles = aligned_zeros(
            -(-n_inputs // shape.window), shape.window, shape.width
        )
        self.inputs = self.tiles.reshape(-1, shape.width)[:n_inputs]
        self.embedded = sliding_window_view(self.inputs, shape.window, axis=0)[
            ::stride
        ].mT
        if stride == shape.window:
            self.across = self.tiles_across = aligned_zeros(
                count, shape.width, shape.window
            )
        else:
            transposed = aligned_zeros(shape.width, len(self.tiles), shape.window)
            self.tiles_across = transposed.swapaxes(0, 1)
            transposed = transposed.reshape(shape.width, -1)[:, :n_inputs]
            self.across = sliding_window_view(transposed, shape.window, axis=1)[
                :, ::stride
            ].swapaxes(0, 1)
        self.has_gaps = stride > n_scored
        after_context = self.inputs[shape.window - n_scored :]
        self.own = (
            allocate_rows(shape.width)
            if self.has_gaps
            else _RowBuffer(after_context.reshape(count, n_scored, shape.width))
        )
        self.wanted, self.gathered, self.mixed = (
            allocate_rows(shape.width) for _ in range(3)
        )
        self.attention, self.hidden, self.scales = map(
            allocate_rows, (shape.window, shape.hidden, 2)
        )

        # Arrays with non-overlapping lifetimes share a buffer, which reduces the cache footprint.
        buffer = aligned_zeros(max(shape.classes, 3 * shape.window), count * n_scored)
        self.odds = view_rows(buffer, shape.classes)
        self.sums, self.d_scores, self.weighted = (
            view_rows(buffer, shape.window, slot) for slot in range(3)
        )
        n_splits = gcd(len(self.odds.blocks), 2)
        self.halves = list(
            zip(
                np.split(self.odds.blocks, n_splits),
                np.split(self.scales.blocks, n_splits),
            )
        )
        buffer, first_split = (
            aligned_zeros(max(shape.classes, shape.hidden), count * n_scored),
            self.halves[0][0],
        )
        self.spread_scales = buffer.ravel()[: first_split.size].reshape(
            first_split.shape
        )
        self.is_active = view_rows(buffer, shape.hidden).strips.view(
            f"u{dtype.itemsize}"
        )

        self.zeros, self.ones = _broadcast_to_strip(
            self.hidden.strips, 0
        ), _broadcast_to_strip(self.is_active, 1)
        self.bias, self.lowest_logits = _broadcast_to_strip(
            self.attention.strips, 0
        ), _broadcast_to_strip(self.odds.strips, -_MAX_LOGIT)
        # Clipping also applies the causal mask: future positions get a weight that rounds away next to any other.
        causal_mask = np.tri(shape.window, dtype=bool)[-n_scored:]
        mask_value = -_MAX_LOGIT - np.finfo(dtype).nmant - 2
        self.lowest_scores = _broadcast_to_strip(
            self.attention.strips, np.where(causal_mask, -_MAX_LOGIT, mask_value)
        )
        self.highest_scores = _broadcast_to_strip(
            self.attention.strips, np.where(causal_mask, _MAX_LOGIT, mask_value)
        )
        self.first_cells = np.arange(count * n_scored) * shape.classes


class _GradientAccumulator:
    """Accumulates per-block gradients sequentially, so that rounding does not depend on chunking."""

    def __init__(self, shape: NetworkShape, n_blocks: int, dtype: np.dtype):
        proj_dims = (shape.width, shape.width)
        layout = {name: shape.layout()[name] for name in ("expand", "output")} | {
            "value": proj_dims,
            "match": proj_dims,
        }
        self._addends = _aligned_copy(
            np.zeros((n_blocks, sum(map(prod, layout.values()))), dtype)
        )
        self.flat = _aligned_copy(self._addends[0])
        self.by_block, self.sums = _split_into_views(
            self._addends, layout
        ), _split_into_views(self.flat, layout)

    def add_blocks(self) -> None:
        _accumulate_in_order(self.flat, self._addends)


class Network:
    """A self-attention network. ``windows`` are rows of input ids, and ``targets`` are the classes to predict.

    If a row has fewer targets than inputs, the targets align with its last positions and the rest is context.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = _aligned_copy(weights)
        self._momentum, self._energy, self._gradient, self._step = (
            _aligned_copy(np.zeros_like(weights)) for _ in range(4)
        )
        self._parts, self._slopes = shape.views(self.weights), shape.views(
            self._gradient
        )
        self._work = None
        self._totals = None
        self._steps = 0
        self._query, self._key, self._value = self._parts.projections
        self._match, self._output = _aligned_copy(self._value), _aligned_copy(
            self._parts.output
        )
        matrices = {
            "output": self._output,
            "expand": self._parts.expand,
            "value": self._value,
            "match": self._match,
        }
        self._back = SimpleNamespace(
            **{name: _aligned_copy(matrix.T) for name, matrix in matrices.items()}
        )
        # Viewing the embedding gradients as complex numbers lets them be added two at a time.
        scatter_dtype = (
            weights.dtype if shape.width % 2 else np.result_type(weights, np.complex64)
        )
        self._embedding_slopes = self._slopes.embedding.ravel().view(scatter_dtype)
        # NumPy gathers rows of up to 32 bytes several times faster than longer ones, so split embeddings into pieces.
        self._pieces = self._parts.embedding.reshape(
            -1, gcd(shape.width, 32 // weights.itemsize)
        )
        self._pieces_of = np.arange(len(self._pieces)).reshape(shape.inputs, -1)
        self._cells = np.arange(len(self._embedding_slopes)).reshape(
            len(self._pieces), -1
        )
        self._distance = np.subtract.outer(
            np.arange(shape.window), np.arange(shape.window)
        ).clip(0)
        # On rows this short, matmul is faster than ``sum``, broadcasting and transposing. These operands produce, in
        # order: row sums, row sums broadcast across the row, the first of two values broadcast to all classes, a copy.
        self._sum = np.ones(shape.classes, weights.dtype)
        self._spread_sum = _aligned_copy(
            np.ones((shape.window, shape.window), weights.dtype)
        )
        self._spread_first = _aligned_copy(
            np.eye(2, 1, dtype=weights.dtype) * self._sum
        )
        self._identity = _aligned_copy(np.eye(shape.window, dtype=weights.dtype))

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural-log probability of each target, for any number of windows."""
        return self._log_probabilities(windows.ravel(), self.shape.window, targets)

    def sliding_log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return log probabilities for a sliding window over one id sequence, with stride ``targets.shape[1]``."""
        return self._log_probabilities(inputs, targets.shape[1], targets)

    def gradient(
        self, windows: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean loss, using ``counts`` as the loss mask. Every position needs a target."""
        return self._fill_gradient(windows, targets, counts).copy()

    def learn(
        self, windows: np.ndarray, targets: np.ndarray, counts: np.ndarray, rate: float
    ) -> None:
        """Take one Adam step (Kingma and Ba, 2015)."""
        gradient = self._fill_gradient(windows, targets, counts)
        update = self._step
        self._steps += 1
        _update_moving_average(
            self._energy, np.multiply(gradient, gradient, out=update), 0.01
        )
        _update_moving_average(self._momentum, gradient, 0.1)
        corrected_rate = rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        denominator = np.sqrt(self._energy, out=gradient)
        denominator += 1e-6
        self.weights -= np.divide(
            np.multiply(self._momentum, corrected_rate, out=update),
            denominator,
            out=update,
        )

    def _log_probabilities(
        self, inputs: np.ndarray, stride: int, targets: np.ndarray
    ) -> np.ndarray:
        self._prepare(inputs)
        n_scored = targets.shape[1]
        probs = np.empty(targets.shape, self.weights.dtype)
        chunk_size = max(_CHUNK_TARGETS // n_scored, 1)
        for start in range(0, len(targets), chunk_size):
            chunk_targets = targets[start : start + chunk_size]
            if start == 0 or len(chunk_targets) < chunk_size:
                workspace = self._workspace(len(chunk_targets), n_scored, stride)
            pieces = self._pieces_of.take(
                inputs[start * stride : start * stride + len(workspace.inputs)], axis=0
            )
            exp_sums = self._forward(workspace, pieces)
            target_exp_logits = workspace.odds.all.take(
                workspace.first_cells + chunk_targets.ravel()
            )
            np.divide(
                target_exp_logits,
                exp_sums,
                out=probs[start : start + chunk_size].ravel(),
            )
        return np.log(probs, out=probs)

    def _prepare(self, inputs: np.ndarray) -> None:
        """Reject negative ids and precompute the matrices shared by all chunks. Too-large ids fail at lookup."""
        if inputs.dtype.kind != "u" and inputs.min(initial=0) < 0:
            raise IndexError("An input id has no embedding")
        np.multiply(self._query @ self._key.T, _LOG2_E, out=self._match)
        np.multiply(self._parts.output, _LOG2_E, out=self._output)

    def _workspace(self, count: int, n_scored: int, stride: int) -> _Workspace:
        if self._work is None or self._work.size != (count, n_scored, stride):
            self._work, self._totals = (
                _Workspace(self.shape, count, n_scored, stride, self.weights.dtype),
                None,
            )
        self._work.bias[:] = (
            self._parts.distance_bias.take(self._distance[-n_scored:]) * _LOG2_E
        )
        return self._work

    def _forward(self, workspace: _Workspace, pieces: np.ndarray) -> np.ndarray:
        """Write the exponentiated logits to ``workspace.odds`` and return each position's softmax denominator.

        Keys and values are never materialized: their projections are applied to the scored positions instead.
        """
        self._pieces.take(
            pieces, axis=0, out=workspace.inputs.reshape(*pieces.shape, -1), mode="clip"
        )
        if workspace.has_gaps:
            workspace.own.windows[:] = workspace.embedded[
                :, -workspace.own.windows.shape[1] :
            ]
        np.matmul(workspace.tiles.mT, self._identity, out=workspace.tiles_across)
        np.matmul(workspace.own.blocks, self._match, out=workspace.wanted.blocks)

        attention = np.matmul(
            workspace.wanted.windows, workspace.across, out=workspace.attention.windows
        )
        scores = workspace.attention.strips
        scores += workspace.bias
        np.maximum(scores, workspace.lowest_scores, out=scores)
        np.minimum(scores, workspace.highest_scores, out=scores)
        np.exp2(scores, out=scores)
        np.matmul(
            workspace.attention.blocks, self._spread_sum, out=workspace.sums.blocks
        )
        attention /= workspace.sums.windows
        # Adding and subtracting 1 flushes weights below the precision of their sum to zero. Their products would
        # otherwise be subnormal numbers, which are very slow.
        attention += 1
        attention -= 1
        np.matmul(attention, workspace.embedded, out=workspace.gathered.windows)
        residual = np.matmul(
            workspace.gathered.blocks, self._value, out=workspace.mixed.blocks
        )
        residual += workspace.own.blocks
        np.matmul(residual, self._parts.expand, out=workspace.hidden.blocks)
        np.maximum(
            workspace.hidden.strips, workspace.zeros, out=workspace.hidden.strips
        )
        # Oversized logits are rare and show up in the row sums, so only apply the cap when needed.
        with np.errstate(over="ignore", invalid="ignore"):
            exp_sums = self._fill_odds(workspace, capped=False)
        return (
            exp_sums
            if exp_sums.max() < 2.0**_MAX_LOGIT
            else self._fill_odds(workspace, capped=True)
        )

    def _fill_odds(self, workspace: _Workspace, capped: bool) -> np.ndarray:
        np.matmul(workspace.hidden.blocks, self._output, out=workspace.odds.blocks)
        logits = np.maximum(
            workspace.odds.strips, workspace.lowest_logits, out=workspace.odds.strips
        )
        if capped:
            np.minimum(logits, -workspace.lowest_logits, out=logits)
        np.exp2(logits, out=logits)
        return workspace.odds.all @ self._sum

    def _fill_gradient(
        self, windows: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        params = self._parts
        grads = self._slopes
        transposed = self._back
        window = self.shape.window
        self._prepare(windows)
        transposed.output[:], transposed.expand[:], transposed.value[:] = (
            params.output.T,
            params.expand.T,
            self._value.T,
        )
        np.matmul(self._key, self._query.T, out=transposed.match)
        loss_weights = counts * self.weights.dtype.type(1 / counts.sum())

        chunk_size = max(_CHUNK_TARGETS // window, 1)
        chunk_size = len(windows) if len(windows) % chunk_size else chunk_size
        workspace = self._workspace(chunk_size, window, window)
        acc = self._totals = self._totals or _GradientAccumulator(
            self.shape, len(workspace.own.blocks), self.weights.dtype
        )
        d_scores = np.zeros((window, window), self.weights.dtype)
        grads.embedding.fill(0)
        acc.flat.fill(0)
        for start in range(0, len(windows), chunk_size):
            chunk = slice(start, start + chunk_size)
            pieces = self._pieces_of.take(windows[chunk].ravel(), axis=0)
            exp_sums = self._forward(workspace, pieces)
            self._output_slopes(
                workspace,
                acc.by_block,
                exp_sums,
                targets[chunk].ravel(),
                loss_weights[chunk].ravel(),
            )
            self._attention_slopes(workspace, acc.by_block, pieces)
            _accumulate_in_order(d_scores, workspace.d_scores.windows)
            acc.add_blocks()
        grad_sums = acc.sums
        np.matmul(grad_sums.match, self._key, out=grads.projections[0])
        np.matmul(grad_sums.match.T, self._query, out=grads.projections[1])
        grads.projections[2], grads.expand[:], grads.output[:] = (
            grad_sums.value,
            grad_sums.expand,
            grad_sums.output,
        )
        grads.distance_bias[:] = np.bincount(self._distance.ravel(), d_scores.ravel())
        return self._gradient

    def _output_slopes(
        self,
        workspace: _Workspace,
        slopes: SimpleNamespace,
        exp_sums: np.ndarray,
        targets: np.ndarray,
        loss_weights: np.ndarray,
    ) -> None:
        """Backpropagate through the output and hidden layers, overwriting ``workspace.mixed`` with its gradient."""
        d_logits = workspace.odds.blocks
        hidden = workspace.hidden.blocks
        residual = workspace.mixed.blocks
        np.divide(loss_weights, exp_sums, out=workspace.scales.all[:, 0])
        for exp_logits, scales in workspace.halves:
            exp_logits *= np.matmul(
                scales, self._spread_first, out=workspace.spread_scales
            )
        np.subtract.at(d_logits.ravel(), workspace.first_cells + targets, loss_weights)
        np.matmul(hidden.mT, d_logits, out=slopes.output)
        # ReLU outputs are non-negative, so their bits read as 0 or a positive integer. This avoids casting a mask.
        hidden_bits = workspace.hidden.strips.view(workspace.is_active.dtype)
        np.minimum(hidden_bits, workspace.ones, out=workspace.is_active)
        d_hidden = np.matmul(d_logits, self._back.output, out=hidden)
        hidden_bits *= workspace.is_active
        np.matmul(residual.mT, d_hidden, out=slopes.expand)
        np.matmul(d_hidden, self._back.expand, out=residual)

    def _attention_slopes(
        self, workspace: _Workspace, slopes: SimpleNamespace, pieces: np.ndarray
    ) -> None:
        """Backpropagate the gradient in ``workspace.mixed`` through the attention layer to the embeddings.

        ``workspace.gathered`` is reused as scratch space once it has been read.
        """
        embedded = workspace.own
        d_embedded = workspace.mixed
        scratch = workspace.gathered
        attention = workspace.attention.windows
        d_scores = workspace.d_scores.windows
        np.matmul(workspace.gathered.blocks.mT, d_embedded.blocks, out=slopes.value)
        np.matmul(d_embedded.blocks, self._back.value, out=scratch.blocks)
        np.matmul(scratch.windows, workspace.across, out=d_scores)
        d_values = np.matmul(
            attention.mT,
            scratch.windows,
            out=workspace.across.reshape(scratch.windows.shape),
        )
        np.multiply(d_scores, attention, out=workspace.weighted.windows)
        np.matmul(
            workspace.weighted.blocks, self._spread_sum, out=workspace.sums.blocks
        )
        d_scores -= workspace.sums.windows
        d_scores *= attention

        np.matmul(d_scores, embedded.windows, out=scratch.windows)
        np.matmul(embedded.blocks.mT, scratch.blocks, out=slopes.match)
        d_embedded.blocks += np.matmul(
            scratch.blocks, self._back.match, out=embedded.blocks
        )
        workspace.wanted.windows *= 1 / _LOG2_E
        d_embedded.windows += np.matmul(
            d_scores.mT, workspace.wanted.windows, out=scratch.windows
        )
        d_embedded.windows += d_values
        grad_updates = d_embedded.all.ravel().view(self._embedding_slopes.dtype)
        np.add.at(
            self._embedding_slopes,
            self._cells.take(pieces, axis=0).ravel(),
            grad_updates,
        )


def _split_into_views(
    flat: np.ndarray, layout: dict[str, tuple[int, ...]]
) -> SimpleNamespace:
    """Split the last axis into named views with the given shapes, without copying."""
    end_offsets = np.cumsum([prod(dims) for dims in layout.values()])
    parts = zip(layout.items(), np.split(flat, end_offsets[:-1], axis=-1))
    return SimpleNamespace(
        **{name: part.reshape(*flat.shape[:-1], *dims) for (name, dims), part in parts}
    )


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that no SIMD load crosses a cache line boundary."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype.type, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = values
    return aligned


def _broadcast_to_strip(strips: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    """Return one strip filled with ``values``. Minimum and maximum are vectorised for array operands, not scalars."""
    return _aligned_copy(np.full_like(strips[0], values))


def _accumulate_in_order(total: np.ndarray, addends: np.ndarray) -> None:
    """Add ``addends`` to ``total`` sequentially, so rounding does not depend on chunking. Overwrites ``addends[0]``."""
    addends[0] += total
    np.add.reduce(addends, out=total)


def _update_moving_average(
    average: np.ndarray, latest: np.ndarray, rate: float
) -> None:
    """Update an exponential moving average in place. Overwrites ``latest``."""
    # The epsilon keeps the averages of unused embeddings from decaying into slow subnormal numbers.
    latest += 1e-20
    latest -= average
    latest *= rate
    average += latest
