"""A single-layer GRU language model in NumPy, with a class-factored softmax.

A token's probability is P(class) * P(token | class), so a prediction costs about twice the square root of the
vocabulary size. Texts are processed in parallel lanes, which form the batch dimension (the last axis).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import RaggedArray

# End-of-text token. As an input, it starts the next text and resets the hidden state.
END_TOKEN_ID = 0

# Batch size and approximate number of tokens per window for scoring.
_SCORING_LANES, _SCORING_TOKENS = 1024, 8192
# Training uses the largest batch size that still allows this many updates on the given tokens.
_UPDATES_PER_CALL = 64
# Logits within this bound can be exponentiated and summed in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 70


@dataclass(frozen=True)
class _ForwardCache:
    """Per-step activations from a window's forward pass, cached for the backward pass."""

    carried: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Gru:
    """A GRU language model whose parameters are all views of the flat ``weights`` vector.

    Class ``c`` starts at token ``class_bounds[c]``. ``outputs`` has one row per class followed by one row per token,
    with the bias in the last column.
    """

    def __init__(
        self, class_bounds: np.ndarray, width: int, weights: np.ndarray | None = None
    ) -> None:
        self.class_bounds = class_bounds
        self.width = width
        vocab_size = int(class_bounds[-1])
        num_classes = len(class_bounds) - 1
        shapes = [
            (vocab_size, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
        ]
        shapes += [(num_classes + vocab_size, width + 1)]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.weights = (
            np.zeros(ends[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        params = [
            part.reshape(shape)
            for part, shape in zip(
                np.split(self.weights, ends[:-1]), shapes, strict=True
            )
        ]
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.outputs,
        ) = params
        self._class_of = np.repeat(
            np.arange(num_classes, dtype=np.uint16), np.diff(class_bounds)
        )

    def __reduce__(self):
        return Gru, (self.class_bounds, self.width, self.weights)

    @classmethod
    def untrained(cls, frequencies: np.ndarray, width: int, seed: int = 0) -> Gru:
        """Initialise a model to predict the unigram ``frequencies``, with classes balanced by square-root frequency."""
        sqrt_freqs = np.sqrt(frequencies)
        num_classes = math.isqrt(len(frequencies) // 2) + 1
        cutoffs = np.searchsorted(
            np.cumsum(sqrt_freqs),
            sqrt_freqs.sum() * np.arange(1, num_classes) / num_classes,
        )
        # A token at least as frequent as the average class gets its own class.
        frequent_tokens = np.flatnonzero(frequencies >= frequencies.sum() / num_classes)
        model = cls(
            np.unique(
                [
                    0,
                    *cutoffs,
                    *frequent_tokens,
                    *(frequent_tokens + 1),
                    len(frequencies),
                ]
            ),
            width,
        )
        rng = np.random.default_rng(seed)
        model.embeddings[:] = rng.normal(0, 0.1, model.embeddings.shape)
        for matrix in (model.from_input, model.from_state):
            matrix[:] = rng.normal(0, 0.5 * width**-0.5, matrix.shape)
        # Initialise the update gate biases for timescales from one token to a few tens of tokens.
        model.gate_bias[width : 2 * width, 0] = np.linspace(-1, 3, width)
        class_freqs = np.add.reduceat(frequencies, model.class_bounds[:-1])
        model.outputs[:, -1] = np.log(
            np.append(
                class_freqs / class_freqs.sum(),
                frequencies / class_freqs[model._class_of],
            )
        )
        return model

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each text, carrying the hidden state across windows.

        Each text must end with ``END_TOKEN_ID``.
        """
        totals = np.zeros(len(texts))
        longest_first = np.argsort(-texts.lengths, kind="stable")
        prev_tokens = np.roll(texts.values, 1)
        for batch_start in range(0, len(texts), _SCORING_LANES):
            rows = longest_first[batch_start : batch_start + _SCORING_LANES]
            state = np.zeros((self.width, len(rows)), np.float32)
            offset = 0
            while len(rows := rows[texts.lengths[rows] > offset]):
                steps = np.arange(
                    offset,
                    min(offset + _SCORING_TOKENS // len(rows), texts.lengths[rows[0]]),
                )[:, None]
                mask = steps < texts.lengths[rows]
                positions = np.where(mask, texts.offsets[rows] + steps, 0)
                cache = self._forward(prev_tokens[positions], state[:, : len(rows)])
                log_probs, _ = self._predict(
                    _flatten_states(cache.after), texts.values[positions].ravel()
                )
                totals[rows] += log_probs.reshape(mask.shape).sum(
                    axis=0, dtype=np.float64, where=mask
                )
                state = cache.after[-1]
                offset = offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, grads: Gru
    ) -> np.ndarray:
        """Write the gradient of a window's negative log-likelihood to ``grads`` and return the final hidden state.

        Backpropagation is truncated at the window's first step.
        """
        grads.weights[:] = 0
        cache = self._forward(inputs, state)
        _, errors = self._predict(_flatten_states(cache.after), targets.ravel(), grads)
        self._backward(
            inputs,
            cache,
            errors.reshape(*inputs.shape, -1).transpose(0, 2, 1).copy(),
            grads,
        )
        return cache.after[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        width = self.width
        state_masks = (inputs != END_TOKEN_ID).astype(np.float32)
        embedded = self.embeddings.take(inputs, axis=0)
        gates = self.from_input @ embedded.transpose(0, 2, 1)
        gates += self.gate_bias
        hidden_projs = np.empty_like(gates)
        prev_states, new_states = np.empty((2, len(inputs), *state.shape), np.float32)
        for gate, hidden_proj, prev_state, new_state, mask in zip(
            gates, hidden_projs, prev_states, new_states, state_masks
        ):
            np.matmul(
                self.from_state,
                np.multiply(state, mask, out=prev_state),
                out=hidden_proj,
            )
            reset_update = gate[: 2 * width]
            candidate = gate[2 * width :]
            reset_update += hidden_proj[: 2 * width]
            _sigmoid_inplace(reset_update)
            candidate += reset_update[:width] * hidden_proj[2 * width :]
            np.subtract(prev_state, np.tanh(candidate, out=candidate), out=new_state)
            new_state *= reset_update[width:]
            state = np.add(new_state, candidate, out=new_state)
        return _ForwardCache(
            state_masks,
            embedded,
            gates,
            prev_states,
            hidden_projs[:, 2 * width :],
            new_states,
        )

    def _backward(
        self, inputs: np.ndarray, cache: _ForwardCache, errors: np.ndarray, grads: Gru
    ) -> None:
        num_steps, width, batch_size = errors.shape
        reset, update, candidate = np.split(cache.gates, 3, axis=1)
        # Precompute d(new state) / d(gate pre-activation) for all steps; the loop only applies the chain rule.
        candidate_deriv = (1 - update) * (1 - candidate * candidate)
        gate_grads = np.empty((num_steps, 3, width, batch_size), np.float32)
        np.multiply(candidate_deriv, reset, out=gate_grads[:, 2])
        np.multiply(gate_grads[:, 2] * cache.recalled, 1 - reset, out=gate_grads[:, 0])
        np.multiply(cache.after - candidate, 1 - update, out=gate_grads[:, 1])
        recurrent_grad = np.float32(0)
        for step in reversed(range(num_steps)):
            errors[step] += recurrent_grad
            gate_grads[step] *= errors[step]
            recurrent_grad = self.from_state.T @ gate_grads[step].reshape(
                -1, batch_size
            )
            recurrent_grad += errors[step] * update[step]
            recurrent_grad *= cache.carried[step]

        stacked_grads = gate_grads.reshape(num_steps, -1, batch_size)
        grads.from_state[:] = (stacked_grads @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        np.multiply(candidate_deriv, errors, out=gate_grads[:, 2])
        grads.from_input[:], grads.gate_bias[:, 0] = (
            stacked_grads @ cache.embedded
        ).sum(axis=0), stacked_grads.sum(axis=0).sum(axis=1)
        tokens = inputs.ravel().astype(np.intp)
        for column, input_grad in zip(
            grads.embeddings.T,
            (self.from_input.T @ stacked_grads).transpose(1, 0, 2),
            strict=True,
        ):
            column[:] = np.bincount(tokens, input_grad.ravel(), len(column))

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Gru | None = None
    ):
        """Return each target's log probability and, if ``grads`` is given, the loss gradient for each state."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        states = np.column_stack(
            [states.take(order, axis=0), np.ones(len(order), np.float32)]
        )
        classes = classes[order].astype(np.intp)
        columns = np.arange(len(order))
        # States lie within [-1, 1], so the L1 norm of a weight row bounds its logits.
        may_overflow = (
            np.abs(self.outputs) @ np.ones(self.width + 1, np.float32)
        ).max() > _MAX_SAFE_LOGIT

        def softmax(
            outputs: slice, rows: slice, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray | None]:
            logits = self.outputs[outputs] @ states[rows].T
            if may_overflow:
                logits -= logits.max(axis=0)
            label_indices = labels * len(labels) + columns[: len(labels)]
            log_prob = logits.take(label_indices)
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_prob -= np.log(sum_exp)
            if not grads:
                return log_prob, None
            logit_grads = np.multiply(
                logits, np.reciprocal(sum_exp, out=sum_exp), out=logits
            )
            logit_grads.ravel()[label_indices] -= 1
            np.matmul(logit_grads, states[rows], out=grads.outputs[outputs])
            return log_prob, logit_grads.T @ self.outputs[outputs, :-1]

        num_classes = len(self.class_bounds) - 1
        within_class_ids = targets[order] - self.class_bounds[classes]
        log_probs, errors = softmax(slice(num_classes), slice(None), classes)
        row_bounds = np.searchsorted(classes, np.arange(num_classes + 1))
        output_bounds = num_classes + self.class_bounds
        for (output_start, output_stop), (start, stop) in zip(
            pairwise(output_bounds.tolist()), pairwise(row_bounds.tolist())
        ):
            if stop > start and output_stop > output_start + 1:
                log_prob, error = softmax(
                    slice(output_start, output_stop),
                    slice(start, stop),
                    within_class_ids[start:stop],
                )
                log_probs[start:stop] += log_prob
                if grads:
                    errors[start:stop] += error
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        return log_probs[inverse_order], (
            errors.take(inverse_order, axis=0) if grads else None
        )


class Trainer:
    """Trains ``model`` in place using truncated backpropagation through time and RMSprop."""

    def __init__(
        self, model: Gru, rate: float, window: int, max_lanes: int = 512
    ) -> None:
        self._model = model
        self._rate = rate
        self._window = window
        self._max_lanes = max_lanes
        self._gradient = Gru(model.class_bounds, model.width)
        self._mean_squares = np.zeros_like(model.weights)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over ``tokens``, a concatenation of texts that each end with ``END_TOKEN_ID``."""
        batch_size = min(
            len(tokens) // (_UPDATES_PER_CALL * self._window) + 1, self._max_lanes
        )
        state = np.zeros((self._model.width, batch_size), np.float32)
        for inputs, targets in self._windows(tokens, batch_size):
            state = self._model.gradient(inputs, targets, state, self._gradient)
            self._update(self._gradient.weights)

    def _windows(
        self, tokens: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (inputs, targets) windows over ``batch_size`` equal sequences, padded by wrapping around ``tokens``."""
        shape = batch_size, math.ceil(len(tokens) / batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(tokens, 1), tokens)
        )
        for start in range(0, len(inputs), self._window):
            yield inputs[start : start + self._window], targets[
                start : start + self._window
            ]

    def _update(self, gradient: np.ndarray) -> None:
        """Apply an RMSprop step. Gradients are summed over tokens; an epsilon of 1 damps steps for tokens seen once."""
        self._updates += 1
        ema_weight = 1 / min(self._updates, 100)
        scale = np.square(gradient)
        self._mean_squares *= 1 - ema_weight
        self._mean_squares += np.multiply(scale, ema_weight, out=scale)
        np.sqrt(np.add(self._mean_squares, 1, out=scale), out=scale)
        gradient *= np.divide(self._rate, scale, out=scale)
        self._model.weights -= gradient


def _sigmoid_inplace(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _flatten_states(states: np.ndarray) -> np.ndarray:
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])
