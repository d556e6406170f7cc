"""Minimal NumPy neural network layers for the classifiers.

Sequences have shape (steps, features, batch) and are right-padded; masks have shape (steps, 1, batch). Calling a
layer returns its output and a backward function. That function takes the gradient of the loss with respect to the
output, accumulates the layer's weight gradients, and returns the gradient with respect to the input.
"""

from collections.abc import Callable, Sequence

import numpy as np

BackwardFn = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax over the first axis."""
    exps = np.exp(logits - logits.max(axis=0))
    return exps / exps.sum(axis=0)


class Weight:
    def __init__(self, value: np.ndarray):
        self.value = value.astype(np.float32)
        self.gradient = np.zeros_like(self.value)


class Adam:
    """Adam (Kingma and Ba) with decoupled weight decay and linear learning rate decay to zero over ``total_steps``."""

    def __init__(
        self,
        weights: Sequence[Weight],
        learning_rate: float,
        total_steps: int,
        decay: float = 0.0,
    ):
        self._states = [
            (weight, np.zeros_like(weight.value), np.zeros_like(weight.value))
            for weight in weights
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._decay = decay
        self._done = 0

    def step(self) -> None:
        """Update the weights from the accumulated gradients, then zero the gradients."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for weight, exp_avg, exp_avg_sq in self._states:
            exp_avg += 0.1 * (weight.gradient - exp_avg)
            exp_avg_sq += 0.01 * (weight.gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**self._done)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._done)) + 1e-8)
            )
            weight.value -= learning_rate * (update + self._decay * weight.value)
            weight.gradient[:] = 0


class Linear:
    """An affine transformation of the features, shared across time steps."""

    def __init__(
        self,
        input_size: int,
        output_size: int,
        rng: np.random.Generator,
        scale: float = 1.0,
    ):
        self.matrix = Weight(
            rng.normal(0, scale / np.sqrt(input_size), (output_size, input_size))
        )
        self.bias = Weight(np.zeros((output_size, 1)))
        self.weights = [self.matrix, self.bias]

    def __call__(self, inputs: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
        def backward(grad_output: np.ndarray) -> np.ndarray:
            reduce_axes = (*range(inputs.ndim - 2), inputs.ndim - 1)
            self.matrix.gradient += np.tensordot(
                grad_output, inputs, (reduce_axes, reduce_axes)
            )
            self.bias.gradient[:, 0] += grad_output.sum(reduce_axes)
            return self.matrix.value.T @ grad_output

        outputs = self.matrix.value @ inputs
        outputs += self.bias.value
        return outputs, backward


class Gru:
    """A gated recurrent unit (Cho et al., 2014)."""

    def __init__(self, input_size: int, size: int, rng: np.random.Generator):
        self._size = size
        self._from_input = Linear(input_size, 3 * size, rng)
        self._from_state = Weight(rng.normal(0, 0.5 / np.sqrt(size), (3 * size, size)))
        self.weights = [*self._from_input.weights, self._from_state]

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        size, recurrent = self._size, self._from_state
        input_projs, input_backward = self._from_input(inputs)
        states = np.zeros((len(inputs) + 1, size, inputs.shape[2]), input_projs.dtype)
        cache = []
        for step, input_proj in enumerate(input_projs):
            state_proj = recurrent.value @ states[step]
            reset, update = sigmoid(
                input_proj[: 2 * size] + state_proj[: 2 * size]
            ).reshape(2, size, -1)
            candidate = np.tanh(input_proj[2 * size :] + reset * state_proj[2 * size :])
            states[step + 1] = (candidate + update * (states[step] - candidate)) * mask[
                step
            ]
            cache.append((reset, update, candidate, state_proj[2 * size :]))

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_input_projs = np.empty_like(input_projs)
            grad_state = 0
            for step in reversed(range(len(cache))):
                reset, update, candidate, state_proj = cache[step]
                grad_state = (grad_state + grad_output[step]) * mask[step]
                grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
                grad_reset = grad_candidate * state_proj * reset * (1 - reset)
                grad_update = (
                    grad_state * (states[step] - candidate) * update * (1 - update)
                )
                grad_input_projs[step] = np.concatenate(
                    [grad_reset, grad_update, grad_candidate]
                )
                grad_state_proj = np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset]
                )
                recurrent.gradient += grad_state_proj @ states[step].T
                grad_state = grad_state * update + recurrent.value.T @ grad_state_proj
            return input_backward(grad_input_projs)

        return states[1:], backward


class Lstm:
    """A long short-term memory layer with a forget gate (Gers et al., 2000)."""

    def __init__(self, input_size: int, size: int, rng: np.random.Generator):
        self._size = size
        self._from_input = Linear(input_size, 4 * size, rng)
        self._from_input.bias.value[:size] = 2.0
        self._from_state = Weight(rng.normal(0, 0.5 / np.sqrt(size), (4 * size, size)))
        self.weights = [*self._from_input.weights, self._from_state]

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        size, recurrent = self._size, self._from_state
        input_projs, input_backward = self._from_input(inputs)
        (states, cells), cache = (
            np.zeros((2, len(inputs) + 1, size, inputs.shape[2]), input_projs.dtype),
            [],
        )
        for step, input_proj in enumerate(input_projs):
            preactivation = input_proj + recurrent.value @ states[step]
            gates, candidate = sigmoid(preactivation[: 3 * size]), np.tanh(
                preactivation[3 * size :]
            )
            forget_gate, input_gate, output_gate = gates.reshape(3, size, -1)
            cells[step + 1] = (
                forget_gate * cells[step] + input_gate * candidate
            ) * mask[step]
            cell_tanh = np.tanh(cells[step + 1])
            states[step + 1] = output_gate * cell_tanh
            cache.append((gates, candidate, cell_tanh))

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_input_projs = np.empty_like(input_projs)
            grad_state = 0
            grad_cell = 0
            for step in reversed(range(len(cache))):
                gates, candidate, cell_tanh = cache[step]
                forget_gate, input_gate, output_gate = gates.reshape(3, size, -1)
                grad_state = grad_state + grad_output[step]
                grad_cell = (
                    grad_cell + grad_state * output_gate * (1 - cell_tanh**2)
                ) * mask[step]
                grad_gates = np.concatenate(
                    [
                        grad_cell * cells[step],
                        grad_cell * candidate,
                        grad_state * cell_tanh,
                    ]
                )
                grad_input_projs[step, : 3 * size] = grad_gates * gates * (1 - gates)
                grad_input_projs[step, 3 * size :] = (
                    grad_cell * input_gate * (1 - candidate**2)
                )
                recurrent.gradient += grad_input_projs[step] @ states[step].T
                grad_state = recurrent.value.T @ grad_input_projs[step]
                grad_cell = grad_cell * forget_gate
            return input_backward(grad_input_projs)

        return states[1:], backward


class Bidirectional:
    """Runs one recurrent layer in each direction and concatenates their hidden states."""

    def __init__(
        self,
        layer_cls: type[Gru | Lstm],
        input_size: int,
        size: int,
        rng: np.random.Generator,
    ):
        self._ahead = layer_cls(input_size, size, rng)
        self._back = layer_cls(input_size, size, rng)
        self.weights = self._ahead.weights + self._back.weights

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        fwd_states, fwd_backward = self._ahead(inputs, mask)
        rev_states, rev_backward = self._back(inputs[::-1], mask[::-1])

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_fwd, grad_rev = np.split(grad_output, 2, axis=1)
            return fwd_backward(grad_fwd) + rev_backward(grad_rev[::-1])[::-1]

        return np.concatenate([fwd_states, rev_states[::-1]], axis=1), backward


class AttentionPooling:
    """Averages a sequence over time using learned attention weights. The output has shape (features, batch)."""

    def __init__(self, size: int, rng: np.random.Generator):
        self._scorer = Linear(size, 1, rng)
        self.weights = self._scorer.weights

    def __call__(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        scores, scores_backward = self._scorer(inputs)
        attention_weights = softmax(np.where(mask > 0, scores, -1e30))
        pooled = (attention_weights * inputs).sum(axis=0)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_scores = attention_weights * ((inputs - pooled) * grad_output).sum(
                axis=1, keepdims=True
            )
            return attention_weights * grad_output + scores_backward(grad_scores)

        return pooled, backward
