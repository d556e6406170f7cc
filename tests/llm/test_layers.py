import numpy as np
import pytest

from swipewatch.llm.layers import AttentionPooling, Bidirectional, Gru, Linear, Lstm

LAYERS = {
    "linear": lambda rng: Linear(3, 2, rng),
    "gru": lambda rng: Bidirectional(Gru, 3, 2, rng),
    "lstm": lambda rng: Bidirectional(Lstm, 3, 2, rng),
    "attention": lambda rng: AttentionPooling(3, rng),
}
MASK = (np.arange(5)[:, None, None] < [5, 2]).astype(float)


@pytest.mark.parametrize("name", LAYERS)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(1)
    layer = LAYERS[name](rng)
    inputs = rng.normal(size=(5, 3, 2))
    for weight in layer.weights:
        weight.value = weight.value.astype(float)

    def forward():
        return layer(inputs) if name == "linear" else layer(inputs, MASK)

    outputs, backward = forward()
    output_gradient = rng.normal(size=outputs.shape)
    for values, gradient in [
        (inputs, backward(output_gradient)),
        *((param.value, param.gradient) for param in layer.weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                (forward()[0] - outputs) * output_gradient
            ).sum() / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("name", ["gru", "lstm"])
def test_bidirectional_layer_ignores_padding_and_uses_both_directions(name):
    rng = np.random.default_rng(1)
    layer = LAYERS[name](rng)
    inputs = rng.normal(size=(5, 3, 2))
    padded_outputs, _ = layer(inputs, MASK)
    assert padded_outputs[:2, :, 1:] == pytest.approx(
        layer(inputs[:2, :, 1:], MASK[:2, :, 1:])[0]
    )
    for timestep in 0, 4:
        perturbed_inputs = inputs.copy()
        perturbed_inputs[timestep] += 1
        assert not np.allclose(
            layer(perturbed_inputs, MASK)[0][2, :, 0], padded_outputs[2, :, 0]
        )
