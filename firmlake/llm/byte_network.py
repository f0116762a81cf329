"""A convolutional classifier for fixed-length byte windows, implemented in NumPy."""

from collections.abc import Sequence

import numpy as np

# Byte value used to pad a window past the end of its text.
PADDING = 0

_WINDOW_BATCH_SIZE = 64


class ByteNetwork:
    """A CNN over one-hot bytes with multiple kernel sizes, max pooling, ReLU and a softmax layer.

    Because inputs are one-hot, convolution reduces to a sum of table lookups, one per kernel tap.
    """

    def __init__(
        self,
        num_classes: int,
        kernel_sizes: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        self.kernels = [init_weights(size, 256, num_filters) for size in kernel_sizes]
        self.filter_bias = np.zeros(len(kernel_sizes) * num_filters, np.float32)
        self.output = init_weights(len(kernel_sizes) * num_filters, num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as `gradients`."""
        return [*self.kernels, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for one or more byte windows."""
        pooled = [
            np.hstack([_convolve(kernel, batch).max(axis=0) for kernel in self.kernels])
            for batch in np.split(
                windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
            )
        ]
        return self._head(np.vstack(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, backpropagating through each filter's argmax."""
        feature_maps = [_convolve(kernel, windows) for kernel in self.kernels]
        features, logit_grads = self._head(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        )
        logit_grads[np.arange(len(windows)), labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = (logit_grads @ self.output.T) * (features > 0)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        upstream_grads = np.hsplit(pooled_grads, len(kernel_grads))
        for kernel_grad, fmap, upstream_grad in zip(
            kernel_grads, feature_maps, upstream_grads, strict=True
        ):
            max_positions = fmap.argmax(axis=0)
            for tap, tap_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    tap_grad, (input_bytes, np.arange(tap_grad.shape[1])), upstream_grad
                )
        return [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        # Unlike a BLAS matmul, einsum gives the same result for a row regardless of its batch.
        logits = np.einsum("wf,fc->wc", features, self.output) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve `windows` with `kernel`; the result has shape (positions, windows, filters)."""
    columns = windows.T.astype(np.intp, order="C")
    num_positions = len(columns) + 1 - len(kernel)
    feature_map = kernel[0].take(columns[:num_positions], axis=0)
    for tap in range(1, len(kernel)):
        feature_map += kernel[tap].take(columns[tap : tap + num_positions], axis=0)
    return feature_map


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to all parameters."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
