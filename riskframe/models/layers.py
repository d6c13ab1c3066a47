"""Per-batch forward and backward passes of a dense network with optional parallel low-rank cross layers.

The cross layers follow DCN V2 (Wang et al., 2021). All parameters are stored in one flat vector
so that Spark can average them element-wise.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Small enough for a batch's activations to stay in the CPU cache.
PREDICTION_BATCH_SIZE = 256


@dataclass(frozen=True)
class Architecture:
    """Layer sizes, and the mean and standard deviation used to standardise the inputs."""

    centre: list[float]
    spread: list[float]
    hidden_layers: list[int]
    cross_layers: int
    cross_rank: int

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the name and shape of every parameter, in flat vector order."""
        n_features = len(self.centre)
        shapes: dict[str, tuple[int, ...]] = {}
        for i, (fan_in, fan_out) in enumerate(
            pairwise([n_features, *self.hidden_layers])
        ):
            shapes |= {f"dense{i}": (fan_in, fan_out), f"dense_bias{i}": (fan_out,)}
        for i in range(self.cross_layers):
            shapes |= {
                f"down{i}": (n_features, self.cross_rank),
                f"up{i}": (self.cross_rank, n_features),
            }
            shapes[f"cross_bias{i}"] = (n_features,)
        head_dim = self.hidden_layers[-1] + (n_features if self.cross_layers else 0)
        return shapes | {"head": (head_dim, 1), "head_bias": (1,)}

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return He-initialised dense weights, near-zero cross and head weights, and zero biases."""
        rng = np.random.default_rng(seed)
        parts = []
        for name, shape in self.shapes().items():
            scale = math.sqrt(2 / shape[0]) if name.startswith("dense") else 0.01
            parts.append(rng.normal(0, scale * (len(shape) - 1), shape).ravel())
        return np.concatenate(parts).astype(np.float32)

    def standardised(self, features: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Standardise the features and cast them to ``dtype``."""
        return ((features - self.centre) / self.spread).astype(dtype)

    def predict(self, parameters: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return probabilities like ``forward``, without dropout or saving activations for backpropagation."""
        params, log_odds = self._views(parameters), []
        for batch in np.split(
            features, range(PREDICTION_BATCH_SIZE, len(features), PREDICTION_BATCH_SIZE)
        ):
            hidden = x = self.standardised(batch, parameters.dtype)
            for i in range(len(self.hidden_layers)):
                hidden = hidden @ params[f"dense{i}"]
                hidden += params[f"dense_bias{i}"]
                hidden.clip(0, np.inf, out=hidden)
            if self.cross_layers:
                hidden = np.hstack([hidden, self._crossed(params, x)[-1]])
            log_odds.append((hidden @ params["head"] + params["head_bias"]).ravel())
        return np.exp(-np.logaddexp(0, -np.concatenate(log_odds)))

    def forward(
        self,
        parameters: np.ndarray,
        features: np.ndarray,
        dropout: Callable[[tuple], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Return the probabilities and a backward function that maps d loss / d log-odds to the gradient."""
        return self.propagate(
            parameters, self.standardised(features, parameters.dtype), dropout
        )

    def propagate(
        self,
        parameters: np.ndarray,
        x: np.ndarray,
        dropout: Callable[[tuple], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Run the ``forward`` pass on inputs that are already standardised."""
        params = self._views(parameters)
        activations, masks = [x], []
        for i in range(len(self.hidden_layers)):
            hidden = activations[-1] @ params[f"dense{i}"]
            hidden += params[f"dense_bias{i}"]
            masks.append((hidden > 0).astype(hidden.dtype))
            if dropout:
                masks[-1] *= dropout(hidden.shape)
            hidden *= masks[-1]
            activations.append(hidden)
        cross_outputs = self._crossed(params, x)
        head_input = (
            np.hstack([activations[-1], cross_outputs[-1]])
            if self.cross_layers
            else activations[-1]
        )
        log_odds = (head_input @ params["head"] + params["head_bias"]).ravel()

        def backward(d_log_odds: np.ndarray) -> np.ndarray:
            flat_grad = np.empty_like(parameters)
            grads = self._views(flat_grad)
            d_log_odds = d_log_odds[:, None].astype(parameters.dtype)
            grads["head"][:], grads["head_bias"][:] = (
                head_input.T @ d_log_odds,
                d_log_odds.sum(),
            )
            d_dense, d_cross = np.hsplit(
                d_log_odds * params["head"].T, [self.hidden_layers[-1]]
            )
            for i in reversed(range(len(self.hidden_layers))):
                d_dense *= masks[i]
                grads[f"dense{i}"][:], grads[f"dense_bias{i}"][:] = activations[
                    i
                ].T @ d_dense, d_dense.sum(axis=0)
                if i:
                    d_dense = d_dense @ params[f"dense{i}"].T
            for i in reversed(range(self.cross_layers)):
                d_up = d_cross * x
                d_down = d_up @ params[f"up{i}"].T
                grads[f"up{i}"][:] = (cross_outputs[i] @ params[f"down{i}"]).T @ d_up
                grads[f"down{i}"][:], grads[f"cross_bias{i}"][:] = cross_outputs[
                    i
                ].T @ d_down, d_up.sum(axis=0)
                d_cross = d_cross + d_down @ params[f"down{i}"].T
            return flat_grad

        return np.exp(-np.logaddexp(0, -log_odds)), backward

    def _crossed(
        self, params: dict[str, np.ndarray], x: np.ndarray
    ) -> list[np.ndarray]:
        outputs = [x]
        for i in range(self.cross_layers):
            projection = (
                outputs[-1] @ params[f"down{i}"] @ params[f"up{i}"]
                + params[f"cross_bias{i}"]
            )
            outputs.append(outputs[-1] + x * projection)
        return outputs

    def _views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self.shapes()
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
        chunks = zip(shapes.items(), np.split(flat, end_offsets[:-1]), strict=True)
        return {name: chunk.reshape(shape) for (name, shape), chunk in chunks}
