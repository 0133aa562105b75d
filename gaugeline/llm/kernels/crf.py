"""A linear-chain conditional random field (Lafferty et al. 2001) that tags words by their shapes.

Each line is one sequence. All lines in a batch are processed together, one word per time step.
Labels use BIO encoding: 0 is outside any span, while ``2k + 1`` and ``2k + 2`` begin and continue a
span of type ``k``.
"""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from gaugeline.llm.kernels.arrays import Ragged, lengths_to_offsets
from gaugeline.llm.kernels.words import Words

# Word shapes map A-Z to X, digits to d and other letters to x, and preserve ASCII punctuation.
_SHAPES = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
_NEIGHBOURS = (-1, 0, 1)


def shape_features(shape: str) -> list[str]:
    """Extract features from a word shape. An empty shape represents a line boundary."""
    if not shape:
        return ["edge"]
    stripped = shape.rstrip(".,;:!?\"'") or shape
    return [
        "word",
        "outline=" + re.sub(r"(.)\1+", r"\1", stripped),
        "groups=" + re.sub("[Xx]{4,}", "w", stripped),
        f"length={min(len(stripped), 40) // 2}",
        f"digits={min(stripped.count('d'), 20)}",
        f"first={shape[0]}",
        f"last={shape[-1]}",
        *(f"has={char}" for char in sorted(set(stripped))),
        *(
            f"count={char}{min(stripped.count(char), 5)}"
            for char in ".:-"
            if char in stripped
        ),
    ]


class ShapeSequences:
    """A batch of texts represented as word shape sequences, one per line."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.words = words = Words(texts, _SHAPES)
        # Include each word's trailing whitespace to avoid copying words out of the buffer.
        raw_shapes = Ragged(words.data, np.append(words.starts, len(words.data)))
        encoded = raw_shapes.to_binary().dictionary_encode()
        self.shapes = [
            shape.strip().decode() for shape in encoded.dictionary.to_pylist()
        ] + [""]

        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        bounds = np.union1d(words.offsets, line_breaks)
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        shape_ids = encoded.indices.to_numpy()
        boundary_id = len(self.shapes) - 1
        self.context = np.stack([np.roll(shape_ids, -offset) for offset in _NEIGHBOURS])
        self.context[0, self.firsts] = self.context[-1, self.lasts] = boundary_id

        lengths = np.diff(bounds)
        sorted_starts = self.firsts[np.argsort(-lengths)]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
        # For each time step after the first, the current word index of every unfinished line.
        self.steps = [
            sorted_starts[:count] + step for step, count in enumerate(batch_sizes, 1)
        ]


@dataclass
class Crf:
    """A CRF with ``weights[neighbour, feature, label]`` and ``transitions[label, next label]``."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        lines: ShapeSequences,
        labels: np.ndarray,
        n_labels: int,
        passes: int = 80,
        penalty: float = 0.1,
    ) -> "Crf":
        """Maximize the likelihood of ``labels`` with an L2 ``penalty``, using full-batch Adam."""
        names = {
            name for shape in [*lines.shapes, "x"] for name in shape_features(shape)
        }
        features = {name: index for index, name in enumerate(sorted(names))}
        weights = np.zeros((len(_NEIGHBOURS), len(features), n_labels))
        model = cls(features, weights, np.zeros((n_labels, n_labels)))
        feature_ids = model.active_features(lines)
        parameters = (model.weights, model.transitions)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for epoch in range(passes):
            grads = model.gradients(lines, feature_ids, labels)
            for param, grad, (exp_avg, exp_avg_sq) in zip(parameters, grads, moments):
                grad += penalty * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.1 * (grad * grad - exp_avg_sq)
                param -= (
                    0.3 * (1 - epoch / passes) * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                )
        return model

    def active_features(self, lines: ShapeSequences) -> Ragged:
        """Return the feature ids of each distinct shape, skipping unknown features."""
        vocab = self.features
        rows = [
            [vocab[f] for f in shape_features(shape) if f in vocab]
            for shape in lines.shapes
        ]
        return Ragged(
            np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
        )

    def emissions(self, lines: ShapeSequences, feature_ids: Ragged) -> np.ndarray:
        """Compute emission scores per word and label, summing feature weights once per shape."""
        scores = np.zeros((lines.context.shape[1], len(self.transitions)), np.float32)
        for weights, shape_ids in zip(self.weights.astype(np.float32), lines.context):
            shape_scores = np.add.reduceat(
                weights[feature_ids.values], feature_ids.offsets[:-1]
            )
            scores += shape_scores.take(shape_ids, axis=0)
        return scores

    def decode(self, lines: ShapeSequences) -> np.ndarray:
        """Predict each word's label by Viterbi decoding of its line."""
        scores = self.emissions(lines, self.active_features(lines))
        transitions = self.transitions.astype(np.float32)
        for words in lines.steps:
            prev = np.ascontiguousarray(scores.take(words - 1, axis=0).T)
            scores[words] += (prev[:, None, :] + transitions[:, :, None]).max(
                axis=0
            ).T - prev[:1].T
        labels = np.zeros(len(scores), np.int64)
        labels[lines.lasts] = scores[lines.lasts].argmax(axis=1)
        for words in reversed(lines.steps):
            transition_scores = transitions.T[labels[words]]
            labels[words - 1] = (
                scores.take(words - 1, axis=0) + transition_scores
            ).argmax(axis=1)
        return labels

    def gradients(
        self, lines: ShapeSequences, feature_ids: Ragged, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute expected minus observed feature and transition counts using forward-backward."""

        def normalize(rows: np.ndarray) -> np.ndarray:
            return rows / rows.sum(axis=1, keepdims=True)

        scores = self.emissions(lines, feature_ids).astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        alpha = exp_scores.copy()
        beta = np.ones_like(exp_scores)
        trans_grad = np.zeros_like(exp_trans)
        for words in lines.steps:
            alpha[words] = normalize(alpha[words - 1] @ exp_trans * exp_scores[words])
        for words in reversed(lines.steps):
            prev_alpha = alpha[words - 1]
            weighted_beta = exp_scores[words] * beta[words]
            prev_beta = weighted_beta @ exp_trans.T
            trans_grad += (
                (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
                @ weighted_beta
                * exp_trans
            )
            np.subtract.at(trans_grad, (labels[words - 1], labels[words]), 1)
            beta[words - 1] = normalize(prev_beta)

        emission_grad = normalize(alpha * beta)
        emission_grad[np.arange(len(labels)), labels] -= 1
        weight_grad = np.zeros_like(self.weights)
        for grad, shape_ids in zip(weight_grad, lines.context):
            shape_grad = np.transpose(
                [np.bincount(shape_ids, g, len(lines.shapes)) for g in emission_grad.T]
            )
            np.add.at(grad, feature_ids.values, shape_grad[feature_ids.owners])
        return [weight_grad, trans_grad]
