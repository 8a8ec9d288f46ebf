"""A small causal self-attention language model in NumPy, with manual backpropagation.

One attention layer with a residual connection reads token and position embeddings. The next token is
predicted with a two-level softmax, first its frequency class and then the token within it (Goodman, 2001), so a
prediction costs about the square root of the vocabulary size and the probabilities still sum to one.
All softmaxes use base 2.

A batch of windows has shape (dimension, position, window). This lets attention run over all windows at once in
long, contiguous loops, and reduces the causal mask to a slice, so masked scores are never computed.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from smeltery.llm.arrays import block_slices, ragged_indices, row_sums, run_starts
from smeltery.llm.powers import exponentiate

_SCORING_BATCH_SIZE = 2**16
# Tokens per block, chosen so that intermediate results fit in the CPU cache.
_CACHED_TOKENS = 2**11

Weights = dict[str, np.ndarray]
# Pairs of a token slice and the slice of softmax candidates for those tokens.
Groups = list[tuple[slice, slice]]


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. `width` is the embedding size. The first `overlap` of `window` tokens are context only."""

    width: int = 8
    window: int = 16
    overlap: int = 4
    batch_tokens: int = 8192
    learning_rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window <= self.batch_tokens:
            raise ValueError(
                "a window must be longer than its overlap and fit into a batch"
            )


class AttentionModel:
    """A language model over token ids, initialized to the unigram distribution of the training `counts`.

    Internally, ids are remapped to symbols in descending order of count. All unseen ids map to the last symbol and
    split its probability evenly. `state[0]` holds the weights and `state[1]` Adagrad's sums of squared gradients.
    """

    def __init__(
        self, counts: np.ndarray, end_id: int, settings: ModelSettings
    ) -> None:
        self.settings = settings
        self._end_id = end_id
        # Scale scores down so that attention doesn't saturate before the embeddings have stabilized.
        self._score_scale = 1 / settings.width
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self._unseen_ids = max(len(counts) - len(seen_ids), 1)
        self._symbol_of = np.full(
            len(counts), len(seen_ids), np.min_scalar_type(len(seen_ids))
        )
        self._symbol_of[seen_ids] = np.arange(len(seen_ids))
        unigram_probs = np.append(counts[seen_ids], 1) / (counts.sum() + 1)

        # Classes with equal sums of sqrt(probability) minimize the expected cost of the two-level softmax.
        sqrt_probs = np.sqrt(unigram_probs)
        self._class_bounds = np.append(
            run_starts(np.floor(np.cumsum(sqrt_probs) - sqrt_probs)), len(unigram_probs)
        )
        self._class_of, _ = ragged_indices(np.diff(self._class_bounds))
        self._shares = unigram_probs.astype(np.float32)
        self._class_shares = row_sums(self._shares, self._class_bounds)

        sizes = {
            "token": len(unigram_probs),
            "position": settings.window,
            "output": len(unigram_probs),
        }
        sizes |= {
            "class": len(self._class_shares),
            "query": settings.width,
            "value": settings.width,
        }
        self._rows = {
            name: slice(*span)
            for name, span in zip(sizes, pairwise(np.cumsum([0, *sizes.values()])))
        }
        self.state = np.zeros((2, sum(sizes.values()), settings.width), np.float32)
        rng = np.random.default_rng(settings.seed)
        for name, std in (
            ("token", 0.3),
            ("position", 0.1),
            ("query", 0.1),
            ("value", 0.1),
        ):
            self.weights[name][:] = rng.normal(0, std, self.weights[name].shape)

    @property
    def weights(self) -> Weights:
        """Named views of `state`. With one head, `query` represents the product of the query and key matrices."""
        return {name: self.state[0, rows] for name, rows in self._rows.items()}

    def log10_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text. Each text's ids must include its end token.

        A text's windows overlap. A token is scored in the first window that contains it, where it has the most
        context. A window may extend into the next text, which the causal mask hides from the scored tokens.
        """
        window = self.settings.window
        overlap = self.settings.overlap
        symbols = self._symbols(ids)
        scores = np.empty(len(ids), np.float32)
        self._score_windows(symbols, bounds[:-1], bounds[1:], 0, scores)
        text_idx, window_idx = ragged_indices(
            np.maximum(0, -((window - np.diff(bounds)) // (window - overlap)))
        )
        later_starts = bounds[text_idx] + (window_idx + 1) * (window - overlap)
        self._score_windows(
            symbols, later_starts, bounds[text_idx + 1], overlap, scores
        )
        scores[symbols[1 : len(ids) + 1] == len(self._shares) - 1] -= np.log2(
            self._unseen_ids
        )
        return row_sums(scores, bounds, np.float64) * math.log10(2)

    def learn(self, ids: np.ndarray, batch_factor: int = 1) -> None:
        """Run one Adagrad epoch over shuffled windows of texts with end tokens. Each token is a target once."""
        window = self.settings.window
        symbols = self._symbols(ids)
        aligned_len = len(ids) - len(ids) % window
        inputs = symbols[:aligned_len].reshape(-1, window)
        targets = symbols[1 : aligned_len + 1].reshape(-1, window)
        order = np.random.default_rng(self.settings.seed).permutation(len(inputs))
        for batch in block_slices(
            len(order), batch_factor * self.settings.batch_tokens // window
        ):
            self._step(inputs[order[batch]], targets[order[batch]])
        if aligned_len < len(ids):
            self._step(
                symbols[None, aligned_len : len(ids)],
                symbols[None, aligned_len + 1 : len(ids) + 1],
            )

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the cross-entropy loss (in bits) on windows of symbols, shaped like the weights."""
        weights = self.weights
        gradient = np.zeros_like(self.state[0])
        grads = {name: gradient[rows] for name, rows in self._rows.items()}
        hidden, (embedded, queries, attention, attended) = self._attend(inputs)

        order, softmaxes = self._choices(targets.T.ravel())
        sorted_hidden = hidden.take(order, axis=1)
        d_sorted_hidden = sum(
            softmax.gradients(sorted_hidden, grads[name])
            for name, softmax in softmaxes.items()
        )
        d_hidden = d_sorted_hidden.take(_invert_permutation(order), axis=1)

        d_attended = (weights["value"] @ d_hidden).reshape(embedded.shape)
        d_scores = np.empty_like(attention)
        d_queries = np.empty_like(queries)
        for pos in range(len(attention)):
            unmasked = slice(pos + 1)
            row = np.einsum(
                "dw,dpw->pw",
                d_attended[:, pos],
                embedded[:, unmasked],
                out=d_scores[pos, unmasked],
            )
            row -= np.einsum("dw,dw->w", d_attended[:, pos], attended[:, pos])
            row *= attention[pos, unmasked]
            row *= math.log(2)
            np.einsum("pw,dpw->dw", row, embedded[:, unmasked], out=d_queries[:, pos])
        grads["value"][:] = _flatten_windows(attended) @ d_hidden.T
        grads["query"][:] = (
            _flatten_windows(embedded)
            @ _flatten_windows(d_queries).T
            * self._score_scale
        )

        d_hidden += weights["query"] * self._score_scale @ _flatten_windows(d_queries)
        d_embedded = d_hidden.reshape(embedded.shape)
        for pos in range(len(attention)):
            d_embedded[:, pos] += np.einsum(
                "pw,dpw->dw", attention[pos:, pos], d_attended[:, pos:]
            )
            d_embedded[:, pos] += np.einsum(
                "pw,dpw->dw", d_scores[pos:, pos], queries[:, pos:]
            )
        grads["position"][: len(attention)] = np.einsum("dpw->pd", d_embedded)
        symbols = inputs.T.ravel().astype(np.intp)
        grads["token"].T[:] = [
            np.bincount(symbols, grad, len(self._shares))
            for grad in _flatten_windows(d_embedded)
        ]
        return gradient

    def _score_windows(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        context_len: int,
        scores: np.ndarray,
    ) -> None:
        """Fill in log2 `scores` for each window's tokens after the first `context_len`, up to the text's end."""
        window = self.settings.window
        windows = np.lib.stride_tricks.sliding_window_view(symbols, window)
        for batch in block_slices(len(starts), max(1, _SCORING_BATCH_SIZE // window)):
            hidden, _ = self._attend(windows[starts[batch]], context_len)
            positions = np.arange(context_len, window)[:, None] + starts[batch]
            valid = np.flatnonzero(positions < ends[batch])
            order, softmaxes = self._choices(symbols[1:].take(positions.take(valid)))
            valid = valid.take(order)
            sorted_hidden = hidden.take(valid, axis=1)
            scores[positions.take(valid)] = sum(
                softmax.log2_probabilities(sorted_hidden)
                for softmax in softmaxes.values()
            )

    def _step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        gradient = self.gradient(inputs, targets)
        weights, squared_grad_sums = self.state
        squared_grad_sums += gradient * gradient
        gradient /= np.sqrt(squared_grad_sums + 1)
        weights -= self.settings.learning_rate * gradient

    def _symbols(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to symbols, padding with one end token on the left and a full window of them on the right."""
        return self._symbol_of.take(
            np.pad(ids, (1, self.settings.window), constant_values=self._end_id)
        )

    def _attend(
        self, inputs: np.ndarray, context_len: int = 0
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return hidden states and intermediate activations for each window's tokens after the first `context_len`.

        Hidden states are columns, ordered by position and then window. Only the causal part of `attention` is set.
        """
        weights, length = self.weights, inputs.shape[1]
        embedded = weights["token"].T.take(inputs.T, axis=1)
        embedded += weights["position"][:length].T[:, :, None]
        query_inputs = _flatten_windows(embedded[:, context_len:])
        queries = (weights["query"].T * self._score_scale @ query_inputs).reshape(
            len(embedded), -1, len(inputs)
        )
        attention = np.empty(
            (length - context_len, length, len(inputs)), embedded.dtype
        )
        attended = np.empty_like(queries)
        for pos in range(length - context_len):
            unmasked = slice(context_len + pos + 1)
            row = np.einsum(
                "dw,dpw->pw",
                queries[:, pos],
                embedded[:, unmasked],
                out=attention[pos, unmasked],
            )
            row /= exponentiate(row).sum(axis=0)
            np.einsum("pw,dpw->dw", row, embedded[:, unmasked], out=attended[:, pos])
        return weights["value"].T @ _flatten_windows(attended) + query_inputs, (
            embedded,
            queries,
            attention,
            attended,
        )

    def _choices(self, targets: np.ndarray) -> tuple[np.ndarray, dict[str, "_Choice"]]:
        """Return the targets' sort order and both softmax levels for the sorted targets, keyed by weight name."""
        order = np.argsort(targets, kind="stable")
        symbols = targets.take(order).astype(np.intp)
        spans = zip(
            pairwise(symbols.searchsorted(self._class_bounds).tolist()),
            pairwise(self._class_bounds.tolist()),
        )
        output_groups = [
            (slice(*tokens), slice(*members))
            for tokens, members in spans
            if tokens[0] < tokens[1]
        ]
        class_groups = [
            (tokens, slice(None))
            for tokens in block_slices(len(symbols), _CACHED_TOKENS)
        ]
        return order, {
            "class": _Choice(
                self.weights["class"],
                self._class_shares,
                self._class_of.take(symbols),
                class_groups,
            ),
            "output": _Choice(
                self.weights["output"], self._shares, symbols, output_groups
            ),
        }


@dataclass(frozen=True)
class _Choice:
    """A softmax layer with the log of `prior` as its bias. `chosen` holds the target indices in ascending order.

    Hidden states are passed with one column per token, the most efficient layout for the matrix products.
    """

    weights: np.ndarray
    prior: np.ndarray
    chosen: np.ndarray
    groups: Groups

    def log2_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        totals = np.empty_like(hidden[0])
        for tokens, candidates in self.groups:
            totals[tokens] = self.prior[candidates] @ exponentiate(
                self.weights[candidates] @ hidden[:, tokens]
            )
        return np.einsum("ij,ij->j", self._chosen_weights(), hidden) + np.log2(
            self.prior.take(self.chosen) / totals
        )

    def gradients(self, hidden: np.ndarray, d_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss (in bits) w.r.t. `hidden`, and write the weight gradient to `d_weights`."""
        d_hidden = np.empty_like(hidden)
        weighted = np.vstack(
            [np.ascontiguousarray(self.weights.T) * self.prior, self.prior]
        )
        for tokens, candidates in self.groups:
            exp_logits = exponentiate(self.weights[candidates] @ hidden[:, tokens])
            sums = weighted[:, candidates] @ exp_logits
            np.divide(sums[:-1], sums[-1], out=d_hidden[:, tokens])
            d_weights[candidates] += exp_logits @ (hidden[:, tokens] / sums[-1]).T
        d_weights *= self.prior[:, None]
        starts = run_starts(self.chosen)
        d_weights[self.chosen[starts]] -= np.add.reduceat(hidden, starts, axis=1).T
        return np.subtract(d_hidden, self._chosen_weights(), out=d_hidden)

    def _chosen_weights(self) -> np.ndarray:
        return self.weights.T.repeat(
            np.diff(self.chosen.searchsorted(np.arange(len(self.prior) + 1))), axis=1
        )


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(len(windows), -1)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse
