"""A small causal self-attention model of subword ids, trained in numpy.

A token attends to itself and those before it in its context window and
predicts the class of the next token; within a class, tokens share out their
probability by how often the corpus has them.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

STEP = 16  # tokens that a window scores; it sees as many before them
TOKENS = 1024  # most frequent ids with a vector of their own; the rest share one
WIDTH, CLASSES = 16, 96
SCORED = 64  # windows that are scored at once
SHAPES = {"embed": (TOKENS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "place": (STEP, 2 * STEP), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
ENDS = list(accumulate(int(np.prod(s)) for s in SHAPES.values()))
#: 1 where a scored token may look: at itself and those before it.
BEFORE = np.tri(STEP, 2 * STEP, STEP, dtype=np.float32)
LARGEST = np.float32(60)  # bound of an exponent, so that float32 holds sums of powers


def initial_weights(bias: np.ndarray, seed: int = 5) -> np.ndarray:
    """Small random weights; ``bias`` has the logarithms of the classes' shares."""
    weights = np.random.default_rng(seed).normal(0, 0.3, ENDS[-1])
    return np.append(weights[:-CLASSES], bias).astype(np.float32)


def named(weights: np.ndarray) -> dict[str, np.ndarray]:
    return {k: x.reshape(s) for (k, s), x in zip(SHAPES.items(), np.split(weights, ENDS[:-1]))}


def windows(texts: list[np.ndarray], begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (rows of two steps) and next tokens (rows of one step) of all
    texts, -1 where there is none.  Each token is some row's next token once."""
    inputs, targets = [], []
    for ids in texts:
        blank = -len(ids) % STEP
        own = np.concatenate((np.full(STEP, -1), [begin], ids[:-1], np.full(blank, -1))).reshape(-1, STEP)
        inputs.append(np.concatenate((own[:-1], own[1:]), axis=1))
        targets.append(np.append(ids, np.full(blank, -1)).reshape(-1, STEP))
    return np.concatenate(inputs), np.concatenate(targets)


def _powers(exponents: np.ndarray) -> np.ndarray:
    np.clip(exponents, -LARGEST, LARGEST, out=exponents)
    return np.exp(exponents, out=exponents)


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])  # (windows and tokens together)


def _tables(w: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Vectors, queries, keys and values of all tokens, whatever their context."""
    # Blanks have a row of their own, behind the tokens'.  It is zero in the
    # column that counts what is seen, too, so a blank weighs nothing.
    embed = np.pad(w["embed"], ((0, 1), (0, 0)))
    counted = np.pad(embed @ w["value"], ((0, 0), (0, 1)), constant_values=1)
    counted[TOKENS] = 0
    return embed, embed @ w["query"] / np.float32(WIDTH**0.5), embed @ w["key"], counted


def _forward(w: dict[str, np.ndarray], tables: tuple[np.ndarray, ...], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    seen = np.where(inputs < 0, TOKENS, np.minimum(inputs, TOKENS - 1))
    own = seen[:, STEP:]
    embed, queries, keys, values = tables
    query, key, value = queries.take(own, 0), keys.take(seen, 0), values.take(seen, 0)
    look = query @ key.transpose(0, 2, 1)
    look += w["place"]
    look = _powers(look)
    look *= BEFORE
    found = look @ value
    total = found[:, :, WIDTH:]
    found = found[:, :, :WIDTH] / total
    hidden = embed.take(own, 0)
    hidden += found
    np.maximum(hidden, 0, out=hidden)
    odds = _flat(hidden) @ w["out"]
    odds += w["bias"]
    return seen, embed, query, key, value, look, total, found, hidden, odds


def class_log_probabilities(weights: np.ndarray, inputs: np.ndarray, classes: np.ndarray,
                            marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logarithms of two probabilities for each next token: that of its
    class, and that of any of the ``marked`` classes in its place."""
    w = named(weights)
    tables, sums = _tables(w), np.stack((np.ones(CLASSES), marked), axis=1).astype(weights.dtype)
    chosen, totals = [], []
    for at in range(0, len(inputs), SCORED):
        odds = _powers(_forward(w, tables, inputs[at:at + SCORED])[-1])
        chosen.append(odds[np.arange(len(odds)), classes[at:at + SCORED].ravel()])
        totals.append(odds @ sums)
    chosen, (total, some) = np.concatenate(chosen), np.concatenate(totals).T
    return np.log(chosen / total).reshape(classes.shape), np.log(some / total).reshape(classes.shape)


def gradient(weights: np.ndarray, inputs: np.ndarray, classes: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Of the mean loss over the next tokens that are ``there``."""
    w = named(weights)
    seen, embed, query, key, value, look, total, found, hidden, odds = _forward(w, _tables(w), inputs)
    own, scale = seen[:, STEP:], np.float32(WIDTH**0.5)
    error, share = _powers(odds), there.ravel() / np.float32(max(1, there.sum()))
    error *= (share / (error @ np.ones(CLASSES, error.dtype)))[:, None]
    error[np.arange(len(error)), classes.ravel()] -= share
    on_hidden = (error @ w["out"].T).reshape(hidden.shape)
    on_hidden *= hidden > 0
    on_found = on_hidden / total
    on_look = np.concatenate((on_found, -(on_found * found).sum(axis=2, keepdims=True)), axis=2)
    on_look = on_look @ value.transpose(0, 2, 1)
    on_look *= look
    on_query, on_key = on_look @ key, on_look.transpose(0, 2, 1) @ query
    on_query /= scale
    on_value = look.transpose(0, 2, 1) @ on_found
    embed_own, embed_seen = _flat(embed.take(own, 0)), _flat(embed.take(seen, 0))
    on_own = _flat(on_hidden) + _flat(on_query) @ w["query"].T
    on_seen = _flat(on_key) @ w["key"].T + _flat(on_value) @ w["value"].T
    places = np.concatenate((own.ravel(), seen.ravel()))
    on_tokens = np.concatenate((on_own, on_seen)).T.astype(float, order="C")
    on_embed = np.stack([np.bincount(places, x, TOKENS + 1)[:TOKENS] for x in on_tokens], axis=1)
    parts = {"embed": on_embed, "query": embed_own.T @ _flat(on_query), "key": embed_seen.T @ _flat(on_key),
             "value": embed_seen.T @ _flat(on_value), "place": on_look.sum(axis=0),
             "out": _flat(hidden).T @ error, "bias": error.sum(axis=0)}
    return np.concatenate([parts[k].ravel() for k in SHAPES]).astype(np.float32)


class Adam:
    """Steps of falling size along smoothed gradients."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.steps = weights.copy(), rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, slope: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope**2 - self.square)
        self.weights -= self.rate * (self.mean / (1 - 0.9**self.steps)) / (
            np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)
