"""A small causal self-attention language model in numpy: probabilities of subword ids, and training.

A window holds ``CONTEXT`` ids and then ``SCORED`` ids more. Each of the latter asks all ids up to itself for
what follows it; successive windows overlap by ``CONTEXT`` ids, so every id of a text is predicted once,
with that many ids before it at least. Attention is masked and runs over many windows at once.

The next id is predicted in two steps, which keeps a large vocabulary cheap: first among the most
frequent ids and a few groups of rarer ones, then within the group. The last group holds all ids that
are left, each with its share of the group in the corpus. All probabilities add up to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT, SCORED = 16, 16
WIDTH, HIDDEN = 16, 64
FREQUENT, GROUPS = 128, (256, 1024)
_FUTURE = np.where(np.arange(CONTEXT + SCORED) > np.arange(SCORED)[:, None] + CONTEXT, np.float32(-1e9), np.float32(0))
_TRAINED, _READ = 64, 192  # windows at a time

Parameters = dict[str, np.ndarray]


@dataclass
class Vocabulary:
    """Where each id stands in the two steps.

    ``row`` is its row in the tables of inputs, ``first`` its choice in the first step, ``group`` the number
    of its group (-1: none), ``second`` its choice within the group, ``share`` the logarithm of its share of
    the last group. ``end`` is the id that ends a text and stands before its first.
    """

    row: np.ndarray
    first: np.ndarray
    group: np.ndarray
    second: np.ndarray
    share: np.ndarray
    end: int
    prior: np.ndarray


def vocabulary(counts: np.ndarray, end: int) -> Vocabulary:
    """The two steps from how often each id occurs in the training texts; unseen ids count as half a time."""
    order = np.argsort(-counts, kind="stable")
    weights = counts + 0.5
    limits = np.cumsum([FREQUENT, *GROUPS])
    place = np.empty(len(counts), dtype=np.int64)
    place[order] = np.arange(len(counts))
    part = np.searchsorted(limits, place, side="right")
    group = part - 1
    first = np.where(part == 0, place, FREQUENT + group)
    rest = group == len(GROUPS)
    share = np.where(rest, np.log(weights / max(weights[rest].sum(), 0.5)), 0).astype(np.float32)
    second = np.where((part > 0) & ~rest, place - np.concatenate([[0], limits])[part], 0)
    prior = np.bincount(first, weights=weights, minlength=FREQUENT + len(GROUPS) + 1)
    return Vocabulary(np.minimum(place, limits[-1]), first, group, second, share, end, np.log(prior / prior.sum() + 1e-9))


def new_parameters(words: Vocabulary, seed: int = 0) -> Parameters:
    """A model that knows how frequent ids are, and nothing of their order."""
    draw, rows = np.random.default_rng(seed), FREQUENT + sum(GROUPS) + 1
    model = {
        "query": draw.normal(0, 0.3, (rows, WIDTH)),
        "key": draw.normal(0, 0.3, (rows, WIDTH)),
        "value": draw.normal(0, 0.3, (rows, WIDTH)),
        "distance": np.zeros(_FUTURE.shape),
        "last": draw.normal(0, 0.1, (rows, HIDDEN)),
        "mixed": draw.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)),
        "first": draw.normal(0, 0.05, (HIDDEN, len(words.prior))),
    }
    for k, size in enumerate(GROUPS):
        model[f"group{k}"] = draw.normal(0, 0.05, (HIDDEN, size))
    # The last hidden unit begins as a constant 1, so that its row is what is known without any context.
    model["last"][:, -1], model["mixed"][:, -1], model["first"][-1] = 1, 0, words.prior
    return {name: np.asarray(x, dtype=np.float32) for name, x in model.items()}


def windows(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, ids to predict (-1: none) and text number of each window of some texts.

    Text i has ids[bounds[i]:bounds[i + 1]], without its end, which is predicted as well.
    """
    lengths = np.diff(bounds)
    per_text = lengths // SCORED + 1
    text = np.repeat(np.arange(len(lengths)), per_text)
    wanted = np.full(len(text) * SCORED, -1, dtype=np.int64)
    before = np.full(len(wanted) + CONTEXT * len(lengths) + 1, end, dtype=np.int64)
    begin = (np.cumsum(per_text) - per_text) * SCORED
    place = np.arange(len(ids)) + np.repeat(begin - bounds[:-1], lengths)
    wanted[place], wanted[begin + lengths] = ids, end
    before[place + np.repeat(CONTEXT * (np.arange(len(lengths)) + 1) + 1, lengths)] = ids
    start = np.arange(len(text)) * SCORED + text * CONTEXT
    return before[start[:, None] + np.arange(CONTEXT + SCORED)], wanted.reshape(-1, SCORED), text


def _exponentials(hidden: np.ndarray, table: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unscaled probabilities of all choices, their sums, and the logarithm of one choice's probability."""
    odds = hidden @ table
    for _ in range(2):
        own = odds[np.arange(len(choice)), choice]
        np.exp(odds, out=odds)
        total = odds @ np.ones(odds.shape[1], dtype=np.float32)
        if np.isfinite(total).all() and total.all():
            break
        odds = hidden @ table  # too large for single precision; take the largest off first, which is slower
        odds -= odds.max(axis=1, keepdims=True)
    return odds, total, own - np.log(total)


def _forward(model: Parameters, words: Vocabulary, before: np.ndarray, wanted: np.ndarray):
    """Log probability of each wanted id (0 where there is none), and what the gradient needs."""
    row = words.row[before]
    asked = row[:, CONTEXT:]
    query, key, value = (model[name].take(r, axis=0) for name, r in (("query", asked), ("key", row), ("value", row)))
    weight = query @ key.transpose(0, 2, 1)
    weight += model["distance"] + _FUTURE
    np.minimum(weight, 60, out=weight)
    np.exp(weight, out=weight)
    weight /= weight.sum(axis=-1, keepdims=True)
    read = (weight @ value).reshape(-1, WIDTH)
    hidden = read @ model["mixed"]
    hidden += model["last"].take(asked.ravel(), axis=0)
    np.maximum(hidden, 0, out=hidden)

    wanted = wanted.ravel()
    there = np.flatnonzero(wanted >= 0)
    out, steps = np.zeros(len(wanted), dtype=np.float32), []
    for name, choice, rows in _steps(words, wanted, there):
        odds, total, found = _exponentials(hidden if len(rows) == len(hidden) else hidden.take(rows, axis=0), model[name], choice)
        out[rows] += found
        steps.append((name, choice, rows, odds, total))
    out[there] += words.share[wanted[there]]
    return out, (row, query, key, value, weight, read, hidden, steps)


def _steps(words: Vocabulary, wanted: np.ndarray, there: np.ndarray):
    yield "first", words.first[wanted[there]], there
    group = words.group[wanted[there]]
    for k in range(len(GROUPS)):
        rows = there[group == k]
        if len(rows):
            yield f"group{k}", words.second[wanted[rows]], rows


def _by_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each row number."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    total = np.zeros((size, values.shape[1]), dtype=np.float32)
    total[rows[order][starts]] = np.add.reduceat(values[order], starts, axis=0)
    return total


def _gradient(model: Parameters, kept) -> Parameters:
    """How the mean loss of a batch changes with each parameter."""
    row, query, key, value, weight, read, hidden, steps = kept
    slope, to_hidden = {name: np.zeros_like(x) for name, x in model.items()}, np.zeros_like(hidden)
    n = np.float32(len(steps[0][2]))
    for name, choice, rows, odds, total in steps:
        odds /= total[:, None]
        odds[np.arange(len(rows)), choice] -= 1
        odds /= n
        slope[name] = hidden[rows].T @ odds
        to_hidden[rows] += odds @ model[name].T
    to_hidden *= hidden > 0
    slope["mixed"] = read.T @ to_hidden
    size, asked = len(model["query"]), row[:, CONTEXT:].ravel()
    slope["last"] = _by_row(asked, to_hidden, size)
    to_read = (to_hidden @ model["mixed"].T).reshape(query.shape)
    flat = lambda x: x.reshape(-1, WIDTH)
    slope["value"] = _by_row(row.ravel(), flat(weight.transpose(0, 2, 1) @ to_read), size)
    to_weight = to_read @ value.transpose(0, 2, 1)
    to_weight = weight * (to_weight - (to_weight * weight).sum(axis=-1, keepdims=True))
    slope["distance"] = to_weight.sum(axis=0)
    slope["query"] = _by_row(asked, flat(to_weight @ key), size)
    slope["key"] = _by_row(row.ravel(), flat(to_weight.transpose(0, 2, 1) @ query), size)
    return slope


def log_probabilities(model: Parameters, words: Vocabulary, before: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sum of the natural log probabilities of each window's wanted ids."""
    total = np.zeros(len(before))
    for k in range(0, len(before), _READ):
        found, _ = _forward(model, words, before[k : k + _READ], wanted[k : k + _READ])
        total[k : k + _READ] = found.reshape(-1, SCORED).sum(axis=1, dtype=np.float64)
    return total


def train(model: Parameters, words: Vocabulary, before: np.ndarray, wanted: np.ndarray, rate: float, seed: int) -> Parameters:
    """The model after one pass over the windows in random order (Adam)."""
    model = {name: x.copy() for name, x in model.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in model.items()} for _ in range(2))
    order = np.random.default_rng(seed).permutation(len(before))
    for step, k in enumerate(range(0, len(order), _TRAINED), 1):
        rows = order[k : k + _TRAINED]
        slope = _gradient(model, _forward(model, words, before[rows], wanted[rows])[1])
        size = np.float32(rate * min(1, step / 30) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
        for name, x in slope.items():
            mean[name] += np.float32(0.1) * (x - mean[name])
            square[name] += np.float32(0.01) * (x * x - square[name])
            model[name] -= size * mean[name] / (np.sqrt(square[name]) + np.float32(1e-8))
    return model
