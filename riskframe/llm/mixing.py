"""Mixing documents to target weights of their domains, with soft membership.

A classifier learned from labelled documents gives each document a probability for each domain. Each
document gets a rate, how often it should be drawn on average, such that the expected tokens of every
domain match their targets. The rates are a nonnegative least-squares solution, found by projected
gradient steps from rates of 1. Each step is tried in several lengths at once and the best is taken, so
the error never grows.

A step changes a document's rate by its own probabilities and the domains' current errors only. So the
rates needn't be kept: they are computed anew from the list of errors so far, one short row per step.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.evidence import GOOD, POOR, TOXIC, class_posteriors, labelled_class, learn_classes
from riskframe.sources.workspace import stored

#: Share of the expected tokens of each domain.
TARGETS = {GOOD: 0.9, POOR: 0.09, TOXIC: 0.01}
STEPS = 60
TOLERANCE = 1e-3
#: Lengths in which a step is tried, along the gradient scaled by the domains' overlap and along the plain one.
_SCALED, _PLAIN = 0.5 ** np.arange(8), 4.0 ** np.arange(6)

log = logging.getLogger(__name__)


class TargetsOutOfReach(ValueError):
    """No rates give the domains their target shares."""


def _rates(posteriors: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each document's rate after these moves, a row of one number per domain for each step."""
    rate = np.ones(len(posteriors))
    for move in moves:
        rate = np.maximum(rate - posteriors @ move, 0)
    return rate


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The moves that lead from rates of 1 to the fitted rates, and the domains' share of the tokens drawn.

    ``members`` has n_words and posteriors. The tokens of all rates together are to stay those of the corpus.
    """
    width = len(targets)

    def totals(moves: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each last move tried: expected tokens per domain, and products of domains' probabilities over documents drawn."""

        def part(batches):
            tokens, products = np.zeros((len(tried), width)), np.zeros((len(tried), width, width))
            for batch in batches:
                p, n = _matrix(batch, "posteriors", width), batch.column("n_words").to_numpy()
                before = _rates(p, moves)
                for k, move in enumerate(tried):
                    rate = np.maximum(before - p @ move, 0)
                    tokens[k] += (n * rate) @ p
                    products[k] += (p * (n * (rate > 0))[:, None]).T @ p
            cells = np.concatenate([tokens.ravel(), products.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

        sums = members.mapInArrow(part, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        values = np.zeros(len(tried) * width * (width + 1))
        for row in sums.collect():
            values[row["cell"]] = row["value"]
        return values[: tried.size].reshape(tried.shape), values[tried.size :].reshape(-1, width, width)

    moves = np.zeros((0, width))
    tokens, products = (x[0] for x in totals(moves, np.zeros((1, width))))
    whole = tokens.sum()
    for _ in range(steps):
        error = tokens - targets * whole
        if whole == 0 or np.abs(error).max() <= TOLERANCE * whole:
            break
        # In the metric of the domains' overlap, one step does where no rate reaches 0. The plain gradient
        # has a length that always brings the error down.
        scaled = np.linalg.solve(products + 1e-6 * max(np.trace(products), 1e-12) * np.eye(width), error)
        tried = np.concatenate([_SCALED[:, None] * scaled, _PLAIN[:, None] * error / whole])
        found, overlaps = totals(moves, tried)
        errors = ((found - targets * whole) ** 2).sum(axis=1)
        best = int(errors.argmin())
        if errors[best] >= (1 - 1e-6) * (error**2).sum():
            break
        moves, tokens, products = np.vstack([moves, tried[best]]), found[best], overlaps[best]
    return moves, tokens / max(tokens.sum(), 1e-12)


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    labelled: DataFrame | None = None,
    most_missed: float | None = None,
) -> DataFrame:
    """Id, ``n_words``, ``domains`` (probability by name), ``rate`` and ``copies`` of every document.

    ``copies`` is the rate rounded up or down by a hash of the id, so that copies add up to the rates.
    ``labels`` has the key, ``quality`` and ``toxic``; ``labelled`` are the documents they belong to, by
    default ``docs``. Targets are shares and add up to 1; a domain without one has a target of 0. Texts
    without words keep a rate that matters to no domain. Every row of ``docs`` gives one row.

    The shares that the rates reach are logged. If no rates meet the targets, as when a domain hardly
    occurs, the rates are those that come closest; with ``most_missed``, ``TargetsOutOfReach`` is raised if a
    domain misses its share by more than that.
    """
    targets = TARGETS if targets is None else targets
    classes = labels.select(key, labelled_class().alias("class"))
    model = learn_classes(docs if labelled is None else labelled, classes, key, text)
    members = stored(class_posteriors(docs.select(key, text), model, text, [key]), "domain-members")
    wanted = np.array([targets.get(c, 0.0) for c in model.classes])
    moves, reached = fit_rates(members, wanted)
    shares = ", ".join(f"{c} {got:.4f} (target {want:.4f})" for c, got, want in zip(model.classes, reached, wanted))
    log.info("shares of tokens: %s", shares)
    if most_missed is not None and np.abs(reached - wanted).max() > most_missed:
        raise TargetsOutOfReach(f"closest shares of tokens: {shares}")
    width = len(model.classes)

    def rated(batches):
        for batch in batches:
            rate = pa.array(_rates(_matrix(batch, "posteriors", width), moves))
            yield pa.RecordBatch.from_arrays([*batch.columns, rate], names=[*batch.schema.names, "rate"])

    found = members.mapInArrow(rated, T.StructType([*members.schema, T.StructField("rate", T.DoubleType())]))
    domains = F.map_from_arrays(F.array(*map(F.lit, model.classes)), "posteriors")
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return found.select(key, "n_words", domains.alias("domains"), "rate", F.floor(F.col("rate") + draw).alias("copies"))
