"""Quality rules as a ledger: every rule is evaluated once, policies are applied to the stored bits.

``rule_ledger`` measures each text and sets one bit per failed rule. A policy names the rules that
count, so a new policy, or the question what a rule costs, needs no further look at the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import CHUNKS, LINES, map_texts, runs, tokens

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long, n_upper long, n_alpha long"

_SYMBOL, _UPPER, _LETTER, _POINT = 1, 2, 4, 8
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[b for b in range(256) if not 128 <= b < 192 and b not in b" \t\n\v\f\r"]] = _POINT
_CLASS[list(b"#*$%&|<>")] |= _SYMBOL
_CLASS[65:91] |= _UPPER | _LETTER
_CLASS[97:123] |= _LETTER
_CLASS[192:] |= _LETTER


def _later_equals(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether an equal one comes before it in its text, and whether there is any other."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    order = np.lexsort((values, text))
    same = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, shared = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same  # lexsort is stable: the first of equal values stays first
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The measurements named in ``MEASURES``, for each text."""
    words, start, _, bounds = tokens(data, offsets, CHUNKS)
    lines, first, end, line_bounds = tokens(data, offsets, LINES)
    used = np.searchsorted(start, end) > np.searchsorted(start, first)
    used_bounds = np.concatenate([[0], np.cumsum(used)])[line_bounds]
    again, _ = _later_equals(lines[used], used_bounds)
    triples, place, triple_bounds = runs(words, bounds, 3, whole_if_shorter=False)
    _, shared = _later_equals(triples, triple_bounds)
    repeated = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeated[place[shared] + k] = True
    kinds = _CLASS[data]
    return [
        np.diff(bounds),
        _per_text(kinds & _POINT != 0, offsets),
        _per_text(kinds & _SYMBOL != 0, offsets),
        _per_text(again, used_bounds),
        np.diff(used_bounds),
        _per_text(repeated, bounds),
        _per_text(kinds & _UPPER != 0, offsets),
        _per_text(kinds & _LETTER != 0, offsets),
    ]


def rules() -> dict[str, Column]:
    """When a text fails each rule, in the order of their bits."""
    n, c = F.col, F.lit
    return {
        "few_words": n("n_words") < 50,
        "repeated_words": 100 * n("n_repeat_words") > 50 * n("n_words"),
        "word_length": (n("word_chars") < 2 * n("n_words")) | (n("word_chars") > 15 * n("n_words")),
        "symbols": 10 * n("n_symbols") > n("n_words"),
        "repeated_lines": (n("n_lines") > c(3)) & (10 * n("n_dup_lines") > 3 * n("n_lines")),
        "shouting": 10 * n("n_upper") > 3 * n("n_alpha"),
        "few_letters": 2 * n("n_alpha") < n("word_chars"),
    }


#: Rules that decide in each version of the policy. "base" are the rules no version goes without.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "word_length", "symbols", "repeated_lines", "shouting", "few_letters"],
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    order = list(rules())
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, the measurements of ``MEASURES`` and ``failed``, a bit for each failed rule.

    Words are separated by ASCII white space. A null or empty text measures 0 everywhere and fails
    ``few_words``. Every row of ``docs`` gives one row.
    """
    measured = map_texts(docs, text, MEASURES, lambda: measure, [key])
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(rules().values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def policy_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``: whether the text passes the base and this policy."""
    ledger = rule_ledger(docs, key, text)
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("base") & passes(policy)})


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts kept if only that rule were dropped.

    The ledger is first counted by its bits, so at most one row for each set of failed rules is left.
    """
    mask, order = policy_mask(policy), list(rules())
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    names = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    each = counts.select("failed", "count", names.alias("r")).select("failed", "count", "r.*")
    own = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(own, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("fails_only_this"),
    )
