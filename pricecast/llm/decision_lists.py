"""Ordered threshold rules learned by sequential covering.

Grows one rule at a time (FOIL gain), prunes it on rows that growing did not see, and takes the rows
it covers out before the next one, as in IREP (Fürnkranz and Widmer, 1994).  The learner sees a
bounded table of numbers; the rules it returns run as Spark conditional expressions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CONDITIONS = 3
MAX_RULES = 24
THRESHOLDS = 48


class Condition(NamedTuple):
    """``feature`` at least (``above``) or at most ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def test(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.test(table)
    return rows


def _grow(table: dict[str, np.ndarray], target: np.ndarray, rows: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        hits, all_rows = int((rows & target).sum()), int(rows.sum())
        if not hits or hits == all_rows:
            break
        before, best, best_gain = np.log2(hits / all_rows), None, 1e-9
        for feature, values in table.items():
            points = np.unique(np.quantile(values[rows & target], np.linspace(0, 1, THRESHOLDS), method="nearest"))
            order = np.argsort(values[rows], kind="stable")
            ordered, right = values[rows][order], np.append(0, np.cumsum(target[rows][order]))
            for above in (True, False):
                at = np.searchsorted(ordered, points, "left" if above else "right")
                covered = all_rows - at if above else at
                good = hits - right[at] if above else right[at]
                gain = good * (np.log2(np.maximum(good, 1e-9) / np.maximum(covered, 1)) - before)
                if gain.max() > best_gain:
                    best, best_gain = Condition(feature, above, float(points[gain.argmax()])), gain.max()
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.test(table)
    return rule


def _sure_precision(right: int, covered: int) -> float:
    """Lower end of the 90 % Wilson interval for the share of right decisions."""
    z, share = 1.645, right / covered
    spread = z * np.sqrt(share * (1 - share) / covered + z * z / (4 * covered * covered))
    return (share + z * z / (2 * covered) - spread) / (1 + z * z / covered)


def learn_rules(table: dict[str, np.ndarray], target: np.ndarray, precision: float = 0.8) -> list[Rule]:
    """Rules whose rows are in ``target`` with at least ``precision``, the most telling first.

    Every third row prunes.  The precision has to hold for the lower end of its 90 % interval, which
    takes eleven rows at 0.8 if all are right.  Learning ends with the first rule that falls short,
    with ``MAX_RULES`` rules or when nothing is left to cover.  Without rows, or without any in
    ``target``, there are no rules.
    """
    left = np.ones(len(target), bool)
    held = np.arange(len(target)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (left & ~held & target).any():
        grown = _grow(table, target, left & ~held)
        worth = []
        for size in range(1, len(grown) + 1):
            covered = _covers(grown[:size], table, left & held)
            right, all_rows = int((covered & target).sum()), int(covered.sum())
            worth.append(((2 * right - all_rows) / max(all_rows, 1), -size))
        if not worth:
            break
        rule = grown[: -max(worth)[1]]
        covered = _covers(rule, table, left)
        if not covered.any() or _sure_precision(int(target[covered].sum()), int(covered.sum())) < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def covered_by(rules: list[Rule], features: dict[str, Column]) -> Column:
    """Number of the first rule that covers a row, from 1 on, or 0: one ordered conditional."""
    decision = None
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for condition in rule:
            value = features[condition.feature]
            test = test & (value >= condition.threshold if condition.above else value <= condition.threshold)
        decision = F.when(test, number) if decision is None else decision.when(test, number)
    return F.lit(0) if decision is None else decision.otherwise(0)
