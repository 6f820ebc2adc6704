"""Evaluate many configured predicates in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame

# Patterns or policies that one aggregation or projection holds; beyond that, generated code gets too large.
GROUP = 200


def in_groups(evaluate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``evaluate`` take any number of items: the corpus is stored once, and the groups' rows are put together."""
    @wraps(evaluate)
    def run(corpus: DataFrame, items: list, **options) -> DataFrame:
        if len(items) <= GROUP:
            return evaluate(corpus, items, **options)
        stored = corpus.checkpoint()
        return reduce(DataFrame.unionByName, (evaluate(stored, items[k:k + GROUP], **options) for k in range(0, len(items), GROUP)))
    return run
