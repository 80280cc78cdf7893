"""Sufficient statistics for one iteration of a small fit, aggregated on the driver.

Each task pre-aggregates its documents, so its output is bounded by the model size regardless of term frequency.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Limit on the combined size of the per-task statistics, since they are collected to the driver on every iteration.
MAX_COLLECTED_BYTES = 2 << 20

TALLY_SCHEMA = pa.schema(
    {"seen_terms": pa.binary(), "factors": pa.binary(), "overall": pa.binary()}
)


class Tally:
    """Accumulates the sufficient statistics of one iteration.

    ``factors`` (terms, k) converts the model's weights to token counts, as in ``mixtures.add_term_factors``.
    ``overall`` holds the document count, followed by the per-topic sums of expected log shares.
    """

    def __init__(self, terms: int, k: int) -> None:
        self.factors = np.zeros((terms, k))
        self.overall = np.zeros(1 + k)

    @property
    def documents(self) -> int:
        return int(self.overall[0])

    @property
    def mean_log_shares(self) -> np.ndarray:
        return self.overall[1:] / self.overall[0]

    def add_rows(self, batches: Iterable[pa.RecordBatch]) -> "Tally":
        for batch in batches:
            for terms, factors, doc_stats in zip(
                batch["seen_terms"], batch["factors"], batch["overall"]
            ):
                factors = np.frombuffer(factors.as_buffer()).reshape(
                    -1, self.factors.shape[1]
                )
                self.factors[np.frombuffer(terms.as_buffer(), np.int64)] += factors
                self.overall += np.frombuffer(doc_stats.as_buffer())
        return self

    def row(self, schema: pa.Schema = TALLY_SCHEMA) -> pa.RecordBatch:
        """Serialize the statistics to a single row, including only terms with nonzero factors."""
        term_ids = np.flatnonzero(self.factors.any(axis=1))
        row = {
            "seen_terms": term_ids.tobytes(),
            "factors": self.factors[term_ids].tobytes(),
            "overall": self.overall.tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema)


def can_collect(tasks: int, weights: np.ndarray) -> bool:
    """Return whether all tasks' statistics for these weights are small enough to collect on every iteration."""
    return tasks * weights.nbytes <= MAX_COLLECTED_BYTES
