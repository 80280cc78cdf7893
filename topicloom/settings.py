"""Settings shared by all jobs, and the hyperparameters of a single fit."""

from dataclasses import dataclass

EM = "EM"
ONLINE = "Online"
OPTIMIZERS = (EM, ONLINE)

# Defaults for every run: vocabulary limit, terms listed per topic, random seed and iterations between checkpoints.
VOCABULARY_LIMIT = 262_144
TOP_TERMS = 10
SEED = 80
CHECKPOINT_INTERVAL = 10

# The online optimizer splits the corpus into this many mini-batches, so that each holds 5% of it.
MINI_BATCHES = 20

# Per optimizer: the exclusive lower bound for alpha and beta, and the default (alpha, beta).
PRIOR_LOWER_BOUNDS = {EM: 1.0, ONLINE: 0.0}
DEFAULT_PRIORS = {EM: (1.5, 1.1), ONLINE: (0.1, 0.1)}


@dataclass(frozen=True)
class RunSettings:
    """Settings for one fit: document-topic prior ``alpha``, topic-term prior ``beta`` and topic count ``k``."""

    optimizer: str
    alpha: float
    beta: float
    k: int
    iterations: int
    run_id: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"optimizer must be one of {OPTIMIZERS}, not {self.optimizer!r}"
            )
        lower_bound = PRIOR_LOWER_BOUNDS[self.optimizer]
        if not (self.alpha > lower_bound and self.beta > lower_bound):
            raise ValueError(
                f"{self.optimizer} needs alpha and beta above {lower_bound:g}"
            )
        if self.k < 2 or self.iterations < 1:
            raise ValueError("a fit needs at least two topics and one iteration")

    @classmethod
    def usual(cls, optimizer: str, k: int = 10, iterations: int = 100) -> "RunSettings":
        """Create settings with the optimizer's default priors."""
        return cls(optimizer, *DEFAULT_PRIORS[optimizer], k, iterations)
