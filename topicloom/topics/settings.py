"""Topic model hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LdaSettings:
    """The number of topics, the symmetric Dirichlet priors, and the seed for random initialisation.

    ``doc_prior`` defaults to ``50 / n_topics + 1``. Expectation-maximisation estimates the
    posterior mode, which exists only if both priors are greater than 1.
    """

    n_topics: int = 10
    doc_prior: float | None = None
    term_prior: float = 1.1
    seed: int = 0

    def __post_init__(self):
        if self.n_topics < 1:
            raise ValueError("A model needs at least one topic.")
        if self.doc_prior is None:
            object.__setattr__(self, "doc_prior", 50 / self.n_topics + 1)
        if self.doc_prior <= 1 or self.term_prior <= 1:
            raise ValueError("Both priors must be greater than 1.")


DEFAULT_SETTINGS = LdaSettings()
