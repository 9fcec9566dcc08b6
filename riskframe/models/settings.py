"""Gradient boosting hyperparameters and the presets used by the studies."""

from __future__ import annotations

from dataclasses import dataclass, replace

# A shortened run keeps rounds * learning rate at this value, so that fewer trees do not underfit.
_TOTAL_STEP_SIZE = 5.0


@dataclass(frozen=True)
class Budget:
    """Per-run overrides for the training length of any preset. Unset fields are derived from the preset."""

    rounds: int | None = None
    learning_rate: float | None = None
    patience: int | None = None


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for tree growth and early stopping.

    ``patience`` is the number of rounds without improvement in validation AUC after which training
    stops. ``row_share`` is sampled per tree and ``column_share`` per split. A split must reduce the variance
    of its rows' residuals by ``min_split_gain``, and is chosen among ``max_bins`` quantiles of each feature.
    MLlib has no limit on the number of leaves and no L1 or L2 penalty, so there are no settings for them.
    """

    rounds: int = 5000
    learning_rate: float = 0.01
    patience: int | None = 150
    max_depth: int = 7
    min_leaf_rows: int = 20
    min_split_gain: float = 0.0
    max_bins: int = 32
    row_share: float = 0.9
    column_share: float = 0.8
    positive_weight: float = 1.0
    seed: int = 42

    def within(self, budget: Budget) -> TreeSettings:
        """Return a copy with the budget's overrides applied.

        Using fewer rounds raises the learning rate and lowers the patience, unless the budget sets them.
        """
        rounds = budget.rounds or self.rounds
        learning_rate = self.learning_rate
        patience = self.patience
        if rounds < self.rounds:
            learning_rate = min(max(learning_rate, _TOTAL_STEP_SIZE / rounds), 1.0)
            patience = patience and min(patience, max(rounds // 4, 1))
        patience = patience and (budget.patience or patience)
        return replace(
            self,
            rounds=rounds,
            learning_rate=budget.learning_rate or learning_rate,
            patience=patience,
        )


BASELINE = TreeSettings()
MAIN = TreeSettings(max_depth=6)
FIXED_BUDGET = TreeSettings(
    rounds=1000, patience=None, max_depth=5, row_share=0.5, column_share=1.0
)
WEIGHTED = replace(FIXED_BUDGET, positive_weight=0.8)

# Jobs default to FULL. Every tree level launches a Spark job, so prefer QUICK for trial runs.
FULL = Budget()
QUICK = Budget(rounds=20)
