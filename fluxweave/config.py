"""Default configuration for the flux forecast."""

from dataclasses import dataclass
from datetime import date

# Weather variable names in the source feeds, mapped to their daily mean columns.
AIR_TEMPERATURE = "air_temperature"
RELATIVE_HUMIDITY = "relative_humidity"
SHORTWAVE = "surface_downwelling_shortwave_flux_in_air"
WEATHER_COLUMNS = {
    AIR_TEMPERATURE: "air_temperature",
    RELATIVE_HUMIDITY: "relative_humidity",
    SHORTWAVE: "sw",
}
WEATHER_VARIABLES = tuple(WEATHER_COLUMNS)

# Target variable (net ecosystem exchange) and model features.
TARGET_VARIABLE = "nee"
WEATHER_FEATURES = ("temp_c", "sw", "vpd")
FEATURES = (*WEATHER_FEATURES, "sin_doy", "cos_doy", "nee_lag1")

# Forecast timing and default backtest dates.
HORIZON_DAYS = 35
LIVE_DELAY_DAYS = 2
HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2025, 2, 5)
BACKTEST_START = date(2024, 1, 1)
BACKTEST_END = date(2024, 12, 31)
CASE_ORIGIN = date(2024, 7, 1)
CASE_SITES = 3

# Metadata values for the submission format.
THEME = "terrestrial_daily"
PROJECT_ID = "flux_challenge"
MODEL_ID = "rf_ensemble"
DURATION = "P1D"
FAMILY = "ensemble"
BASELINE_MODELS = ("climatology", "persistenceRW")

# The median and the bounds of the 50% and 90% prediction intervals.
QUANTILES = {
    "pred_q05": 0.05,
    "pred_q25": 0.25,
    "pred_q50": 0.50,
    "pred_q75": 0.75,
    "pred_q95": 0.95,
}

# Floating-point tolerance for comparing scores and interval bounds.
TOLERANCE = 1e-9

SEED = 2024

# Maximum depth and leaf count of a forest that prediction tasks hold entirely in memory.
SHALLOW_DEPTH = 10
MAX_LEAVES = 2**24

# Sentinel for no depth limit, larger than any real tree depth.
UNLIMITED_DEPTH = 2**31 - 1


@dataclass(frozen=True)
class RunSettings:
    """Target variable, project and date settings for a forecasting or scoring job.

    The lag feature is named ``nee_lag1`` regardless of the target variable.
    """

    variable: str = TARGET_VARIABLE
    project_id: str = PROJECT_ID
    history_start: date = HISTORY_START
    horizon_days: int = HORIZON_DAYS
    delay_days: int = LIVE_DELAY_DAYS

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or self.delay_days < 0:
            raise ValueError(
                "horizon_days must be positive, and delay_days must not be negative"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest regressor.

    Depth also controls ensemble spread: deeper trees fit the training data more closely, which
    shrinks the residual noise without reducing out-of-sample error. ``max_depth=None`` means no
    limit. Row counts include bootstrap duplicates. With ``exact_bags``, each bootstrap sample is
    exactly the size of the training set; otherwise it is that size on average, which is cheaper.
    """

    trees: int = 200
    max_depth: int | None = 8
    features_per_split: int = 2
    min_leaf_rows: int = 3
    bins: int = 32
    min_split_rows: int = 2
    exact_bags: bool = False

    @property
    def depth_limit(self) -> int:
        """``max_depth``, or ``UNLIMITED_DEPTH`` if it is ``None``."""
        return UNLIMITED_DEPTH if self.max_depth is None else self.max_depth

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf_rows < 1:
            raise ValueError("trees and min_leaf_rows must be positive")
        if self.max_depth is not None and not 1 <= self.max_depth <= 30:
            raise ValueError(
                "max_depth must lie between 1 and 30, or be None for no limit"
            )
        if self.trees << min(self.depth_limit, SHALLOW_DEPTH) > MAX_LEAVES:
            raise ValueError(
                f"the tops of all trees may have at most {MAX_LEAVES} leaves"
            )
        if not 1 <= self.features_per_split <= len(FEATURES):
            raise ValueError(
                f"features_per_split must lie between 1 and {len(FEATURES)}"
            )
        if not 2 <= self.bins <= 256:
            raise ValueError("bins must lie between 2 and 256")


# Breiman's regression forest: split every node with more than five samples, with no depth limit.
FULLY_GROWN_FOREST = ForestSettings(
    max_depth=None, min_leaf_rows=1, bins=256, min_split_rows=6, exact_bags=True
)


@dataclass(frozen=True)
class EnsembleSettings:
    """Ensemble configuration, including the number of forests and the seed for all random draws."""

    replicates: int = 5
    seed: int = SEED
    forest: ForestSettings = ForestSettings()
    model_id: str = MODEL_ID

    def __post_init__(self) -> None:
        if self.replicates < 1:
            raise ValueError("replicates must be positive")
