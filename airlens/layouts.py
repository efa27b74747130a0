"""Fixed layouts of the labelled files, forest presets and tuning grids.

The labelled files carry one county-year per line.  Both jobs read the same
15 air-quality measures at the same field offsets; they differ in the
delimiter, in whether quotes are honoured, and in where the class sits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

# The 15 air-quality features, in feature-vector order (vector index 0-14).
# Field offsets in the labelled files are 5-19, in the same order.
FEATURES = (
    "gooddays", "moderatedays", "unhealthysensitivedays", "unhealthydays", "veryunhealthydays",
    "hazardousdays", "maxAQI", "ninetypercentileAQI", "medianAQI", "codays",
    "no2days", "ozonedays", "so2days", "pm25days", "pm10days",
)
FIRST_FEATURE_FIELD = 5

# Field offsets shared by both labelled layouts.
COUNTY_FIELD = 0
STATE_FIELD = 1
YEAR_FIELD = 3
HEADER_MARKER = "county_id"


@dataclass(frozen=True)
class LabelledLayout:
    """How one labelled file family is split and where its class lives."""

    name: str
    delimiter: str
    quoted: bool
    class_field: int
    class_column: str

    @property
    def min_fields(self) -> int:
        return self.class_field + 1

    def used_fields(self) -> list[tuple[str, int]]:
        """(column, offset) of every field a parse reads, class first."""
        cols = [(self.class_column, self.class_field)]
        cols += [(n, FIRST_FEATURE_FIELD + i) for i, n in enumerate(FEATURES)]
        return cols


# Numeric covariates of the cardiovascular file, at fields 20-38 in this order.
CARDIO_COVARIATES = (
    "population", "pct_age_65_plus", "pct_smokers", "pct_obese", "pct_diabetic", "median_income",
    "pct_uninsured", "pct_rural", "physicians_per_100k", "pct_poverty", "pct_inactive", "pct_high_bp",
    "pct_college", "unemployment_rate", "pct_black", "pct_hispanic", "pct_white", "median_age", "households",
)
FIRST_COVARIATE_FIELD = 20

# Respiratory mortality file: tab separated, quotes have no meaning, class at 21.
RESP = LabelledLayout("resp", "\t", False, 21, "label")
# Cardiovascular mortality file: comma separated with CSV quoting, class at 41.
CARDIO = LabelledLayout("cardio", ",", True, 41, "mortalityclass")


@dataclass(frozen=True)
class ForestPreset:
    """Settings of one random-forest classifier."""

    impurity: str
    max_depth: int
    num_trees: int
    max_bins: int = 32
    min_instances_per_node: int = 1
    feature_subset: str = "sqrt"  # 4 of the 15 features per node
    seed: int = 5043
    # Keep each row's current node between tree levels instead of sending the
    # trees to every task; the same trees come out, deep ones sooner.
    cache_node_ids: bool = True

    def as_params(self) -> dict:
        return dict(
            impurity=self.impurity, maxDepth=self.max_depth, numTrees=self.num_trees,
            maxBins=self.max_bins, minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset, seed=self.seed, cacheNodeIds=self.cache_node_ids,
        )


MORTALITY_PRESET = ForestPreset(impurity="gini", max_depth=3, num_trees=20)
CARDIO_PRESET = ForestPreset(impurity="entropy", max_depth=8, num_trees=80)


@dataclass(frozen=True)
class Grid:
    """A hyperparameter grid; candidates vary bins slowest and impurity fastest."""

    max_bins: tuple[int, ...]
    max_depth: tuple[int, ...]
    num_trees: tuple[int, ...]
    impurity: tuple[str, ...]
    candidates: list[dict] = field(init=False, compare=False, hash=False)

    def __post_init__(self):
        rows = [
            dict(max_bins=b, max_depth=d, num_trees=t, impurity=i)
            for b, d, t, i in product(self.max_bins, self.max_depth, self.num_trees, self.impurity)
        ]
        object.__setattr__(self, "candidates", rows)


# Mortality grid: 16 candidates.  Cardio grid: 54 candidates.
MORTALITY_GRID = Grid((25, 31), (5, 10), (20, 60), ("entropy", "gini"))
CARDIO_GRID = Grid((25, 31, 50), (5, 10, 12), (20, 60, 100), ("entropy", "gini"))

SPLIT_SEED = 5043
MORTALITY_TRAIN_FRACTION = 0.7
CARDIO_TRAIN_FRACTION = 0.8
CV_FOLDS = 10
