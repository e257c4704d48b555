"""Default business parameters. Each job accepts the ones it uses as arguments."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for filtering baskets and mining association rules.

    A basket needs strictly more than ``size_limit`` distinct items. A rule needs a support of at
    least ``min_support`` among those baskets and a confidence of at least ``min_confidence``.
    """

    size_limit: int
    min_support: float
    min_confidence: float

    def __post_init__(self) -> None:
        if self.size_limit < 0:
            raise ValueError(f"size_limit must not be negative, got {self.size_limit}")
        if not 0 < self.min_support <= 1:
            raise ValueError(f"min_support must be in (0, 1], got {self.min_support}")
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"min_confidence must be in [0, 1], got {self.min_confidence}"
            )


# Suggestions use permissive thresholds; the shop-wide report keeps only strong rules.
BROAD_RULES = Thresholds(size_limit=4, min_support=0.02, min_confidence=0.3)
STRONG_RULES = Thresholds(size_limit=6, min_support=0.1, min_confidence=0.6)

# Dates are yyyymmdd integers. Cutoffs are exclusive lower bounds.
PROFILE_CUTOFF = 20230101
RECENT_CUTOFF = 20240101

# Only customers with strictly more than this many distinct products are profiled.
PROFILE_SIZE_THRESHOLD = 3

# Number of a customer's latest order lines used to seed their suggestions.
SEED_LINES = 3

# Clustering.
SEGMENT_COUNT = 3
RANDOM_SEED = 1
CLUSTER_ITERATIONS = 20
MIXTURE_COMPONENTS = 2
MIXTURE_ITERATIONS = 100

# The box product whose buyers are segmented by the contents they choose.
SPECIAL_BOX = "box-assorted"

# Duration of a word-count batch, and the trigger interval of long-running streams.
BATCH_SECONDS = 2
