"""Map raw model scores to the stored probability, predicted class and risk tier."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

CRITICAL = "Critical"
HIGH = "High"
MEDIUM = "Medium"
LOW = "Low"


@dataclass(frozen=True)
class TierThresholds:
    """Minimum failure probability for each risk tier above Low."""

    critical: float = 0.60
    high: float = 0.35
    medium: float = 0.15

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= self.critical <= 1:
            raise ValueError(
                f"Tier cuts must rise from medium to critical within 0 to 1: {self}"
            )


DEFAULT_TIER_THRESHOLDS = TierThresholds()


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]; false for NaN."""
    return score.between(0.0, 1.0)


def predicted_class(score: Column) -> Column:
    """Return 1 if the score exceeds 0.5, otherwise 0; null for a null score."""
    return (score > 0.5).cast("smallint")


def risk_tier(
    score: Column, thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS
) -> Column:
    """Return the score's risk tier. Thresholds are inclusive lower bounds; null maps to Low."""
    return (
        when(score >= thresholds.critical, CRITICAL)
        .when(score >= thresholds.high, HIGH)
        .when(score >= thresholds.medium, MEDIUM)
        .otherwise(LOW)
    )
