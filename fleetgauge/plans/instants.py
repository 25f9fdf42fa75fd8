"""Default timestamps for the named queries, fixed so that results are reproducible."""

from datetime import UTC, datetime

# Reference time for lookback windows.
NOW = datetime(2024, 1, 31, 0, 10, 30, tzinfo=UTC)

# Train/test split points: models are trained on earlier data and evaluated on later data.
TODAY = datetime(2024, 1, 31, tzinfo=UTC)
YESTERDAY = datetime(2024, 1, 30, tzinfo=UTC)
