"""Business thresholds shared by several jobs."""

# Airlines with fewer aircraft are excluded from scoring and segmentation.
MIN_FLEET_SIZE = 5

# For each threshold, an aircraft counts as modern if it entered service in that year or later.
MODERN_YEAR_THRESHOLDS = (2015, 2010)

# Reference year for the analysis; later entry years are data errors.
REPORTING_YEAR = 2026

# Random seed for k-means initialization and the train/test split.
SEED = 42

# Placeholder for null labels in counts.
UNKNOWN = "Unknown"
