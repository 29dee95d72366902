"""Domain constants and defaults shared across the library."""

PRIMARY = "RP"
SECONDARY = "RS"
RESIDENCE_TYPES = (PRIMARY, SECONDARY)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Meters report mean power over 30-minute intervals.
INTERVAL_HOURS = 0.5
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

SEED = 42
TEST_SHARE = 0.2
HORIZON = 24
EPOCHS = 50
BATCH_SIZE = 32

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9
