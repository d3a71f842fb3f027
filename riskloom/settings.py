"""Key, label and feature columns, and the default analysis parameters that affect job results."""

from fractions import Fraction

KEY = "txn_id"
LABEL = "class"
LEGIT, FRAUD = 0, 1

# Model inputs, in feature vector order.
BEHAVIOUR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "time_since_signup_hours",
    "user_transaction_count",
    "device_transaction_count",
)
PURCHASE_NUMERIC_FEATURES = ("purchase_value", "age", *BEHAVIOUR_FEATURES)
PURCHASE_CATEGORICAL_FEATURES = ("source", "browser", "sex", "country")
CARD_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
CARD_FEATURES = ("time", *CARD_COMPONENTS, "amount")

# Sampling and evaluation.
SEED = 42
TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
NUM_NEIGHBOURS = 5
SAMPLE_ROWS = 2_000
DECISION_THRESHOLD = 0.5
CALIBRATION_BANDS = 10
ALERTS_PER_THOUSAND = (1, 5, 10, 20, 50, 100)

# Conventional population stability index (PSI) threshold above which a feature has drifted.
DRIFT_THRESHOLD = 0.25

# Country risk: the fallback for unmatched IPs, and the minimum sample size for a reliable rate.
UNKNOWN_COUNTRY = "Unknown"
MIN_GROUP_ROWS = 50

# Histogram bins per feature, and exclusive upper bounds that trim long tails from charts.
PURCHASE_BINS = {"purchase_value": 50, "age": 30}
CARD_BINS = {"time": 100, "hour_cycle": 48, "amount": 100}
SIGNUP_BINS = {"time_since_signup_hours": 50}
SIGNUP_CHART_LIMITS = {"time_since_signup_hours": 500}
BOX_CHART_LIMITS = {
    "time_since_signup_hours": 1000,
    "device_transaction_count": 30,
    "user_transaction_count": 10,
}

# Screening rules.
FAST_SIGNUP_HOURS = 4
MAX_DEVICE_DAILY_PURCHASES = 5
MAX_DEVICE_USERS = 1
NUM_RISKY_COUNTRIES = 10
