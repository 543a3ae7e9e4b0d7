"""Business constants and default dates for jobs."""

from datetime import date, datetime

from tillhouse.operators.timeseries import Calendar

BASE_CURRENCY = "USD"
ORDER_STATUSES = ("placed", "shipped", "delivered", "cancelled", "returned")
EVENT_TYPES = ("page_view", "search", "product_view", "add_to_cart", "checkout")

CALENDAR = Calendar(date(2024, 12, 31), date(2026, 1, 2))

# Fixed UTC timestamps of one nightly run keep Python API calls reproducible. The CLI uses the current time.
LOAD_TIME = datetime(2026, 1, 6, 2)
CHECK_TIME = datetime(2026, 1, 6, 3)

# Prediction jobs train on data before these dates and are evaluated on the data that follows.
TRAINING_CUTOFF = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 1)
