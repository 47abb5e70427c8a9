"""Column names shared by the jobs."""

# The six electrical measures, in the order the classifier and the
# correlation matrix use them.
MEASURES = [
    "usage_kwh",
    "lagging_current_reactive_power_kvarh",
    "leading_current_reactive_power_kvarh",
    "co2_tco2",
    "lagging_current_power_factor",
    "leading_current_power_factor",
]

# Numeric columns that cleaning fills with medians and caps at the 99th
# percentile (the meter key is never touched).
FILLED = ["nsm"] + MEASURES

# Raw reading columns as delivered by the exporter, in file order.
RAW_VALUE_COLUMNS = [
    "date",
    "day_of_week",
    "week_status",
    "nsm",
    "load_type",
] + MEASURES

# Columns of the meter_readings table, in order.
READING_COLUMNS = ["meter_id", "plant_code"] + RAW_VALUE_COLUMNS + ["ingested_at"]

# Output columns of cleaned readings, in order.
CLEANED_COLUMNS = READING_COLUMNS + ["record_datetime", "hour_of_day", "shift"]

# Load-type labels in ascending text order (the class index order).
LOAD_TYPES = ["Light_Load", "Maximum_Load", "Medium_Load"]

# Full English day names, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

KEY_COLUMNS = ["meter_id"]
