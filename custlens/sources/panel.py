"""The monthly subscriber panel and its late corrections.

The panel holds one extract row per customer and month, in this column order.
Amount columns that carry junk tokens (``total_rech_amt``,
``total_rech_data``) are read as text and repaired before they are cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D = "string", "int", "double"

# Panel columns in file order with their declared types.
PANEL_COLUMNS: list[tuple[str, str]] = [
    ("customer_id", S), ("month", I), ("month_of_joining", I), ("zip_code", S), ("gender", S),
    ("age", D), ("married", S), ("dependents", S), ("number_of_dependents", D), ("location_id", S),
    ("service_id", S), ("state", S), ("county", S), ("timezone", S), ("area_codes", S),
    ("country", S), ("latitude", D), ("longitude", D), ("arpu", D), ("roam_ic", D),
    ("loc_ic_t2t", D), ("loc_ic_t2m", D), ("loc_ic_t2f", D), ("std_ic_t2t", D), ("std_ic_t2m", D),
    ("std_ic_t2f", D), ("std_ic_t2o", D), ("spl_ic", D), ("isd_ic", D), ("ic_others", D),
    ("roam_og", D), ("loc_og_t2t", D), ("loc_og_t2m", D), ("loc_og_t2f", D), ("loc_og_t2c", D),
    ("std_og_t2t", D), ("std_og_t2m", D), ("std_og_t2f", D), ("std_og_t2c", D), ("isd_og", D),
    ("spl_og", D), ("og_others", D), ("total_rech_amt", S), ("total_rech_data", S), ("vol_4g", D),
    ("vol_5g", D), ("arpu_5g", D), ("arpu_4g", D), ("night_pck_user", D), ("fb_user", D),
    ("aug_vbc_5g", D), ("offer", S), ("referred_a_friend", S), ("number_of_referrals", D),
    ("phone_service", S), ("multiple_lines", S), ("internet_service", S), ("internet_type", S),
    ("streaming_data_consumption", D), ("online_security", S), ("online_backup", S),
    ("device_protection_plan", S), ("premium_tech_support", S), ("streaming_tv", S),
    ("streaming_movies", S), ("streaming_music", S), ("unlimited_data", S), ("payment_method", S),
    ("status_id", S), ("satisfaction_score", I), ("churn_category", S), ("churn_reason", S),
    ("customer_status", S), ("churn_value", I),
]

PANEL_KEY = ["customer_id", "month"]

# The twelve outgoing-call minute columns.
OUTGOING_COLUMNS = [
    "roam_og", "loc_og_t2t", "loc_og_t2m", "loc_og_t2f", "loc_og_t2c", "std_og_t2t",
    "std_og_t2m", "std_og_t2f", "std_og_t2c", "isd_og", "spl_og", "og_others",
]
# Outgoing columns that are billable (the two call-centre columns excluded).
BILLABLE_OUTGOING_COLUMNS = [c for c in OUTGOING_COLUMNS if c not in ("loc_og_t2c", "std_og_t2c")]

# The eight add-on service flags; with internet_service they are the nine services.
SERVICE_FLAGS = [
    "online_security", "online_backup", "device_protection_plan", "premium_tech_support",
    "streaming_tv", "streaming_movies", "streaming_music", "unlimited_data",
]
SERVICES = ["internet_service", *SERVICE_FLAGS]

_TYPES = {S: T.StringType(), I: T.IntegerType(), D: T.DoubleType()}
PANEL_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in PANEL_COLUMNS])

PATCH_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("arpu", T.DoubleType()),
        T.StructField("total_rech_amt", T.StringType()),
        T.StructField("total_rech_data", T.StringType()),
        T.StructField("satisfaction_score", T.IntegerType()),
        T.StructField("patched_at", T.TimestampType()),
    ]
)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw panel with its declared schema; NaN is turned into null."""
    df = spark.read.schema(PANEL_SCHEMA).parquet(path)
    doubles = [n for n, t in PANEL_COLUMNS if t == D]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def read_patches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PATCH_SCHEMA).parquet(path)


def column_types(df: DataFrame) -> dict[str, str]:
    """Simple type names ('string', 'int', 'double', ...) of a DataFrame's columns."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}
