"""Credit layout: table schemas, keys and the constants the jobs use.

Operators take keys and column names as parameters; this module is the one
configuration of them for the consumer-credit tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column types of the eight input tables, in stored order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(
        ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
        ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", L),
        ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
        ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
        ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S), ("REGION_POPULATION_RELATIVE", D),
        ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L), ("DAYS_REGISTRATION", D), ("DAYS_ID_PUBLISH", L),
        ("OWN_CAR_AGE", D), ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D),
        ("REGION_RATING_CLIENT", L), ("WEEKDAY_APPR_PROCESS_START", S),
        ("HOUR_APPR_PROCESS_START", L), ("ORGANIZATION_TYPE", S), ("EXT_SOURCE_1", D),
        ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D), ("APARTMENTS_AVG", D), ("FLOORSMAX_AVG", D),
        ("DAYS_LAST_PHONE_CHANGE", D), ("AMT_REQ_CREDIT_BUREAU_YEAR", D), ("FLAG_DOCUMENT_3", L),
    ),
    "bureau": _schema(
        ("SK_ID_BUREAU", L), ("SK_ID_CURR", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D),
        ("DAYS_ENDDATE_FACT", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L),
        ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
        ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L),
        ("AMT_ANNUITY", D),
    ),
    "bureau_balance": _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S)),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
        ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L),
        ("FLAG_LAST_APPL_PER_CONTRACT", S), ("NFLAG_LAST_APPL_IN_DAY", L),
        ("RATE_DOWN_PAYMENT", D), ("NAME_CASH_LOAN_PURPOSE", S), ("NAME_CONTRACT_STATUS", S),
        ("DAYS_DECISION", L), ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S),
        ("NAME_CLIENT_TYPE", S), ("NAME_GOODS_CATEGORY", S), ("NAME_PORTFOLIO", S),
        ("CHANNEL_TYPE", S), ("SELLERPLACE_AREA", L), ("NAME_SELLER_INDUSTRY", S),
        ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S), ("PRODUCT_COMBINATION", S),
        ("DAYS_FIRST_DRAWING", D), ("DAYS_TERMINATION", D),
    ),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
    ),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", D), ("AMT_DRAWINGS_ATM_CURRENT", D),
        ("AMT_DRAWINGS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D), ("AMT_PAYMENT_CURRENT", D),
        ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_TOTAL_RECEIVABLE", D),
        ("CNT_DRAWINGS_ATM_CURRENT", D), ("CNT_DRAWINGS_CURRENT", L),
        ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L),
        ("SK_DPD_DEF", L),
    ),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", L),
        ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
        ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
}
TABLE_SCHEMAS["application_test"] = T.StructType(
    [f for f in TABLE_SCHEMAS["application_train"].fields if f.name != "TARGET"]
)

# The eight credit tables in their usual reporting order.
CREDIT_TABLES = (
    "application_train", "application_test", "bureau", "bureau_balance",
    "previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments",
)
# Which labelled applicants are set aside for evaluating models, and in which set.
EVALUATION_TABLE = "evaluation_split"
HISTORY_TABLES = ("pos_cash_balance", "credit_card_balance", "installments_payments")

APPLICANT_KEY = "SK_ID_CURR"
CREDIT_KEY = "SK_ID_BUREAU"
LOAN_KEY = "SK_ID_PREV"
LABEL = "TARGET"

# A column is dropped when its missing share is strictly above this.
MAX_NULL_RATIO = 0.3
# Text columns with at most this many levels are one-hot encoded, others get integer codes.
MAX_ONE_HOT_LEVELS = 15

# Monthly credit status to delay severity; any other status, and a missing one, is 0.
STATUS_SEVERITY = {"0": 0, "C": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5}
# Statuses a monthly credit report may carry.
KNOWN_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
# Oldest reported month of the histories (eight years back).
OLDEST_MONTH = -96

# Per-loan statistics of the three histories, as (column, [statistics]) in output order.
POS_LOAN_SPEC = [
    ("MONTHS_BALANCE", ["min", "max", "mean"]),
    ("SK_DPD", ["mean", "max"]),
    ("SK_DPD_DEF", ["mean", "max"]),
    ("CNT_INSTALMENT", ["mean", "median", "max"]),
    ("CNT_INSTALMENT_FUTURE", ["mean", "median", "min"]),
]
CARD_LOAN_SPEC = [
    ("MONTHS_BALANCE", ["min", "max", "mean"]),
    ("SK_DPD", ["mean", "max"]),
    ("SK_DPD_DEF", ["mean", "max"]),
    ("AMT_BALANCE", ["mean", "max"]),
    ("AMT_CREDIT_LIMIT_ACTUAL", ["mean", "max"]),
]
INSTALMENT_LOAN_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("NUM_INSTALMENT_NUMBER", ["max"]),
    ("DAYS_INSTALMENT", ["mean", "min", "max"]),
    ("DAYS_ENTRY_PAYMENT", ["mean", "min", "max"]),
    ("AMT_INSTALMENT", ["sum", "mean"]),
    ("AMT_PAYMENT", ["sum", "mean"]),
]

# Fill rules of the joined loan table, tried in order on the column name:
# (rule number, test, fill).  Tests are case-sensitive substring tests.
LOAN_FILL_RULES = [
    (1, ("contains", ["AMT_"]), "zero"),
    (2, ("contains", ["_mean", "_median"]), "median"),
    (3, ("contains", ["DAYS_"]), "median"),
    (4, ("contains", ["_max"]), "max"),
    (5, ("contains", ["_min"]), "min"),
    (6, ("equals", ["NUM_INSTALMENT_VERSION_nunique"]), "zero"),
]

WEEKDAYS = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")

# Applicant-level roll-up of the joined loan table: (output, statistic) in output order.
PREVIOUS_ROLLUP_SPEC = (
    [("DAYS_DECISION", "min"), ("HOUR_APPR_PROCESS_START", "min"),
     ("AMT_ANNUITY", "mean"), ("AMT_CREDIT", "mean"), ("AMT_APPLICATION", "mean"),
     ("AMT_GOODS_PRICE", "mean"), ("SELLERPLACE_AREA", "median"), ("CNT_PAYMENT", "mean")]
    + [(f"WEEKDAY_APPR_PROCESS_START_{d}", "sum") for d in
       ("THURSDAY", "MONDAY", "FRIDAY", "TUESDAY", "WEDNESDAY", "SATURDAY", "SUNDAY")]
    + [("NAME_CLIENT_TYPE_Repeater", "sum"), ("NAME_CLIENT_TYPE_Refreshed", "sum")]
    + [("MONTHS_BALANCE_min_x", "min"), ("MONTHS_BALANCE_max_x", "max"),
       ("MONTHS_BALANCE_mean_x", "mean"),
       ("CNT_INSTALMENT_mean", "mean"), ("CNT_INSTALMENT_median", "median"),
       ("CNT_INSTALMENT_max", "max"),
       ("CNT_INSTALMENT_FUTURE_mean", "mean"), ("CNT_INSTALMENT_FUTURE_median", "median"),
       ("CNT_INSTALMENT_FUTURE_min", "min"),
       ("SK_DPD_mean_x", "mean"), ("SK_DPD_max_x", "max"),
       ("SK_DPD_DEF_mean_x", "mean"), ("SK_DPD_DEF_max_x", "max"),
       ("MONTHS_BALANCE_min_y", "min"), ("MONTHS_BALANCE_max_y", "max"),
       ("MONTHS_BALANCE_mean_y", "mean"),
       ("SK_DPD_mean_y", "mean"), ("SK_DPD_max_y", "max"),
       ("SK_DPD_DEF_mean_y", "mean"), ("SK_DPD_DEF_max_y", "max"),
       ("NUM_INSTALMENT_VERSION_nunique", "sum"), ("NUM_INSTALMENT_NUMBER_max", "max"),
       ("DAYS_INSTALMENT_mean", "mean"), ("DAYS_INSTALMENT_min", "min"),
       ("DAYS_INSTALMENT_max", "max"),
       ("DAYS_ENTRY_PAYMENT_mean", "mean"), ("DAYS_ENTRY_PAYMENT_min", "min"),
       ("DAYS_ENTRY_PAYMENT_max", "max"),
       ("AMT_INSTALMENT_sum", "sum"), ("AMT_INSTALMENT_mean", "mean"),
       ("AMT_PAYMENT_sum", "sum"), ("AMT_PAYMENT_mean", "mean")]
)

# Model settings as the scoring jobs use them.
SEED = 42
FOREST_SELECTION = {"trees": 100, "max_depth": 10}
CUMULATIVE_IMPORTANCE = 0.8
BUREAU_TOP_K = 6
PREVIOUS_MIN_IMPORTANCE = 0.005
PREVIOUS_SAMPLE_FRACTION = 0.2
HOLDOUT_FRACTION = 0.2
RANDOM_FOREST = {"trees": 200, "max_depth": 10}
BOOSTED_TREES = {"rounds": 500, "rate": 0.05, "max_depth": 6, "subsample": 0.8, "colsample": 0.8}
PCA_VARIANCE = 0.95
SVD_COMPONENTS = 50
NETWORK_LAYERS = (128, 64, 32)
# L-BFGS iterations tried for the feed-forward network; long unregularised runs overfit.
NETWORK_ITERATIONS = (10, 20, 40)
MINIBATCH = {"epochs": 20, "batch": 512, "rate": 0.001, "dropout": 0.3}
