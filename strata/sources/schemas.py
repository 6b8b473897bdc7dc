"""Fixed schemas of the delivered files.

CSV deliveries are read with these schemas: columns bind by position, a value that
does not fit its type becomes NULL, and extra fields are dropped. JSON deliveries
are read with an inferred schema unless one is given; the schemas below are the
fields the jobs rely on.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_SCHEMA = _schema(
    ("customerId", StringType()), ("firstName", StringType()), ("lastName", StringType()),
    ("phone", StringType()), ("email", StringType()), ("gender", StringType()),
    ("address", StringType()), ("is_active", StringType()),
)

RISK_DRIVER_SCHEMA = _schema(
    ("date", StringType()), ("customerId", StringType()), ("monthly_salary", IntegerType()),
    ("health_score", IntegerType()), ("current_debt", DoubleType()), ("category", StringType()),
)

LOAN_SCHEMA = _schema(
    ("date", StringType()), ("customerId", StringType()), ("paymentPeriod", IntegerType()),
    ("loanAmount", DoubleType()), ("currencyType", StringType()),
    ("evaluationChannel", StringType()), ("interest_rate", DoubleType()),
)

MOVIE_SCHEMA = _schema(("movieId", LongType()), ("title", StringType()), ("genres", StringType()))

RATING_SCHEMA = _schema(
    ("userId", LongType()), ("movieId", LongType()), ("rating", DoubleType()),
    ("timestamp", LongType()),
)

TAG_SCHEMA = _schema(
    ("userId", LongType()), ("movieId", LongType()), ("tag", StringType()),
    ("timestamp", LongType()),
)

AD_EVENT_SCHEMA = _schema(
    ("bid_price", DoubleType()), ("campaign_id", StringType()), ("event_time", StringType()),
    ("event_type", StringType()), ("os_type", StringType()), ("place_id", StringType()),
    ("received_at", StringType()), ("user_id", StringType()),
)

USER_PROFILE_SCHEMA = _schema(
    ("age_group", StringType()), ("category", ArrayType(StringType())),
    ("country", StringType()), ("gender", StringType()), ("user_id", StringType()),
)

STORE_SCHEMA = _schema(("place_ids", ArrayType(StringType())), ("store_name", StringType()))
