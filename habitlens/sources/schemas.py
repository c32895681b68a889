"""Schema definitions for all input files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = _build_schema(
    product_id=_LONG,
    product_name=_STRING,
    aisle_id=_LONG,
    department_id=_LONG,
    aisle=_STRING,
    department=_STRING,
)

PURCHASES = _build_schema(
    order_id=_LONG,
    user_id=_LONG,
    order_number=_INT,
    order_dow=_INT,
    order_hour_of_day=_INT,
    days_since_prior_order=_DOUBLE,
    product_id=_LONG,
    add_to_cart_order=_INT,
    reordered=_INT,
)

# Union of both target schemas; columns that do not apply to a row's target table are null.
STORE_UPDATES = StructType(
    [
        *_build_schema(file_no=_INT, target_table=_STRING, received_at=_TIMESTAMP_NTZ),
        *PURCHASES,
        *(field for field in PRODUCTS if field.name != "product_id"),
    ]
)

# ``product_id`` is a space-separated list of recommended product IDs.
SUBMISSION = _build_schema(user_id=_LONG, product_id=_STRING)

COURSES = _build_schema(id=_STRING, title=_STRING, field=_STRING)

COURSE_CONTENTS = _build_schema(
    course_id=_STRING,
    module_number=_INT,
    module_title=_STRING,
    lesson_number=_INT,
    lesson_title=_STRING,
    lesson_token=_STRING,
    is_video=_BOOLEAN,
    is_homework=_BOOLEAN,
)

STUDENTS = _build_schema(id=_STRING, city=_STRING, birthday=_STRING)

PROGRESSES = _build_schema(id=_STRING, student_id=_STRING, course_id=_STRING)

PROGRESS_PHASES = _build_schema(
    progress_id=_STRING,
    module_number=_INT,
    lesson_number=_INT,
    status=_STRING,
    start_date=_TIMESTAMP_NTZ,
    finish_date=_TIMESTAMP_NTZ,
)

EMPLOYEES = _build_schema(
    employee_id=_LONG,
    age=_INT,
    days_employed=_INT,
    pay_rate=_DOUBLE,
    sex=_STRING,
    racedesc=_STRING,
    maritaldesc=_STRING,
    department=_STRING,
    job_position=_STRING,
    manager_name=_STRING,
    performance_score=_STRING,
    employee_source=_STRING,
    reason_for_term=_STRING,
    daily_error_rate=_DOUBLE,
    complaints_90d=_DOUBLE,
)

POST_PAGES = _build_schema(page_id=_LONG, fetched_at=_TIMESTAMP_NTZ, body=_STRING)

SUBSCRIBERS = _build_schema(
    customer_id=_STRING,
    gender=_STRING,
    senior_citizen=_INT,
    partner=_STRING,
    dependents=_STRING,
    tenure=_INT,
    phone_service=_STRING,
    multiple_lines=_STRING,
    internet_service=_STRING,
    online_security=_STRING,
    online_backup=_STRING,
    device_protection=_STRING,
    tech_support=_STRING,
    streaming_tv=_STRING,
    streaming_movies=_STRING,
    contract=_STRING,
    paperless_billing=_STRING,
    payment_method=_STRING,
    monthly_charges=_DOUBLE,
    total_charges=_STRING,
    churn=_STRING,
    saved_index=_LONG,
)

SURVEY_ANSWERS = _build_schema(
    user_id=_LONG,
    q1=_INT,
    q2=_STRING,
    traffic_mb=_DOUBLE,
    downlink_kbps=_DOUBLE,
    uplink_kbps=_DOUBLE,
    retransmit_pct=_DOUBLE,
    video_delay_ms=_DOUBLE,
    web_delay_ms=_DOUBLE,
)

PAY_GRID = _build_schema(job_position=_STRING, hourly_mid=_DOUBLE)
