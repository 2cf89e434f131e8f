"""Schema definitions for all inputs."""

from collections.abc import Iterable

from foreglass.functions.columns import quoted

SENSOR_PREFIX = "sensor_"

# Read the purchase timestamp as a string so that unparseable values can be included in the error message.
SHOP_ORDERS = "order_id string, shop_id bigint, order_status string, order_purchase_timestamp string"

ORDER_PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_value double, received_at timestamp_ntz"

HOSPITAL_RECORDS = (
    "patient_id bigint, age string, bmi string, gender string, blood_pressure double, cholesterol double, "
    "followup_charge double, readmitted int"
)

CLEAN_HOSPITAL_RECORDS = (
    "patient_id bigint, age double, bmi double, gender string, blood_pressure double, cholesterol double, "
    "followup_charge double, readmitted int"
)

FORUM_COMMENTS = "row_no bigint, clean_comment string, category double"

MICROBLOG_POSTS = "row_no bigint, clean_text string, category double"

SOCIAL_POSTS = (
    "post_id bigint, post_text string, sentiment double, platform string, lang string, topic string, "
    "hate_speech_flag int, spam_flag int, report_count int, posted_at timestamp_ntz"
)

DIGIT_IMAGES = "image_id bigint, split_name string, digit int, pixels array<int>"

STOCK_PRICES = "ticker string, trade_date date, close_price double"

UNLABELLED_CHAT_LOGS = (
    "message_id bigint, customer_id string, sent_at string, intent string"
)
CHAT_LOGS = f"{UNLABELLED_CHAT_LOGS}, churn int"

SCORED_CASES = "case_id bigint, model_name string, scored_at timestamp_ntz, score double, reading double, outcome int"

PUMP_EPISODES = "pump_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"

MODEL_WEIGHTS = (
    "model_name string, tensor_name string, shape array<int>, weights array<float>"
)


def sensor_readings_schema(columns: Iterable[str]) -> str:
    """Return the minimum required schema for a pump log. Columns prefixed with ``sensor_`` are treated as sensors."""
    sensor_fields = "".join(
        f", {quoted(name)} double" for name in columns if name.startswith(SENSOR_PREFIX)
    )
    return f"reading_id bigint, pump_id bigint, ts timestamp_ntz{sensor_fields}"


def pump_readings(columns: Iterable[str]) -> str:
    """Return :func:`sensor_readings_schema` extended with the machine status and arrival timestamp."""
    return f"{sensor_readings_schema(columns)}, machine_status string, received_at timestamp_ntz"
