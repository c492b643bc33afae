"""Schemas of the tables that the library reads and writes.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
PERCENT = DecimalType(5, 2)
AMOUNT = DecimalType(38, 6)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


# Seconds in queue, ringing, talking, on hold and in after-call work.
STAGE_TIME_COLUMNS = (
    "queue_time",
    "pending_time",
    "talk_time",
    "hold_time",
    "acw_time",
)

CALLS = columns(
    call_id=LONG,
    start_time=TIME,
    duration=INT,
    tenant_name=TEXT,
    service_name=TEXT,
    caller_phone_type=TEXT,
    callee_phone_type=TEXT,
    media_type=TEXT,
    disposition=TEXT,
    caller_login_id=TEXT,
    callee_login_id=TEXT,
    global_interaction_id=TEXT,
    **dict.fromkeys(STAGE_TIME_COLUMNS, INT),
    from_phone=TEXT,
    custom1=TEXT,
    loaded_at=TIME,
)

LEGACY_CALLS = columns(
    call_id=LONG,
    start_time=TIME,
    duration=INT,
    tenant_service_name=TEXT,
    tenant_name_new=TEXT,
    service_name_new=TEXT,
    call_type=TEXT,
    media_type=TEXT,
    disposition=TEXT,
    caller_login_id=TEXT,
    callee_login_id=TEXT,
    global_interaction_id=TEXT,
    **dict.fromkeys(STAGE_TIME_COLUMNS, INT),
    from_phone=TEXT,
    custom1=TEXT,
)

SERVICE_DICTIONARY = columns(
    tenant_name=TEXT,
    service_name=TEXT,
    client=TEXT,
    tenant=TEXT,
    service=TEXT,
    date_start=TIME,
    date_end=TIME,
    flag_motiv=INT,
    flag_monitoring=INT,
    flag_act=INT,
    org_name=TEXT,
    covenant=TEXT,
    inn=TEXT,
    kpp=TEXT,
)

CLIENT_TARGETS = columns(
    client=TEXT,
    call_type=TEXT,
    media_type=TEXT,
    date_start=TIME,
    date_end=TIME,
    sl_sec=INT,
    sl_perc=PERCENT,
    lcr_perc=PERCENT,
    aht_sec=INT,
)

_EDIT_METADATA = columns(edit_id=LONG, changed_at=TIME, action=TEXT)
DICTIONARY_EDITS = StructType([*_EDIT_METADATA, *SERVICE_DICTIONARY])
TARGET_EDITS = StructType([*_EDIT_METADATA, *CLIENT_TARGETS])

MART = columns(
    dt_d=TIME,
    dt_n_h=INT,
    client=TEXT,
    tenant=TEXT,
    service=TEXT,
    media_type=TEXT,
    call_type=TEXT,
    metric_order=INT,
    metric_type=TEXT,
    metric_name=TEXT,
    chisl=AMOUNT,
    znam=AMOUNT,
)
MART_KEY = (
    "dt_d",
    "dt_n_h",
    "client",
    "tenant",
    "service",
    "media_type",
    "call_type",
    "metric_order",
)

JOB_CONFIGS = columns(script_name=TEXT, customer=TEXT, table_name=TEXT, mart_name=TEXT)
TABLES_INFO = columns(id=LONG, table_name=TEXT, day_count=INT, last_date_update=TIME)
SCRIPTS_INFO = columns(id=LONG, script_name=TEXT, customer=TEXT, last_date_run=TIME)
SCRIPT_LINKS = columns(id=LONG, id_script=LONG, id_table=LONG)

RUN_EVENTS = columns(
    seq=LONG,
    process_key=TEXT,
    id_script=LONG,
    type_log=TEXT,
    table_name=TEXT,
    event_time=TIME,
    status=INT,
    exception_text=TEXT,
    description=TEXT,
)
SCRIPT_LOG = columns(
    process_key=TEXT,
    id_script=LONG,
    date_start=TIME,
    date_end=TIME,
    id_status_process=INT,
)
TABLE_LOG = columns(
    process_key=TEXT,
    table_name=TEXT,
    id_table=LONG,
    date_start=TIME,
    date_end=TIME,
    id_status_process=INT,
)
ERROR_LOG = columns(
    seq=LONG, type_log=TEXT, id_log=TEXT, exception_text=TEXT, description=TEXT
)

USERS = columns(
    id_user=LONG,
    id_products=LONG,
    name=TEXT,
    age=INT,
    sex=TEXT,
    income=DOUBLE,
    date_added=TIME,
)
PRODUCTS = columns(id_products=LONG, name_product=TEXT, date_added=TIME)
USER_CSV_LINES = columns(line_id=LONG, file_name=TEXT, line=TEXT)
