"""Schemas for job inputs and outputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType(schema.fields + record(**fields).fields)


def to_string_schema(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with every field typed as a string, as in raw CSV data."""
    return record(**dict.fromkeys(schema.names, STRING))


PERSON_SCHEMA = record(
    id=INT, name=STRING, dob_year=INT, dob_month=INT, gender=STRING, salary=INT
)

STORED_PERSON_SCHEMA = extend_schema(PERSON_SCHEMA, ts=TIMESTAMP)

# Adds lineage columns that trace a stored person record to its position in the source message.
PERSON_WITH_OFFSET_SCHEMA = extend_schema(
    STORED_PERSON_SCHEMA, partition_no=INT, offset_no=LONG, pos=INT
)

SPLIT_NAME_PERSON_SCHEMA = record(
    id=INT,
    firstname=STRING,
    middlename=STRING,
    lastname=STRING,
    dob_year=INT,
    dob_month=INT,
    gender=STRING,
    salary=INT,
)

# ts is the producer's event time; received_at is when the message became readable. Both are UTC.
MESSAGE_SCHEMA = record(
    offset_no=LONG,
    partition_no=INT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    ts=TIMESTAMP,
    ts_type=INT,
    received_at=TIMESTAMP,
)

DEPARTMENT_SCHEMA = record(id=STRING, department_name=STRING)

EMPLOYEE_SCHEMA = record(first_name=STRING, last_name=STRING, email=STRING, salary=INT)

DEPARTMENT_EMPLOYEE_SCHEMA = extend_schema(EMPLOYEE_SCHEMA, department_id=STRING)

USER_CSV_SCHEMA = record(
    registration_dttm=TIMESTAMP,
    id=LONG,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    gender=STRING,
    ip_address=STRING,
    cc=STRING,
    country=STRING,
    birthdate=STRING,
    salary=DOUBLE,
    title=STRING,
    comments=STRING,
)

SHOP_ORDER_SCHEMA = record(
    id=LONG,
    parent_id=LONG,
    order_number=STRING,
    order_key=STRING,
    created_via=STRING,
    shop_version=STRING,
    status=STRING,
    currency=STRING,
    date_created=TIMESTAMP,
    date_modified=TIMESTAMP,
    discount_total=DOUBLE,
    discount_tax=DOUBLE,
    shipping_total=DOUBLE,
    shipping_tax=DOUBLE,
    cart_tax=DOUBLE,
    total=DOUBLE,
    total_tax=DOUBLE,
)

CAR_SCHEMA = record(
    id=LONG,
    train_id=LONG,
    car_position=INT,
    shape=STRING,
    len=STRING,
    sides=STRING,
    roof=STRING,
    wheels=INT,
    load_shape=STRING,
    load_num=INT,
)

NESTED_RECORD_SCHEMA = record(
    string=STRING, int=LONG, array=ArrayType(LONG), dict=record(key=STRING)
)
