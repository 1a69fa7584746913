"""Explicit schemas for the input tables. The library does not rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


PAYLOAD = _schema(id=LongType(), client_id=LongType())

NEEDS = _schema(
    id=LongType(),
    age=IntegerType(),
    gender=IntegerType(),
    family_members=IntegerType(),
    financial_education=FloatType(),
    risk_propensity=FloatType(),
    income=FloatType(),
    wealth=FloatType(),
    income_investment=IntegerType(),
    accumulation_investment=IntegerType(),
    financial_status=FloatType(),
    client_id=LongType(),
    inserted_at=TimestampType(),
)

NOTIFICATIONS = _schema(
    msg_offset=LongType(), payload=BinaryType(), sent_at=TimestampType()
)

RISK_UPDATES = _schema(
    update_id=LongType(),
    id=LongType(),
    risk_propensity=FloatType(),
    income_investment=IntegerType(),
    accumulation_investment=IntegerType(),
    financial_status=FloatType(),
    issued_at=TimestampType(),
)

QUOTA_STATE = _schema(client_id=LongType(), cnt=IntegerType())

BATCH_LOG = _schema(
    run_id=LongType(),
    batch_id=LongType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
    row_count=LongType(),
)

PRODUCTS = _schema(
    product_id=LongType(),
    product_name=StringType(),
    income=IntegerType(),
    accumulation=IntegerType(),
    risk=FloatType(),
    terms=StringType(),
)

SCALER_PARAMS = _schema(
    model=StringType(), mean=ArrayType(DoubleType()), scale=ArrayType(DoubleType())
)

MODEL_LAYERS = _schema(
    model=StringType(),
    layer=IntegerType(),
    weights=ArrayType(ArrayType(DoubleType())),
    bias=ArrayType(DoubleType()),
    activation=StringType(),
)

TABLES = {
    "needs": NEEDS,
    "notifications": NOTIFICATIONS,
    "risk_updates": RISK_UPDATES,
    "quota_state": QUOTA_STATE,
    "batch_log": BATCH_LOG,
    "products": PRODUCTS,
    "scaler_params": SCALER_PARAMS,
    "model_layers": MODEL_LAYERS,
}

# Record columns overwritten by model scoring and adviser updates.
SCORE_COLUMNS = ("risk_propensity", "financial_status")
