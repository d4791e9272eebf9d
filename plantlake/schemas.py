"""Column names and declared schemas of the input tables.

Timestamps are UTC values stored as ``timestamp_ntz``, so results don't depend on the session time zone.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATUS = "device_operational_status"
SENSOR_COLUMNS = ("reading_1", "reading_2", "reading_3")
LAGGED_MEAN_COLUMNS = ("mean_5m_reading_1", "mean_5m_reading_2", "mean_5m_reading_3")


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


READING_SCHEMA = _build_schema(
    id=LongType(),
    reading_time=TimestampNTZType(),
    device_type=StringType(),
    device_id=StringType(),
    device_operational_status=StringType(),
    reading_1=DoubleType(),
    reading_2=DoubleType(),
    reading_3=DoubleType(),
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

FEED_SCHEMA = _build_schema(*READING_SCHEMA, batch_no=IntegerType())

UPGRADED_READING_SCHEMA = _build_schema(
    *READING_SCHEMA, reading_4=DoubleType(), reading_5=DoubleType()
)

FEATURE_SCHEMA = _build_schema(
    id=LongType(),
    reading_time=TimestampNTZType(),
    **dict.fromkeys(LAGGED_MEAN_COLUMNS, DoubleType())
)

PLANT_SCHEMA = _build_schema(
    plant_id=LongType(),
    device_id=StringType(),
    plant_type=StringType(),
    start_date=StringType(),
    end_date=StringType(),
)

CSV_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MODEL_RUN_SCHEMA = _build_schema(
    run_id=StringType(),
    experiment_id=LongType(),
    run_name=StringType(),
    run_status=StringType(),
    start_time=TimestampNTZType(),
    model_name=StringType(),
    run_params=StringType(),
    macro_avg__f1_score=DoubleType(),
    weighted_avg__f1_score=DoubleType(),
)

MODEL_VERSION_SCHEMA = _build_schema(
    model_version=LongType(),
    run_id=StringType(),
    model_stage=StringType(),
    created_at=TimestampNTZType(),
)

MODEL_WEIGHT_SCHEMA = _build_schema(
    model_version=LongType(),
    class_label=StringType(),
    feature_name=StringType(),
    weight=DoubleType(),
)

INPUT_SCHEMAS = {
    "historical_readings": READING_SCHEMA,
    "backfill_readings": READING_SCHEMA,
    "current_readings": FEED_SCHEMA,
    "upgraded_readings": UPGRADED_READING_SCHEMA,
    "dim_plant": PLANT_SCHEMA,
    "sensor_csv_lines": CSV_LINE_SCHEMA,
    "plant_csv_lines": CSV_LINE_SCHEMA,
    "model_runs": MODEL_RUN_SCHEMA,
    "model_versions": MODEL_VERSION_SCHEMA,
    "model_weights": MODEL_WEIGHT_SCHEMA,
}
