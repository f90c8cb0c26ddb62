"""Schemas for the wire messages and the stored input tables.

Misspelt names (``adress``, ``insatll``, ``veclovity``) match what the devices and the registry send.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_LONG = LongType()
_SHORT = ShortType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()

ENTRIES = ArrayType(MapType(_STRING, _STRING))

# Sensor columns of the legacy record format, which has one column per sensor.
LEGACY_SENSORS = (
    "c_o2",
    "c_h2s",
    "c_ch4",
    "t_h2o",
    "t_machine",
    "t_evironment",
    "p_oil",
    "p_tank",
    "u_ab",
    "i_a",
    "i_b",
    "i_c",
    "veclovity",
    "momen",
)

# Metric columns of the wide electrical table, in table order.
WIDE_COLUMNS = ("g01eleia", "g01eleib", "g01eleic", "g01elevab", "g01eles", "g01elef")


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


KEYED_MESSAGE = _schema(msgid=_STRING)
TELEMETRY = _schema(
    rpi=_STRING,
    time=_LONG,
    type=_STRING,
    msgid=_STRING,
    sessionid=_STRING,
    data=ENTRIES,
)
STATUS = _schema(rpi=_STRING, type=_STRING, msgid=_STRING, status=_STRING)
USER = _schema(
    msgid=_STRING,
    generator_id=_STRING,
    name=_STRING,
    city=_LONG,
    adress=_STRING,
    company=_STRING,
    phone=_STRING,
    mail=_STRING,
    sex=_BOOLEAN,
    type=_SHORT,
    time=_LONG,
)
GENSET = _schema(
    msgid=_STRING,
    userid=_STRING,
    insatll=_LONG,
    city=_LONG,
    size=_SHORT,
    type=_SHORT,
    time=_LONG,
)
OWNERSHIP_CLAIM = _schema(msgid=_STRING, userid=_STRING, time=_LONG)
MAP_FEATURE = _schema(
    properties=_schema(
        id=_STRING, name=_STRING, NAME_ENG=_STRING, TYPE=_STRING, TYPE_ENG=_STRING
    )
)

INPUT_TABLES = {
    "messenger": _schema(
        msgid=_STRING,
        sessionid=_STRING,
        rpi=_STRING,
        time=_LONG,
        type=_STRING,
        data=ENTRIES,
        stored_ms=_LONG,
    ),
    "broker_records": _schema(
        seq=_LONG, topic=_STRING, payload=_STRING, received_ms=_LONG
    ),
    "status_messages": _schema(
        msgid=_STRING, rpi=_STRING, type=_STRING, status=_STRING, received_ms=_LONG
    ),
    "user_profiles": USER,
    "gensets": GENSET,
    "ml_readings": _schema(id=_STRING, **dict.fromkeys(WIDE_COLUMNS, FloatType())),
    "legacy_readings": _schema(
        id=_STRING,
        user_id=_STRING,
        generator_id=_STRING,
        **dict.fromkeys(LEGACY_SENSORS, _DOUBLE),
        type=IntegerType(),
        created=_LONG,
    ),
    "user_activity": _schema(
        id=_STRING, user_id=_STRING, time=_LONG, type=_BOOLEAN, created=_LONG
    ),
    "run_inspections": _schema(
        inspection_id=_LONG, sessionid=_STRING, inspected_ms=_LONG, faulty=_BOOLEAN
    ),
    "overhauls": _schema(
        overhaul_id=_LONG,
        rpi=_STRING,
        overhauled_ms=_LONG,
        meter_hours=_DOUBLE,
        reason=_STRING,
    ),
    "meter_readings": _schema(
        reading_id=_LONG, rpi=_STRING, read_ms=_LONG, meter_hours=_DOUBLE
    ),
    "map_lines": _schema(line_no=_LONG, line=_STRING),
    "fault_rules": _schema(metric=_STRING, lo=_DOUBLE, hi=_DOUBLE),
    "holidays": _schema(holiday_date=DateType(), name=_STRING),
}
