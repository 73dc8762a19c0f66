"""Target tables: their columns, keys and value columns.

Every target ends with ``created_at`` and ``updated_at``. Keys are not enforced;
the upsert operator decides what a repeated key means.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType,
)

AUDIT = (("created_at", TimestampType()), ("updated_at", TimestampType()))


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]   # data columns, without the audit columns
    keys: tuple[str, ...]
    values: tuple[str, ...]
    null_equal: tuple[str, ...] = ()            # keys in which a null matches a null

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in (*self.columns, *AUDIT)])

    @property
    def data_columns(self) -> list[str]:
        return [n for n, _ in self.columns]

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)


_S, _L, _D = StringType(), LongType(), DateType()

BIKES = TableSpec("bikes", (("bike_id", _S), ("manufacturer", _S), ("price_eur", DecimalType(31, 14))),
                  ("bike_id",), ("manufacturer", "price_eur"))
RATES = TableSpec("rates", (("date", _D), ("currency_code", _S), ("rate", DecimalType(18, 12))),
                  ("date", "currency_code"), ("rate",))
CURRENCIES = TableSpec("currencies", (("currency_code", _S), ("currency", _S), ("country", _S)),
                       ("currency_code",), ("currency", "country"))
WEATHER = TableSpec("weather", (("date", _D), ("city", _S), ("temperature", DecimalType(38, 9))),
                    ("city", "date"), ("temperature",))
USAGE = TableSpec("usage", (("date", _D), ("station_id", _L), ("station_name", _S), ("bike_id", _S),
                            ("minutes_in_use", _L)),
                  ("date", "station_id", "bike_id"), ("station_name", "minutes_in_use"))
ENRICHED = TableSpec("enriched", (*USAGE.columns, ("temperature", DecimalType(38, 9)), ("manufacturer", _S),
                                  ("bike_price_czk", DecimalType(38, 9))),
                     ("date", "station_id", "bike_id"),
                     ("station_name", "minutes_in_use", "temperature", "manufacturer", "bike_price_czk"))

# The same tables matched by station name as well, so that the rows of a station renamed
# during a day stay apart and a repeated refresh finds each of them again.
USAGE_BY_NAME = replace(USAGE, keys=("date", "station_id", "station_name", "bike_id"), null_equal=("station_name",))
ENRICHED_BY_NAME = replace(ENRICHED, keys=USAGE_BY_NAME.keys, null_equal=USAGE_BY_NAME.null_equal)

TARGETS = {spec.name: spec for spec in (BIKES, RATES, CURRENCIES, WEATHER, USAGE, ENRICHED)}
