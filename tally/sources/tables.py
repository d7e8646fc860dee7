"""Schemas of the billing and event tables, and readers for them.

Schemas are declared, never inferred, so a file with a drifted type fails at
read time instead of silently changing the arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 6)

CREDIT_HEADERS = T.StructType(
    [
        T.StructField("cod_sfav", T.LongType()),
        T.StructField("cod_pred", T.LongType()),
        T.StructField("valor", MONEY),
        T.StructField("motivo", T.StringType()),
    ]
)

CREDIT_APPLICATIONS = T.StructType(
    [
        T.StructField("cod_sfav", T.LongType()),
        T.StructField("valor_apl", MONEY),
    ]
)

INVOICE_HEADERS = T.StructType(
    [
        T.StructField("cod_pred", T.LongType()),
        T.StructField("cod_peri", T.IntegerType()),
        T.StructField("nro_seq", T.LongType()),
        T.StructField("estado", T.StringType()),
        T.StructField("total", MONEY),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("cod_pred", T.LongType()),
        T.StructField("cod_peri", T.IntegerType()),
        T.StructField("nro_seq", T.LongType()),
        T.StructField("cod_conc", T.IntegerType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("total_concp", MONEY),
        T.StructField("vsf_conc", MONEY),
        T.StructField("vad_conc", MONEY),
    ]
)

COHORT = T.StructType([T.StructField("cod_pred", T.LongType())])

SCHEDULES = T.StructType(
    [
        T.StructField("idprogramacion", T.LongType()),
        T.StructField("idvehiculo", T.StringType()),
        T.StructField("fecha_salida", T.TimestampNTZType()),
        T.StructField("fecha_llegada", T.TimestampNTZType()),
        T.StructField("estado", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TargetColumn:
    """One column of the partitioned event table and the rules it carries."""

    name: str
    dtype: T.DataType
    nullable: bool = True
    max_chars: int | None = None


# The declared layout of the partitioned event table, in its column order:
# name, type, whether NULL is allowed and the varchar limit in characters.
EVENT_TARGET = (
    TargetColumn("idvehiculo", T.StringType(), False, 25),
    TargetColumn("evento", T.StringType(), False, 5),
    TargetColumn("fecha", T.TimestampNTZType(), False),
    TargetColumn("velocidad", T.StringType(), True, 10),
    TargetColumn("direccion", T.StringType(), True, 100),
    TargetColumn("latitud", T.StringType(), True, 50),
    TargetColumn("longitud", T.StringType(), True, 50),
    TargetColumn("xpos", T.DecimalType(16, 8)),
    TargetColumn("ypos", T.DecimalType(16, 8)),
    TargetColumn("municipio", T.StringType(), True, 30),
    TargetColumn("departamento", T.StringType(), True, 30),
    TargetColumn("idevento3", T.IntegerType()),
    TargetColumn("idgeocerca", T.LongType()),
    TargetColumn("idpunto", T.LongType()),
    TargetColumn("indicegeocerca", T.IntegerType()),
    TargetColumn("fecha_insercion", T.TimestampNTZType(), False),
    TargetColumn("idconductor", T.LongType()),
    TargetColumn("idprogramacion", T.LongType()),
    TargetColumn("idevento", T.LongType()),
    TargetColumn("rumbo", T.LongType()),
)

EVENT_COLUMNS = tuple(c.name for c in EVENT_TARGET)

# The raw event table carries wider coordinates than the target accepts.
RAW_EVENTS = T.StructType(
    [
        T.StructField(
            c.name,
            T.DecimalType(18, 8) if c.name in ("xpos", "ypos") else c.dtype,
        )
        for c in EVENT_TARGET
    ]
)

TARGET_EVENTS = T.StructType([T.StructField(c.name, c.dtype) for c in EVENT_TARGET])

# Partition columns of the migrated table: first day of the arrival month and arrival date.
PARTITIONED_EVENTS = T.StructType(
    list(TARGET_EVENTS.fields)
    + [T.StructField("mes", T.DateType()), T.StructField("dia", T.DateType())]
)

TABLE_SCHEMAS = {
    "saldo_favor_cab": CREDIT_HEADERS,
    "saldo_favor_det": CREDIT_APPLICATIONS,
    "factura_cab": INVOICE_HEADERS,
    "factura_det": INVOICE_LINES,
    "predios_cohorte": COHORT,
    "progvehiculos": SCHEDULES,
    "eventos": RAW_EVENTS,
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class BillingTables:
    """The five inputs of a billing run."""

    credits: DataFrame
    applications: DataFrame
    headers: DataFrame
    lines: DataFrame
    cohort: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> BillingTables:
        return cls(
            credits=read_table(spark, root, "saldo_favor_cab"),
            applications=read_table(spark, root, "saldo_favor_det"),
            headers=read_table(spark, root, "factura_cab"),
            lines=read_table(spark, root, "factura_det"),
            cohort=read_table(spark, root, "predios_cohorte"),
        )
