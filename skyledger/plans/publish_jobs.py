"""Publishing jobs: documented tables and the month-partitioned wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.docs import COLUMN_DOCS, TABLE_COMMENTS, WIDE_TABLE_COMMENT, WIDE_TABLE_DOCS
from skyledger.plans.model import FlightModel
from skyledger.session import work_folder
from skyledger.sources.documented import catalog_export, documentation_of, publish_documented
from skyledger.sources.parts import NO_MONTH, PartedTable, month_part

# Descriptions of the raw airport table's columns.
RAW_AIRPORT_DOCS = {
    "icao": "Código OACI de quatro letras do aeródromo (ICAO code)",
    "ciad": "Identificador do aeródromo no cadastro (registry id)",
    "name": "Nome do aeródromo",
    "municipality": "Município onde fica o aeródromo",
    "state": "Nome completo da unidade federativa",
    "served_municipality": "Município atendido pelo aeródromo",
    "served_state": "Nome completo da unidade federativa atendida",
    "latitude": "Latitude como no arquivo (graus, minutos e segundos)",
    "longitude": "Longitude como no arquivo (graus, minutos e segundos)",
    "altitude": "Altitude em metros com vírgula decimal, como no arquivo",
    "status": "Situação no cadastro: ATIVO ou INATIVO",
}

# Descriptions of the typed airport table; the rest is inherited from the raw table.
SILVER_AIRPORT_DOCS = {
    "state_name": "Nome completo do estado (a coluna 'UF' do arquivo traz o nome, não a sigla)",
    "served_state_name": "Nome completo do estado servido",
    "latitude_dms": "Latitude em graus, minutos e segundos, como texto (ex.: 23°26'08\"S)",
    "longitude_dms": "Longitude em graus, minutos e segundos, como texto",
    "altitude_m": "Altitude em metros; vírgula decimal convertida, texto ilegível vira NULL",
    "transformed_at": "Momento da carga tipada",
}

SILVER_AIRPORT_COMMENT = "Cadastro de aeródromos tipado: uma linha por linha do arquivo, nada removido"
SILVER_AIRPORT_TAGS = {"layer": "silver", "domain": "aviation", "owner": "data-platform"}


def documented_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed airport table twice (the second overwriting the first)
    with its documentation, inheriting the raw table's descriptions for
    same-named columns (ingest time excluded), and return the catalog's view
    of that documentation."""
    model = FlightModel(spark, folder)
    root = work_folder(spark, "catalog")
    publish_documented(
        model.raw.airports, "bronze.airports", f"{root}/bronze/airports",
        table_comment="Cadastro de aeródromos como recebido", comments=RAW_AIRPORT_DOCS,
    )
    for _ in range(2):
        publish_documented(
            model.silver_airports,
            "silver.airports",
            f"{root}/silver/airports",
            table_comment=SILVER_AIRPORT_COMMENT,
            comments=SILVER_AIRPORT_DOCS,
            parent="bronze.airports",
            exclude=("ingested_at",),
            tags=SILVER_AIRPORT_TAGS,
        )
    return documentation_of(spark, "silver.airports")


def month_partitioned_wide_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table with one folder per reference month, rebuild its
    latest month alone, and return the rows stored per month (the legs without
    a month included)."""
    wide = FlightModel(spark, folder, by_month=True).wide
    table = PartedTable(spark, work_folder(spark, "gold_wide_by_month"), month_part("month_ref"))
    table.stage(wide, arranged=True).publish()
    latest = max((part for part in table.folders() if part != NO_MONTH), default=NO_MONTH)
    stored = table.stage(wide.where(month_part("month_ref") == latest), [latest], arranged=True).publish()
    return stored.groupBy("month_ref").agg(F.count(F.lit(1)).alias("rows"))


PUBLISHED_TABLES = {
    "silver.flights": ("silver_flights", TABLE_COMMENTS["silver.flights"]),
    "silver.airlines": ("silver_airlines", TABLE_COMMENTS["silver.airlines"]),
    "silver.airports": ("silver_airports", TABLE_COMMENTS["silver.airports"]),
    "silver.operation_codes": ("silver_operation_codes", TABLE_COMMENTS["silver.operation_codes"]),
    "gold.dim_airport": ("airport_dimension", TABLE_COMMENTS["gold.airport_dimension"]),
    "gold.fact_flights": ("flight_fact", TABLE_COMMENTS["gold.flight_fact"]),
    "gold.flights_wide": ("wide", WIDE_TABLE_COMMENT),
}


def published_catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all typed and gold tables with their documentation, and export
    what the catalog then holds: one row per column, for audits of what readers
    really see."""
    model = FlightModel(spark, folder)
    root = work_folder(spark, "published")
    for name, (step, comment) in PUBLISHED_TABLES.items():
        tags = {"layer": name.split(".")[0], "domain": "aviation"}
        docs = WIDE_TABLE_DOCS if step == "wide" else COLUMN_DOCS
        publish_documented(getattr(model, step), name, f"{root}/{name.replace('.', '/')}", comment, docs, tags=tags)
    return catalog_export(spark, PUBLISHED_TABLES)
