"""Raw table schemas and readers. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.operators.joins import filter_by_key_range
from funnelworks.periods import Period
from funnelworks.storage import Location

_SPEND = """
    fecha date, plataforma string, campana_original string, campana string,
    spend double, clics double, impresiones double, categoria string, formato string,
    formato_v2 string, producto string, medio string, canal_adquisicion string, objetivo_campana string
"""

SCHEMAS = {
    "leads": """
        nid bigint, fecha_creacion timestamp_ntz, fuente_id int, campana_mercadeo string,
        utm_source string, correo string, telefono string, zona_activa int,
        fecha_primer_calificacion timestamp_ntz, fecha_a_pricing timestamp_ntz,
        fecha_primer_asignacion timestamp_ntz, fecha_cita_agendada timestamp_ntz, fecha_cierre timestamp_ntz
    """,
    "stage_log": "nid bigint, fecha timestamp_ntz, valor string",
    "assignments": "nid bigint, dia date, pais string",
    "deals": "nid bigint, ask_price double, utm_content string, utm_campaign string, country string",
    "ad_spend": _SPEND,
    "regional_spend": f"""
        pais string, {_SPEND}, region_codigo string, region string, region_campana string, fuente string,
        area_metropolitana_id bigint, area_metropolitana string, valor_original double, moneda string,
        conversion_usd double, conversion_cop double, conversion_mxn double
    """,
    "platform_totals": """
        plataforma string, mes string, spend_usd double, impresiones bigint, clics bigint, fuente string
    """,
    "manual_loads": """
        fecha date, campana_original string, spend double, clics bigint, impresiones bigint,
        cargado_en timestamp_ntz, cargado_por string
    """,
    "api_pages": "page_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string",
    "spend_sheets": "export_id bigint, campana string, fetched_at timestamp_ntz, prioridad int, body string",
    "plan_grid": "hoja string, fila int, columna int, valor string",
}

# The date column of each daily feed.
DAY_COLUMNS = {
    "leads": "fecha_creacion",
    "assignments": "dia",
    "stage_log": "fecha",
    "ad_spend": "fecha",
    "regional_spend": "fecha",
    "manual_loads": "fecha",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def scan_table(
    spark: SparkSession, data_dir: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, optionally filtered to ``period``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if period is None else df.where(period.contains(DAY_COLUMNS[name]))


def scan_for_leads(
    spark: SparkSession, data_dir: str, name: str, period: Period
) -> DataFrame:
    """Read a per-lead table, filtered to the ``nid`` range of the leads created in ``period``."""
    return filter_by_key_range(
        scan_table(spark, data_dir, name),
        scan_table(spark, data_dir, "leads", period),
        "nid",
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # File streams require a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
