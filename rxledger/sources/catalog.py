"""Reading the warehouse's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 22 fields of the prescriber-by-drug source file, in file order.
LANDING_COLUMNS = (
    "Prscrbr_NPI",
    "Prscrbr_Last_Org_Name",
    "Prscrbr_First_Name",
    "Prscrbr_City",
    "Prscrbr_State_Abrvtn",
    "Prscrbr_State_FIPS",
    "Prscrbr_Type",
    "Prscrbr_Type_Src",
    "Brnd_Name",
    "Gnrc_Name",
    "Tot_Clms",
    "Tot_30day_Fills",
    "Tot_Day_Suply",
    "Tot_Drug_Cst",
    "Tot_Benes",
    "GE65_Sprsn_Flag",
    "GE65_Tot_Clms",
    "GE65_Tot_30day_Fills",
    "GE65_Tot_Drug_Cst",
    "GE65_Tot_Day_Suply",
    "GE65_Bene_Sprsn_Flag",
    "GE65_Tot_Benes",
)

# Load metadata carried by every landed record.
LOAD_COLUMNS = ("src_file", "src_line", "data_year", "loaded_at")

# Name under which the landing table's loads are recorded in the load history.
LANDING_TABLE_NAME = "RAW_PARTD_PRESCRIBERS"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """The landing table: one row per loaded source record, all text."""
    return read_table(spark, root, "partd_raw")
