"""The activity log under pseudonyms, for analysts who may count users but not know them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycount.functions.dates import utc_day
from keycount.functions.pseudonyms import pseudonym, secret_column
from keycount.plans.stores import ReplacedTable
from keycount.session import new_work_dir
from keycount.sources.tables import ACTIVITY_SCHEMA, activity

PSEUDONYMISED_SCHEMA = T.StructType(
    [
        T.StructField({"user_key": "user_ref", "account_id": "account_ref"}.get(f.name, f.name),
                      T.StringType() if f.name == "account_id" else f.dataType)
        for f in ACTIVITY_SCHEMA.fields if f.name not in ("session_id", "detail")
    ]
)


def pseudonymise_activity(rows: DataFrame, secret: str) -> DataFrame:
    """Activity rows with pseudonyms for users and accounts, and without the columns that can name a user.

    Every row stays, repeats included, and equal keys get equal pseudonyms.  So distinct counts and key
    frequencies of any group are those of the original rows.
    """
    hidden = secret_column(rows.sparkSession, secret)
    return rows.withColumns(
        {
            "user_ref": pseudonym(F.col("user_key"), "user", hidden),
            "account_ref": pseudonym(F.col("account_id"), "account", hidden),
        }
    ).select(PSEUDONYMISED_SCHEMA.names)


def activity_pseudonymised_export(spark: SparkSession, tables_dir: str, secret: str = "demo-secret",
                                  out_dir: str | None = None) -> DataFrame:
    """The activity log under pseudonyms, written as a table partitioned by UTC event day.

    Another run into the same ``out_dir`` replaces the export.  Give a secret of your own for real data.
    """
    export = ReplacedTable(spark, out_dir or new_work_dir(spark, "pseudonymised"), PSEUDONYMISED_SCHEMA)
    rows = pseudonymise_activity(activity(spark, tables_dir), secret)
    return export.replace(rows.withColumn("day", utc_day(F.col("event_time"))), partition_by="day")
