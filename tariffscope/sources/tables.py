"""Input tables by name, with column synonyms resolved by header name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Date column synonyms per usage table, in order of preference.
DATE_COLUMNS = {
    "calls": ("call_date", "date", "timestamp"),
    "messages": ("message_date", "date", "timestamp"),
    "internet": ("session_date", "date", "timestamp"),
}
# Measure synonyms: a `minutes` column wins over `duration`; `mb_used` over `mb`.
CALL_MINUTES_COLUMNS = ("minutes", "duration")
SESSION_MB_COLUMNS = ("mb_used", "mb")
# Behaviour export renames, applied only where the target name is absent.
BEHAVIOR_ALIASES = {"mb": "mb_used", "ultra": "is_ultra", "calls": "minutes"}
BEHAVIOR_COLUMNS = ("user_id", "calls", "minutes", "messages", "mb_used", "is_ultra")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, names, what: str = "input") -> DataFrame:
    """Raise ``KeyError`` naming every missing column; runs no job."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"{what} is missing required columns {missing}; has {df.columns}")
    return df


def resolve_column(df: DataFrame, candidates, what: str = "column") -> str:
    """First candidate present in ``df`` wins; ``KeyError`` when none is."""
    for name in candidates:
        if name in df.columns:
            return name
    raise KeyError(f"none of the {what} names {list(candidates)} found in {df.columns}")


def normalize_columns(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename alias columns to standard names, only where the standard name is absent."""
    aliases = BEHAVIOR_ALIASES if aliases is None else aliases
    renames = {}
    present = set(df.columns)
    for source, target in aliases.items():
        if source in present and target not in present and target not in renames.values():
            renames[source] = target
    return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class UsageTables:
    """The five billing inputs, with usage columns resolved to standard names.

    ``calls``: user_id, id, date_text, duration. ``messages``: user_id, id,
    date_text. ``internet``: user_id, id, date_text, mb_used. ``users`` and
    ``plans`` keep their own columns.
    """

    calls: DataFrame
    messages: DataFrame
    internet: DataFrame
    users: DataFrame
    plans: DataFrame


def standardize_usage(calls: DataFrame, messages: DataFrame, internet: DataFrame,
                      users: DataFrame, plans: DataFrame) -> UsageTables:
    """Pick synonym columns by name and project each table to what billing reads.

    Numbers that can't be read count as missing ones. Fails with one ``KeyError`` naming
    every missing required column of all tables.
    The projection is narrow, so Parquet scans read only these columns.
    """
    def date_of(df, table):
        return resolve_column(df, DATE_COLUMNS[table], f"{table} date")

    terms = ("plan_name", "minutes_included", "messages_included", "mb_per_month_included", "usd_monthly_pay",
             "usd_per_minute", "usd_per_message", "usd_per_gb")
    needed = {  # of several names for a column, one is enough
        "calls": (calls, [("user_id",), DATE_COLUMNS["calls"], CALL_MINUTES_COLUMNS]),
        "messages": (messages, [("user_id",), DATE_COLUMNS["messages"]]),
        "internet": (internet, [("user_id",), DATE_COLUMNS["internet"], SESSION_MB_COLUMNS]),
        "users": (users, [("user_id",), ("plan",), ("city",)]),
        "plans": (plans, [(name,) for name in terms]),
    }
    missing = [f"{table}.{' or '.join(names)}" for table, (df, columns) in needed.items()
               for names in columns if not set(names) & set(df.columns)]
    if missing:
        raise KeyError(f"missing required columns: {', '.join(missing)}")
    minutes_col = resolve_column(calls, CALL_MINUTES_COLUMNS, "call duration")
    mb_col = resolve_column(internet, SESSION_MB_COLUMNS, "session volume")

    def record_id(df):
        # Record ids are optional in exports; without one the row has no id.
        return (df["id"].cast("string") if "id" in df.columns
                else F.lit(None).cast("string")).alias("id")

    c = calls.select(
        calls["user_id"].cast("bigint").alias("user_id"),
        record_id(calls),
        calls[date_of(calls, "calls")].cast("string").alias("date_text"),
        calls[minutes_col].try_cast("double").alias("duration"),
    )
    m_cols = [
        messages["user_id"].cast("bigint").alias("user_id"),
        record_id(messages),
        messages[date_of(messages, "messages")].cast("string").alias("date_text"),
    ]
    if "messages" in messages.columns:
        m_cols.append(messages["messages"].try_cast("double").try_cast("bigint").alias("messages"))
    m = messages.select(*m_cols)
    i = internet.select(
        internet["user_id"].cast("bigint").alias("user_id"),
        record_id(internet),
        internet[date_of(internet, "internet")].cast("string").alias("date_text"),
        internet[mb_col].try_cast("double").alias("mb_used"),
    )
    return UsageTables(c, m, i, users, plans)


def load_usage_tables(spark: SparkSession, data_dir: str) -> UsageTables:
    """Read and standardise calls, messages, internet, users and plans from ``data_dir``."""
    return standardize_usage(*(read_table(spark, data_dir, n)
                               for n in ("calls", "messages", "internet", "users", "plans")))
