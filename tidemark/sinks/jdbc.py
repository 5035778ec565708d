"""Keyed upserts into a relational table over JDBC.

Rows go to a staging table with Spark's parallel JDBC writer; then the
database merges staging into the target in one statement. No row passes
through the Spark driver, the database does one set-based merge instead of an
update-then-insert per row, and replaying the same batch leaves the target
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, keys: list[str], values: list[str],
                    dialect: str = "standard") -> str:
    """SQL that upserts ``staging`` into ``target`` by ``keys``.

    Spark creates the staging table with quoted (case-preserving) column
    names, so staging columns are quoted here too."""
    cols = keys + values
    if dialect == "mysql":
        updates = ", ".join(f"{v} = VALUES({v})" for v in values)
        return (f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(f'`{c}`' for c in cols)} "
                f"FROM {staging} ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f't.{k} = s."{k}"' for k in keys)
    updates = ", ".join(f'{v} = s."{v}"' for v in values)
    inserted = ", ".join(f's."{c}"' for c in cols)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({inserted})")


def execute_statement(spark, url: str, sql: str, properties: dict | None = None) -> None:
    """Run one statement on the database from the driver, through the JVM's
    JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def upsert(df: DataFrame, url: str, target: str, keys: list[str], properties: dict | None = None,
           staging: str | None = None, column_types: str | None = None,
           dialect: str = "standard") -> None:
    """Upsert ``df`` (at most one row per key) into ``target``."""
    staging = staging or f"{target}_staging"
    values = [c for c in df.columns if c not in keys]
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=properties or {})
    execute_statement(df.sparkSession, url, merge_statement(target, staging, keys, values, dialect),
                      properties)
