"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from ledgerwise.sources.schemas import SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(source_dir)
    rel = con.sql(sql)
    return [c.lower() for c in rel.columns], rel.fetchall()


def assert_same_rows(df, source_dir: str, sql: str, ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows as a multiset (or in order). Returns the row count."""
    cols, expected = run_sql(source_dir, sql)
    assert [c.lower() for c in df.columns] == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert actual == expected
    else:
        a, e = Counter(actual), Counter(expected)
        if a != e:
            missing = list((e - a).items())[:5]
            extra = list((a - e).items())[:5]
            raise AssertionError(
                f"{len(actual)} Spark rows vs {len(expected)} DuckDB rows; "
                f"only in DuckDB: {missing}; only in Spark: {extra}"
            )
    return len(actual)


_DUCKDB_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
}


def sql_column_types(source_dir: str, sql: str) -> list[str]:
    """Column types of a DuckDB result, spelled as Spark spells them."""
    import re

    out = []
    for dtype in duckdb_over(source_dir).sql(sql).types:
        text = str(dtype).upper()
        match = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", text)
        out.append(f"decimal({match.group(1)},{match.group(2)})" if match else _DUCKDB_TO_SPARK.get(text, text.lower()))
    return out
