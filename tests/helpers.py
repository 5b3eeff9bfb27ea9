"""Shared test helpers: row normalisation and a DuckDB connection over a data folder."""

import datetime
import os

import duckdb


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(data_dir, f)}')")
    return con


def sql_rows(con, sql: str, columns):
    rel = con.sql(sql).select(*[f'"{c}"' for c in columns])
    return sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def shuffled_rows(df):
    """Rows that each exchange of a frame wrote; the frame must have been collected."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                found.append(node.metrics().apply("shuffleRecordsWritten").value())
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
