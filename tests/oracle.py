"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows.

Both results are loaded into DuckDB and compared with EXCEPT ALL after rounding doubles
to nine decimals; rows left over on either side are then matched with a relative
tolerance, so last-bit differences in floating-point sums do not count as mismatches.
"""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa

from tests.conftest import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(con, rel_name: str) -> str:
    cols = con.execute(f"DESCRIBE {rel_name}").fetchall()
    out = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            out.append(f"CASE WHEN isnan({q}) THEN NULL ELSE round({q}, 9) END AS {q}")
        elif typ.startswith("TIMESTAMP"):
            out.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        elif typ.startswith("DECIMAL"):
            out.append(f"CAST({q} AS DOUBLE) AS {q}")
        elif typ in ("HUGEINT", "INTEGER", "SMALLINT", "TINYINT", "UBIGINT"):
            out.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def _close(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_bag(con, actual_df, expected_sql: str, rel: float = 1e-9) -> None:
    """Assert that the Spark DataFrame equals the SQL result as a bag of rows."""
    table: pa.Table = actual_df.toArrow()
    con.register("actual_arrow", table)
    con.execute("CREATE OR REPLACE TEMP TABLE actual_rows AS SELECT * FROM actual_arrow")
    con.execute(f"CREATE OR REPLACE TEMP TABLE expected_rows AS {expected_sql}")
    a_cols = [r[0] for r in con.execute("DESCRIBE actual_rows").fetchall()]
    e_cols = [r[0] for r in con.execute("DESCRIBE expected_rows").fetchall()]
    assert a_cols == e_cols, (a_cols, e_cols)
    na = con.execute("SELECT COUNT(*) FROM actual_rows").fetchall()[0][0]
    ne = con.execute("SELECT COUNT(*) FROM expected_rows").fetchall()[0][0]
    assert na == ne, f"{na} rows against {ne} expected"
    a_sel, e_sel = _normalise(con, "actual_rows"), _normalise(con, "expected_rows")
    only_a = con.execute(
        f"SELECT {a_sel} FROM actual_rows EXCEPT ALL SELECT {e_sel} FROM expected_rows ORDER BY ALL"
    ).fetchall()
    only_e = con.execute(
        f"SELECT {e_sel} FROM expected_rows EXCEPT ALL SELECT {a_sel} FROM actual_rows ORDER BY ALL"
    ).fetchall()
    assert len(only_a) == len(only_e), (only_a[:5], only_e[:5])
    for ra, re_ in zip(only_a, only_e):
        assert _close(ra, re_, rel), (ra, re_)
    con.unregister("actual_arrow")
