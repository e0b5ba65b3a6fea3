"""Building blocks of the plain-SQL statements that state what some jobs return.

The statements run on any SQL engine with regular expressions, ``md5`` and
``TRY_CAST`` (they are written against DuckDB's dialect) over views named
after the delivered tables, and serve as independent checks of the
DataFrame jobs.
"""

from __future__ import annotations

from lienspark import layouts as L
from lienspark.functions.numbers import NUMBER_PATTERN


def number(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '{NUMBER_PATTERN}', 1), '') AS DOUBLE)"


def integer(expr: str) -> str:
    d = number(expr)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def year_slash(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '^(0[1-9]|1[0-2])/[0-9]{{4}}$') THEN CAST(substr({expr}, 4, 4) AS INTEGER) END)"


def year_compact(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}(0[1-9]|1[0-2])$') THEN CAST(substr({expr}, 1, 4) AS INTEGER) END)"


def default_event(threshold: int = L.DELINQUENCY_THRESHOLD, codes=tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> str:
    return (f"(coalesce({integer('cur_delinquency')} >= {threshold}, false) "
            f"OR coalesce(cur_delinquency = 'R', false) "
            f"OR coalesce(zero_balance_code IN ({in_list(codes)}), false))")


def unknown(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ('9', '99') THEN 'U' ELSE {expr} END)"


def nulled(expr: str, sentinels) -> str:
    return f"(CASE WHEN {expr} IN ({in_list(sentinels)}) THEN NULL ELSE {expr} END)"


SHARED = [c for c in L.FANNIE_ACQUISITION_COLUMNS if c in set(L.FREDDIE_ORIGINATION_COLUMNS)]


def _typed(col: str, expr: str) -> str:
    if col in L.INT_COLUMNS:
        return f"{integer(expr)} AS {col}"
    if col in L.DOUBLE_COLUMNS:
        return f"{number(expr)} AS {col}"
    return f"{expr} AS {col}"


def fannie_harmonized() -> str:
    cols = []
    for c in SHARED:
        if c == "number_of_borrowers":
            cols.append(f"(CASE WHEN {integer(c)} >= 2 THEN 2 ELSE 1 END) AS number_of_borrowers")
        else:
            cols.append(_typed(c, c))
    cols += ["'fannie' AS agency_name", f"{year_slash('first_payment_date')} AS originate_year"]
    return f"SELECT {', '.join(cols)} FROM fannie_acquisition"


def freddie_harmonized() -> str:
    cols = []
    for c in SHARED:
        if c == "channel":
            expr = "(CASE WHEN channel IN ('T', '9') THEN 'U' ELSE channel END)"
        elif c == "loan_purpose":
            expr = unknown("replace(loan_purpose, 'N', 'R')")
        elif c == "number_of_borrowers":
            expr = f"replace(replace(replace({unknown(c)}, '01', '1'), '02', '2'), 'U', '1')"
        elif c in L.FREDDIE_UNKNOWN_COLUMNS:
            expr = unknown(c)
        elif c in L.FREDDIE_NULL_SENTINELS:
            expr = nulled(c, L.FREDDIE_NULL_SENTINELS[c])
        else:
            expr = c
        cols.append(_typed(c, expr))
    cols += ["'freddie' AS agency_name", f"{year_compact('first_payment_date')} AS originate_year"]
    return f"SELECT {', '.join(cols)} FROM freddie_origination"


def defaulted() -> str:
    return (f"SELECT DISTINCT 'fannie' AS agency_name, loan_seq_no FROM fannie_performance WHERE {default_event()} "
            f"UNION SELECT DISTINCT 'freddie' AS agency_name, loan_seq_no FROM freddie_performance WHERE {default_event()}")


def integrated() -> str:
    cols = ", ".join(f"l.{c}" if c != "serious_delinquency" else
                     "CASE WHEN d.loan_seq_no IS NULL THEN 'N' ELSE 'Y' END AS serious_delinquency"
                     for c in L.INTEGRATED_COLUMNS)
    return (f"SELECT {cols} FROM ({fannie_harmonized()} UNION ALL {freddie_harmonized()}) l "
            f"LEFT JOIN ({defaulted()}) d ON l.agency_name = d.agency_name AND l.loan_seq_no = d.loan_seq_no")


def training() -> str:
    cols = ", ".join(L.TRAINING_COLUMNS)
    keep = " AND ".join(f"{c} IS NOT NULL" for c in L.TRAINING_COLUMNS)
    return (f"WITH i AS ({integrated()}), "
            f"m AS (SELECT quantile_disc(credit_score, 0.5) AS med FROM i), "
            f"f AS (SELECT * REPLACE (coalesce(mip, 0) AS mip, coalesce(credit_score, (SELECT med FROM m)) AS credit_score) FROM i) "
            f"SELECT {cols} FROM f WHERE {keep}")
