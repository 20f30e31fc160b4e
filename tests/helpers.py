import datetime
import math

TABLES = ("export_files", "listing_export", "sold_export", "mortgage_rates", "school_districts")


def norm(value):
    """Comparable form of a result value: floats to 9 significant digits, NaN as null."""
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return 0.0 if value == 0 else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows):
    normalised = [tuple(norm(v) for v in row) for row in rows]
    return sorted(normalised, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_over(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con
