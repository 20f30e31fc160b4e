"""Reader for the staged monthly CSV export files themselves.

Each file is read as Latin-1 text by its own header line, so months whose headers
drift, repeat a name or reorder columns stack by name. A file whose header doesn't
name the columns that the manifest expects fails the read. Files sharing a header
are read in one scan; values are read as text, the
missing-value tokens are nulled, and the declared types are applied with
casts that never fail. ``multiLine`` keeps quoted newlines inside a field,
which also means a file is read by one task: convert to Parquet early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casametrics import presets
from casametrics.sources.tables import EXPORT_SCHEMA, export_columns, null_missing_values

CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def column_names(header: str, suffix: str = presets.REPEATED_SUFFIX) -> list[str]:
    """Names of a header's columns; a name seen before gets ``suffix`` (then _2, _3 ...)."""
    names, seen = [], {}
    for raw in header.split(","):
        name = raw.strip().strip('"')
        count = seen.get(name, 0)
        seen[name] = count + 1
        names.append(name if count == 0 else (f"{name}{suffix}" if count == 1 else f"{name}_{count + 1}"))
    return names


def file_path(staged_dir: str, file_name: str) -> str:
    return f"{staged_dir.rstrip('/')}/{file_name}"


def _file_name(base: str) -> F.Column:
    """The name of the file that a row came from, as the manifest has it: relative to ``base``, without part files."""
    scheme_free = base.split(":", 1)[1].lstrip("/") if ":" in base.split("/", 1)[0] else base.lstrip("/")
    relative = F.regexp_extract(F.col("_metadata.file_path"), f"{_escape(scheme_free)}/(.*)$", 1)
    return F.regexp_replace(relative, "/part-[^/]*$", "").alias("__file_name")


def own_headers(spark: SparkSession, export_files: DataFrame, base: str) -> list:
    """Each distinct first line of the staged files, with the names of the files that have it.

    Raises an error where a file's columns aren't those of its manifest entry.
    """
    paths = [file_path(base, r.file_name) for r in export_files.select("file_name").collect()]
    if not paths:
        return []
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(paths).select(_file_name(base), place.alias("place"), "value")
    first = lines.groupBy("__file_name").agg(F.min_by("value", "place").alias("own"))
    named = export_files.select(F.col("file_name").alias("__file_name"), "header")
    found = first.join(named, "__file_name").groupBy("own", "header").agg(F.collect_list("__file_name").alias("names")).collect()
    for row in found:
        if sorted(column_names(row.own)) != sorted(column_names(row.header)):
            raise ValueError(f"{row.names[0]} has other columns than its manifest entry: {row.own}")
    return found


def read_csv_exports(spark: SparkSession, export_files: DataFrame, staged_dir: str) -> DataFrame:
    """Typed export lines of every manifest file found under ``staged_dir``.

    A file ``<board>/<dataset><period>.csv`` of the manifest is read from
    ``staged_dir/<file_name>`` (a file, or a folder of part files). Returns the
    declared export columns with ``dataset`` first; a column the file's header
    lacks is null, and the second column of a name is read as ``<name>_1``. Only
    file names and headers reach the driver.
    """
    base = staged_dir.rstrip("/")
    frames = []
    for row in own_headers(spark, export_files, base):
        names = column_names(row.own)
        schema = StructType([StructField(n, StringType()) for n in names])
        text = spark.read.options(**CSV_OPTIONS).schema(schema).csv([file_path(base, name) for name in row.names])
        frames.append(text.select(_file_name(base), *[F.col(f"`{n}`") for n in names]))
    declared = export_columns()
    if not frames:
        return spark.createDataFrame([], f"dataset string, {EXPORT_SCHEMA}")
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame, allowMissingColumns=True)
    owners = export_files.select(F.col("file_name").alias("__file_name"), "file_id", "dataset")
    located = lines.join(owners, "__file_name")
    present = set(located.columns)

    def typed(name: str, kind: str):
        if name not in present:
            return F.lit(None).cast(kind).alias(name)
        value = F.col(f"`{name}`")
        return (value if kind == "string" else value.try_cast(kind)).alias(name)

    return null_missing_values(located.select("dataset", *[typed(n, t) for n, t in declared]))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
