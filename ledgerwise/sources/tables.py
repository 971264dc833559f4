"""Reading the input tables with their declared schemas.

``read_table`` first compares the file schema with the declared one, so a feed
that lost or retyped a column is rejected before any work starts, then reads
with the declared schema so Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwise.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


CATALOG_PREFIX = "catalog:"
FOOTERS_AT_ONCE = 16


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def catalog_table(source: str, name: str) -> str | None:
    """Qualified table name when ``source`` names a catalog database (``catalog:db``)."""
    if source.startswith(CATALOG_PREFIX):
        database = source[len(CATALOG_PREFIX):].strip(".")
        return f"{database}.{name}" if database else name
    return None


def _type_name(dtype) -> str:
    # Whether a zone-less Parquet timestamp is inferred as TIMESTAMP or
    # TIMESTAMP_NTZ depends on a session setting; reading it with the declared
    # TIMESTAMP_NTZ type fails loudly if the file really holds zoned instants.
    return dtype.simpleString().replace("timestamp_ntz", "timestamp")


def check_schema(name: str, declared: StructType, actual: StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _type_name(found[field.name]) != _type_name(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Files that passed the schema check, with the modification stamp their path had then.
_CHECKED: dict[tuple[str, str], tuple[tuple[int, int] | None, frozenset[str]]] = {}


def _stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Modification time and length of a path (one file-system status call).

    None when the path is missing or the file system cannot be asked (for
    example without a JVM gateway); the schema check then simply runs.
    """
    try:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return None
        status = fs.getFileStatus(jpath)
        return status.getModificationTime(), status.getLen()
    except Exception:
        return None


def check_files(spark: SparkSession, name: str, path: str, files: frozenset[str]) -> None:
    """Reject the table at ``path`` if any of its files lacks or retypes a declared column.

    Spark infers a folder's schema from one file and fills what others lack with
    nulls, so each file's footer is read once: only footers, many at a time, and
    after the first run only those of files that are new.
    """
    stamp = _stamp(spark, path)
    known_stamp, known = _CHECKED.get((path, name), (None, frozenset()))
    if stamp is None or (len(files) == 1 and stamp != known_stamp):
        known = frozenset()  # a single file may have been replaced
    if not files:
        spark.read.parquet(path)  # says what is wrong with the path

    def check_file(file: str) -> None:
        alone = file.endswith(path.rsplit("/", 1)[-1])  # the table is one file, not a folder
        columns = (spark.read if alone else spark.read.option("basePath", path)).parquet(file).schema
        check_schema(f"{name} ({file})", SCHEMAS[name], columns)

    with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
        list(pool.map(check_file, files - known))  # raises what a check has raised
    _CHECKED[(path, name)] = stamp, files


def read_table(spark: SparkSession, source_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table (a Parquet folder or file) with its declared schema.

    ``source_dir`` may also name a catalog database as ``catalog:db`` (or
    ``catalog:catalog.db``), in which case the table ``db.<name>`` is read.
    Folders laid out in ``column=value`` sub-folders are read with partition
    discovery, so filters on those columns prune whole folders.

    The first read of a path checks the schema of all its files and rejects the
    run if a declared column is missing or retyped in any.  Files that passed are
    remembered, so later runs in one session check only new ones, also those in sub-folders.
    """
    declared = SCHEMAS[name]
    qualified = catalog_table(source_dir, name)
    if qualified is not None:
        table = spark.table(qualified)
        if check:
            check_schema(name, declared, table.schema)
        return table.select(*declared.fieldNames())
    path = table_path(source_dir, name)
    table = spark.read.schema(declared).parquet(path)
    if check:
        check_files(spark, name, path, frozenset(table.inputFiles()))
    return table


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    The table may be one Parquet file or a folder that receives new files.  The
    path is given as a glob matching exactly the table's name (the last letter
    as a one-letter class), which the file stream accepts in both cases.
    """
    # By default a file that is a week older than the newest one is skipped without an error.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Lazy, schema-checked access to the input tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, check: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
