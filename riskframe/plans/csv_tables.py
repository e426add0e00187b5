"""Load each folder of CSV files as one typed table, with the union of the columns in its headers.

Lines from all folders are stored in one table as maps of column name to value, alongside a column catalogue.
One job can therefore load any number of tables, and column names may be empty or differ only in case.
"""

import logging
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.csv_text import split_fields
from riskframe.functions.literals import text, texts
from riskframe.functions.paths import folder_name
from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.operators.column_types import (
    describe_texts,
    infer_types,
    is_value,
    typed,
)
from riskframe.operators.partitioning import lookup
from riskframe.sources.csv_files import (
    LANDED_FILE_ID,
    MAX_COLUMNS,
    number_lines,
    read_raw_lines,
    steady_splits,
    survey_splits,
)
from riskframe.sources.outputs import Table
from riskframe.sources.storage import materialize, get_qualified_uri

_LOG = logging.getLogger(__name__)

_COLUMN_KEYS = ("folder", "column_name")
_CATALOGUE_SCHEMA = """
    folder STRING, column_name STRING, data_type STRING, n_rows BIGINT, n_missing BIGINT, n_not_numeric BIGINT,
    min_number DOUBLE, max_number DOUBLE, min_text STRING, max_text STRING, position INT
"""
_LINES_SCHEMA = """
    folder STRING, file_name STRING, source_file STRING, line_no BIGINT, cells MAP<STRING, STRING>,
    line STRING, problem STRING, folder_key STRING
"""


def catalogue_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the catalogue: one row per folder and column, with its type, counts, min/max and lowest header position."""
    return Table(spark, output_dir, "columns", _CATALOGUE_SCHEMA)


def _lines_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, output_dir, "lines", _LINES_SCHEMA, ["folder_key"])


def _with_source_path(
    splits: DataFrame, input_dir: str, uploads: DataFrame | None
) -> DataFrame:
    """Add ``folder`` and ``file_name``, from ``uploads`` if given, otherwise from the path relative to ``input_dir``."""
    if uploads is not None:
        landed_splits = splits.selectExpr("*", f"{LANDED_FILE_ID} AS file_id")
        return lookup(
            landed_splits,
            uploads.select("file_id", "folder", "file_name"),
            ["file_id"],
            salt_by=["split_start"],
        )
    depth = len(
        urlsplit(get_qualified_uri(splits.sparkSession, input_dir))
        .path.rstrip("/")
        .split("/")
    )
    segments_sql = "split(url_decode(replace(regexp_replace(source_file, '^[^/]*(//[^/]*)?', ''), '+', '%2B')), '/')"
    folder_sql = f"array_join(filter({segments_sql}, (part, place) -> place BETWEEN {depth} AND size({segments_sql}) - 2), '/')"
    return splits.selectExpr(
        "*", f"{folder_sql} AS folder", f"element_at({segments_sql}, -1) AS file_name"
    )


def _map_fields_to_columns(
    lines: DataFrame, declared_types: dict[str, str]
) -> DataFrame:
    """Parse each line into a map of column name to value. Invalid lines get a ``problem`` and keep their raw text.

    If a header has duplicate column names, the first occurrence is used.
    """
    value_map_sql = "map_from_arrays(file.names, transform(file.places, place -> get(fields, place)))"
    cell_exprs = (f"cells[{text(name)}]" for name in declared_types)
    type_mismatches = (
        f"{cell} IS NOT NULL AND {typed(cell, data_type)} IS NULL"
        for cell, data_type in zip(cell_exprs, declared_types.values())
    )
    problem_sql = f"""CASE WHEN size(fields) != file.width THEN 'field_count'
                       WHEN {' OR '.join(type_mismatches) or 'false'} THEN 'wrong_type' END"""
    return (
        lines.selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr(
            "*",
            f"map_filter({value_map_sql}, (name, cell) -> {is_value('cell')}) AS cells",
        )
        .selectExpr("*", f"{problem_sql} AS problem")
        .selectExpr(
            *("file.folder", "file.file_name", "source_file", "line_no"),
            "IF(problem IS NULL, cells, NULL) AS cells",
            "IF(problem IS NULL, NULL, line) AS line",
            *("problem", "file.folder_key"),
        )
    )


def _profile_columns(headers: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Profile all columns in one scan. Only those containing text get a second pass, because it requires a sort."""
    positions = aggregate(headers, _COLUMN_KEYS, "min(position) AS position")
    values = union_by_name(
        [
            valid_lines.selectExpr("folder", "explode(cells) AS (column_name, value)"),
            positions.drop("position"),
        ]
    )
    columns = materialize(
        infer_types(values, _COLUMN_KEYS).join(positions, list(_COLUMN_KEYS))
    )

    text_columns = aggregate(
        columns.filter("n_not_numeric > 0"),
        ["folder"],
        "collect_list(column_name) AS names",
    )
    text_lines = lookup(
        valid_lines, text_columns, ["folder"], salt_by=["source_file", "line_no"]
    )
    unpivot_sql = "inline(transform(names, name -> struct(name AS column_name, cells[name] AS value)))"
    text_stats = describe_texts(
        text_lines.selectExpr("folder", "source_file", "line_no", unpivot_sql),
        _COLUMN_KEYS,
    )
    with_row_counts = lookup(
        columns,
        aggregate(valid_lines, ["folder"], "count(*) AS n_rows"),
        ["folder"],
        salt_by=["column_name"],
    )
    return materialize(
        with_row_counts.fillna({"n_rows": 0}).join(
            text_stats, list(_COLUMN_KEYS), "left"
        )
    )


def load_csv_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    schema: str | None = None,
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Load the CSV files under ``input_dir`` for use by ``read_csv_table``, and return the ``columns`` catalogue.

    Absent, empty and NaN fields count as missing. Lines whose field count differs from their header's go to
    ``quarantined_lines``. A column that mixes numbers and text is typed as a string, and ``mixed_columns`` records the
    file and line of its first non-numeric value.

    A ``schema``, such as "id BIGINT, day DATE", overrides type inference: every table has those columns, lines whose
    values cannot be cast are also quarantined, and any other column is a string. If the files were landed from
    ``uploads``, their original folder and file names are used. Raises an error if there are no CSV files.
    """
    declared_types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else {}
    )
    file_metadata_sql = f"""struct(
        folder, file_name, {folder_name("folder")} AS folder_key,
        size(header) AS width, array_distinct(header) AS names,
        transform(array_distinct(header), name -> INT(array_position(header, name)) - 1) AS places) AS file"""
    add_source_path = partial(_with_source_path, input_dir=input_dir, uploads=uploads)
    with steady_splits(spark):
        raw_lines = read_raw_lines(spark, input_dir)
        splits = survey_splits(raw_lines)
        numbered_lines = number_lines(
            raw_lines, splits, file_metadata_sql, add_source_path
        ).filter("line_no > 0")
        lines = (
            _lines_table(spark, output_dir)
            .overwrite(_map_fields_to_columns(numbered_lines, declared_types))
            .drop("folder_key")
        )
    Table.write(
        lines.filter("problem IS NOT NULL").drop("cells"),
        output_dir,
        "quarantined_lines",
    )

    column_names_sql = (
        f"posexplode({texts(declared_types)} || header) AS (position, column_name)"
    )
    columns = _profile_columns(
        add_source_path(splits).selectExpr("folder", column_names_sql),
        lines.filter("problem IS NULL"),
    )
    mixed_columns = columns.filter("n_not_numeric BETWEEN 1 AND n_values - 1").select(
        *_COLUMN_KEYS, "n_not_numeric", "first_text.*"
    )
    if n_mixed := Table.write(mixed_columns, output_dir, "mixed_columns").count():
        _LOG.warning(
            "%d columns mix numbers and text; see %s/mixed_columns.",
            n_mixed,
            output_dir,
        )
    if schema:
        declared_type_sql = f"map_from_arrays({texts(declared_types)}, {texts(declared_types.values())})[column_name]"
        columns = columns.withColumn(
            "data_type", F.expr(f"coalesce({declared_type_sql}, 'string')")
        )
    table = catalogue_table(spark, output_dir)
    return table.overwrite(
        columns.selectExpr("*", "n_rows - n_values AS n_missing").select(*table.columns)
    )


def read_csv_table(spark: SparkSession, output_dir: str, folder: str = "") -> DataFrame:
    """Read one folder's valid lines as a typed DataFrame, with all its columns in header order.

    Only that folder's partition is read. Selecting names that differ only in case requires ``spark.sql.caseSensitive``.
    """
    folder_catalogue = (
        catalogue_table(spark, output_dir).require().filter(F.col("folder") == folder)
    )
    columns = (
        folder_catalogue.orderBy("position", "column_name")
        .select("column_name", "data_type")
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise LookupError(
            f"Folder {folder!r} in {output_dir} has no columns, or more than {MAX_COLUMNS}."
        )
    predicate = f"folder_key = {folder_name(text(folder))} AND folder = {text(folder)} AND problem IS NULL"
    cast_exprs = (
        typed(f"cells[{text(name)}]", data_type) for name, data_type in columns
    )
    return (
        _lines_table(spark, output_dir)
        .require()
        .filter(predicate)
        .selectExpr(*cast_exprs)
        .toDF(*(name for name, _ in columns))
    )
