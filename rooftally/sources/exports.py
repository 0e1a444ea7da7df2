"""Read and audit folders of CSV exports in which each file has its own header.

Spark's CSV reader applies one column order to all files and does not number records, so the files are
scanned as text and parsed with column expressions. Small files are read whole, without a shuffle. Large files
are read line by line across input splits, and multiline records (with quoted newlines) are then reassembled.
Both code paths use the same grammar and produce the same records, even for malformed files.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    url_decode,
    when,
)

from rooftally.functions import cells
from rooftally.functions.arrays import bind
from rooftally.functions.text import strip
from rooftally.operators.joins import lookup_join
from rooftally.operators.ordering import with_running_total
from rooftally.runtime import materialize, create_small_df
from rooftally.schema import LISTING_FIELDS, LISTING_TEXT_SCHEMA
from rooftally.sources.folders import Folder, escape_glob

EXPORT_PATTERN = "data-*.csv"
MAX_WHOLE_FILE_BYTES = 32 * 2**20
RECORD_SCHEMA = f"file_name string, record_no bigint, {LISTING_TEXT_SCHEMA}"

# Quoting can begin only at the start of a cell. It continues to the next unescaped quote or the end of the file.
_OPEN_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTED_CELL_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_COMMA_AND_CELL_PATTERN = f",({_CELL_PATTERN})"
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:(?>{_CELL_PATTERN}),)*+{_OPEN_QUOTED_CELL_PATTERN}\z"


def is_export(file_name: Column) -> Column:
    """Return whether a file's base name matches `EXPORT_PATTERN`."""
    return file_name.like(EXPORT_PATTERN.replace("*", "%"))


def read_exports(
    spark: SparkSession,
    paths: str | list[str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    pattern: str = EXPORT_PATTERN,
) -> DataFrame:
    """Read a folder or list of exports into `file_name`, `record_no` and the listing fields as strings.

    Columns are matched by normalised header name, using the first occurrence of a duplicate name. Missing values,
    absent columns and the trailing fields of a short record are null.
    """
    small_files_df, large_file_records_df = _scan(
        spark, paths, max_whole_file_bytes, pattern
    )
    records_df = _split_files_into_records(small_files_df)
    if large_file_records_df is not None:
        positions = _find_field_positions(col("record")).alias("positions")
        headers_df = large_file_records_df.where("record_no = 0").select(
            "file_name", positions
        )
        records_df = records_df.unionByName(
            lookup_join(
                large_file_records_df.where("record_no > 0"), headers_df, ["file_name"]
            )
        )
    return _parse_listing_columns(records_df)


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse the exports in a batch or streaming DataFrame of `file_name`, `content` rows, like `read_exports`."""
    return _parse_listing_columns(
        _split_files_into_records(files_df.where(is_export(col("file_name"))))
    )


def read_named_exports(
    spark: SparkSession, folder: str, file_names: Iterable[str]
) -> DataFrame:
    """Read the named files like `read_exports`, ignoring `EXPORT_PATTERN`. Missing files are skipped."""
    existing_paths = [
        escape_glob(path)
        for name in file_names
        if Folder(spark, path := f"{folder}/{name}").exists()
    ]
    return (
        read_exports(spark, existing_paths, pattern="*")
        if existing_paths
        else create_small_df(spark, [], RECORD_SCHEMA)
    )


def audit_exports(
    spark: SparkSession,
    paths: str | list[str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Validate each export in a folder against the listing schema, regardless of size. Empty files are skipped."""
    small_files_df, large_file_records_df = _scan(
        spark, paths, max_whole_file_bytes, EXPORT_PATTERN
    )
    profiles_df = _profile_files(small_files_df).dropna(subset="header")
    return _build_audit_report(
        profiles_df
        if large_file_records_df is None
        else profiles_df.unionByName(_profile_records(large_file_records_df))
    )


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Validate the exports in a DataFrame of `file_name`, `content` rows like `audit_exports`, but keep empty files."""
    return _build_audit_report(
        _profile_files(files_df.where(is_export(col("file_name"))))
    )


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Compute the size and MD5 digest of each `file_name`, `content` row. The content may be text or binary."""
    n_bytes = octet_length("content").cast("bigint")
    return files_df.select(
        "file_name", n_bytes.alias("n_bytes"), md5("content").alias("checksum")
    )


def _scan(
    spark: SparkSession, paths: str | list[str], max_whole_file_bytes: int, pattern: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `content` of small files and the numbered records of large files (None if no file is large)."""
    files_df = spark.read.format("binaryFile").load(paths, pathGlobFilter=pattern)
    file_size = col("_metadata.file_size")
    # File metadata is URI-encoded with literal plus signs. Escape them so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )

    small_files_df = files_df.where(file_size <= max_whole_file_bytes).select(
        file_name, col("content").cast("string")
    )
    if files_df.where(file_size > max_whole_file_bytes).isEmpty():
        return small_files_df, None
    lines_df = spark.read.schema("line string").text(
        paths, lineSep="\n", pathGlobFilter=pattern
    )
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    return small_files_df, _merge_lines_into_records(
        materialize(
            lines_df.where(file_size > max_whole_file_bytes).select(
                file_name, sort_key, "line"
            )
        )
    )


def _build_audit_report(profiles_df: DataFrame) -> DataFrame:
    expected_names = _listing_field_names()
    actual_names = col("names")
    duplicate_names = F.filter(
        actual_names, lambda name, index: array_position(actual_names, name) <= index
    )

    def format_names(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    return profiles_df.withColumn(
        "names", coalesce(_parse_column_names(col("header")), array())
    ).select(
        "file_name",
        size(actual_names).alias("n_columns"),
        "n_records",
        "ragged_records",
        format_names(array_except(expected_names, actual_names)).alias("absent_fields"),
        format_names(array_except(actual_names, expected_names)).alias(
            "unknown_columns"
        ),
        format_names(duplicate_names).alias("colliding_columns"),
    )


def _profile_files(files_df: DataFrame) -> DataFrame:
    """Return each file's `header`, `n_records` and count of `ragged_records` (cell count differs from the header's)."""
    cell_counts = transform("records", lambda record: size(_split_cells(record)))
    mismatched_counts = bind(
        cell_counts,
        lambda counts: F.filter(counts, lambda count: count != get(counts, 0)),
    )
    return files_df.select(
        "file_name", _split_records(col("content")).alias("records")
    ).select(
        "file_name",
        get("records", 0).alias("header"),
        greatest(size("records") - 1, lit(0)).cast("bigint").alias("n_records"),
        size(mismatched_counts).cast("bigint").alias("ragged_records"),
    )


def _profile_records(records_df: DataFrame) -> DataFrame:
    """Profile records like `_profile_files` by grouping on cell count. Groups without the header are ragged."""
    header = F.max(when(col("record_no") == 0, col("record"))).alias("header")
    counts_df = records_df.groupBy("file_name", size(_split_cells(col("record")))).agg(
        header, F.count("*").alias("n")
    )
    return counts_df.groupBy("file_name").agg(
        F.max("header").alias("header"),
        (F.sum("n") - 1).alias("n_records"),
        F.sum(when(isnull("header"), col("n")).otherwise(0)).alias("ragged_records"),
    )


def _parse_listing_columns(records_df: DataFrame) -> DataFrame:
    raw_values = transform(
        "positions", lambda position: _unquote(get("cells", position))
    )
    cleaned_values = transform(
        raw_values, lambda cell: when(~cell.isin(*cells.NULL_TOKENS), cell)
    )
    field_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(LISTING_FIELDS)
    )
    return (
        records_df.withColumn("cells", _split_cells(col("record")))
        .select("file_name", "record_no", cleaned_values.alias("fields"))
        .selectExpr("file_name", "record_no", *field_exprs)
    )


def _split_files_into_records(files_df: DataFrame) -> DataFrame:
    return (
        files_df.select("file_name", _split_records(col("content")).alias("records"))
        .withColumn("positions", _find_field_positions(get("records", 0)))
        .select(
            "file_name",
            "positions",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .where("record_no > 0")
        .withColumn("record_no", col("record_no").cast("bigint"))
    )


def _merge_lines_into_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into CSV records. A non-empty line that ends outside quotes terminates a record."""
    record_lines_df = _with_quote_state(lines_df).where(
        col("in_quotes") | ~col("line").isin("", "\r")
    )
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    return (
        with_running_total(
            record_lines_df, ["place"], ~col("in_quotes"), by=["file_name"]
        )
        .groupBy("file_name", col("before").alias("record_no"))
        .agg(_strip_carriage_return(array_join(sorted_lines, "\n")).alias("record"))
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add an `in_quotes` column that flags lines ending inside a quoted cell.

    A line whose end state is independent of its start state resets the quote state and starts a new group (`stretch`).
    Every other line preserves or toggles the state, so within a group it follows from the parity of the toggle count.
    """
    opens_quote, stays_quoted = (
        concat(lit(prefix), "line").rlike(_ENDS_IN_QUOTES_PATTERN)
        for prefix in ("", '"')
    )
    resets_state = (opens_quote == stays_quoted).cast("int")
    reset_counts_df = with_running_total(
        lines_df, ["place"], resets_state, by=["file_name"]
    )
    line_groups_df = reset_counts_df.select(
        *lines_df.columns, (col("before") + resets_state).alias("stretch")
    )
    toggle_counts_df = with_running_total(
        line_groups_df, ["place"], opens_quote, by=["file_name", "stretch"]
    )
    return toggle_counts_df.select(
        *lines_df.columns,
        ((col("before") + opens_quote.cast("int")) % 2 == 1).alias("in_quotes"),
    )


def _split_records(content: Column) -> Column:
    records = regexp_extract_all(
        regexp_replace(content, r"\A\ufeff|\n\z", ""), lit(_RECORD_PATTERN), 0
    )
    return array_remove(transform(records, _strip_carriage_return), "")


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_COMMA_AND_CELL_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"|"\z', "")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _parse_column_names(header: Column) -> Column:
    return transform(
        _split_cells(header),
        lambda cell: translate(lower(strip(_unquote(cell))), " -", "__"),
    )


def _find_field_positions(header: Column) -> Column:
    """Return the zero-based index of each listing field in the header, or -1 if it is missing."""
    return bind(
        _parse_column_names(header),
        lambda names: transform(
            _listing_field_names(),
            lambda field: array_position(names, field).cast("int") - 1,
        ),
    )


def _listing_field_names() -> Column:
    return split(lit(",".join(LISTING_FIELDS)), ",")
