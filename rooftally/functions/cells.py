"""Parse CSV string cells into typed values.

Each parser takes a column name. Parsers are applied to dozens of columns at a time, so each is a single SQL
expression: building the same tree node by node from Python takes longer than running it on a small table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline_outer, struct

# Strings that spreadsheet and DataFrame tools write for missing values.
NULL_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

# Stricter than a cast, which also accepts `58f`, `inf` and hexadecimal numbers.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def text(name: str) -> Column:
    """Return the cell unchanged, or null if it is one of `NULL_TOKENS`."""
    return expr(f"CASE WHEN `{name}` NOT IN ({NULL_TOKENS_SQL}) THEN `{name}` END")


def texts(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its `text` expression, for use with `withColumns`."""
    return {name: text(name) for name in columns}


def number(name: str) -> Column:
    """Parse the cell as a finite double, or return null."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the cell twice.
    finite_sql = f"nanvl(try_cast(`{name}` AS double) % double('inf'), NULL)"
    return expr(f"CASE WHEN `{name}` RLIKE r'{_DECIMAL_PATTERN}' THEN {finite_sql} END")


def parse_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given columns with `number`, for use in downstream filters.

    The optimizer inlines a projected expression into every predicate that references it. It cannot inline
    generator output, so using a generator ensures each cell is parsed only once.
    """
    numeric_exprs = {name: number(name).alias(f"_{name}") for name in columns}
    parsed_df = df.select("*", inline_outer(array(struct(*numeric_exprs.values()))))
    return parsed_df.selectExpr(
        *(
            f"`_{name}` AS `{name}`" if name in numeric_exprs else f"`{name}`"
            for name in df.columns
        )
    )


def integer(name: str) -> Column:
    """Parse the cell as a number and truncate it to an int. Return null if it is invalid or overflows 32 bits."""
    return number(name).try_cast("int")


def boolean(name: str) -> Column:
    """Parse `true` or `false` case-insensitively. Return null for any other value."""
    return expr(
        rf"CASE WHEN `{name}` RLIKE r'(?i)\A(?:true|false)\z' THEN try_cast(`{name}` AS boolean) END"
    )


def is_true(name: str) -> Column:
    """Return whether the cell equals `true`, ignoring case. The result is never null."""
    return expr(rf"(`{name}` RLIKE r'(?i)\Atrue\z') <=> true")


def date(name: str) -> Column:
    """Parse the cell as a date in strict dd/MM/yyyy format, or return null if it is invalid."""
    return expr(
        f"CASE WHEN `{name}` RLIKE r'{_DATE_PATTERN}' THEN try_to_date(`{name}`, 'dd/MM/yyyy') END"
    )


def timestamp(name: str) -> Column:
    """Parse the cell as a `timestamp_ntz` in strict yyyy-MM-dd HH:mm:ss format, or return null if it is invalid."""
    return expr(
        f"CASE WHEN `{name}` RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast(`{name}` AS timestamp_ntz) END"
    )


PARSERS_BY_TYPE = {"string": text, "double": number, "int": integer, "boolean": boolean}
