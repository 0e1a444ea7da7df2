"""Reference implementation that parses CSV exports one file at a time with the standard library."""

import csv
import io
from fnmatch import fnmatchcase

from rooftally.functions.cells import NULL_TOKENS
from tests.support.compare import load


def parsed_exports(data_dir):
    """Return the normalised header and records of each export, keyed by file name."""
    exports = {}
    for row in load(data_dir, "listing_files"):
        if fnmatchcase(row["file_name"], "data-*.csv"):
            reader = csv.reader(
                io.StringIO(row["content"].removeprefix("\ufeff"), newline="")
            )
            header, *records = [record for record in reader if record] or [[]]
            exports[row["file_name"]] = [
                name.strip().lower().translate({32: "_", 45: "_"}) for name in header
            ], records
    return exports


def load_export_records(data_dir):
    """Return all records ordered by file name and record number, with null tokens converted to None."""
    return [
        {
            **{
                name: None if cell in NULL_TOKENS else cell
                for name, cell in reversed(list(zip(header, record)))
            },
            "file_name": file_name,
            "record_no": record_no,
        }
        for file_name, (header, records) in sorted(parsed_exports(data_dir).items())
        for record_no, record in enumerate(records, 1)
    ]
