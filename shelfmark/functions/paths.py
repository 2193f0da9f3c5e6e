"""Column expressions that extract file and table names from paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the part file names that Spark generates for a text export.
_PART_FILE_PATTERN = (
    r"/part-[0-9]{5,}-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}-c[0-9]{3,}\.csv\z"
)


def base_name(path: Column | str) -> Column:
    """Return the last path component, or the parent directory's name for a Spark part file."""
    return F.substring_index(F.regexp_replace(path, _PART_FILE_PATTERN, ""), "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the base name without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")


def table_name_from_path(path: Column | str) -> Column:
    """Derive a table name from a path: `x/featured-tool.v2.txt` becomes `featured_tool`."""
    return F.translate(F.substring_index(base_name(path), ".", 1), "-", "_")
