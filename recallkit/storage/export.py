"""Export DataFrames for downstream systems as directories of UTF-8 JSON Lines files."""

from pyspark.sql import DataFrame

from recallkit.functions.encoding import JSON_OPTIONS
from recallkit.storage.zone import Change, Zone


def export_json_lines(
    change: Change, name: str, df: DataFrame, compression: str = "none"
) -> str:
    """Write one JSON object per row, including null fields, and return the output path.

    Once the change is committed, this export supersedes any earlier export with the same name.
    """
    output_path = change.new_folder(f"{name}_json").uri
    df.write.options(**JSON_OPTIONS).json(output_path, compression=compression)
    change.marks[f"export:{name}"] = output_path
    return output_path


def get_latest_export_path(zone: Zone, name: str) -> str | None:
    """Return the path of the latest committed export with this name, or None if there is none."""
    return zone.mark(f"export:{name}")
