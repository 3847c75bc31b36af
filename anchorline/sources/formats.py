"""Reader and writer options for lossless round trips. Only the text formats need any."""

import uuid

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for ``file_format``.

    CSV files have a header and escape quotes by doubling them. An empty field is null, and a quoted empty field is the
    empty string. Quoted fields may contain line breaks, so files are not splittable and a large extract should be
    delivered as multiple files.
    """
    if file_format != "csv":
        return {}
    # Spark reads any field equal to nullValue as null. The default is the empty string, which also matches when quoted.
    return _CSV_OPTIONS | {
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    }


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options that match :func:`read_options`.

    By default, Spark would trim whitespace and truncate timestamps to milliseconds.
    """
    if file_format == "csv":
        return (
            _CSV_OPTIONS
            | _TIMESTAMP_OPTIONS
            | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        )
    return _TIMESTAMP_OPTIONS if file_format == "json" else {}
