"""File format definitions, with shared options that keep reads and writes consistent."""

from collections.abc import Mapping
from dataclasses import dataclass, field

_GZIP = {"compression": "gzip", "zlib.compress.level": "FIVE"}
_ZSTD = {"compression": "zstd"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options passed to both its reader and its writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def compressed(self) -> "FileFormat":
        """Return a compressed variant. Readers detect codecs per file, so codecs can be mixed."""
        codec = _ZSTD if self.name in ("parquet", "orc") else _GZIP
        return FileFormat(self.name, {**self.options, **codec})


PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")

# We write these files, so malformed records must fail the read rather than be rewritten as nulls.
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}

JSON = FileFormat("json", _FAILFAST_OPTIONS)

# Split on line feeds only, to preserve carriage returns.
TEXT = FileFormat("text", {"lineSep": "\n"})

# Headerless. Strings are trimmed, and empty strings are read back as null.
CSV = FileFormat("csv", {**_FAILFAST_OPTIONS, "multiLine": "true", "lineSep": "\n"})

# Headerless, with null written as \N, so that nulls, empty strings and whitespace all round-trip.
LOSSLESS_CSV = FileFormat(
    "csv",
    {
        **CSV.options,
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
