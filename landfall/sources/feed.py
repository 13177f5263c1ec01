"""Feed configuration: landing location and reader settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from landfall.errors import InvalidSettings
from landfall.schemas import SchemaLike

TEXT_FORMATS = ("csv", "json", "stix", "xml")
# These formats compress internally, so they have no gzipped variant.
TYPED_FORMATS = ("avro", "parquet")
FILE_TYPES = (*TEXT_FORMATS, *(f"{name}.gz" for name in TEXT_FORMATS), *TYPED_FORMATS)

# Options supported only by a format's native file reader.
_FILE_READER_OPTIONS = ("charset", "encoding", "mode", "multiLine")


@dataclass(frozen=True)
class Feed:
    """Settings for reading files of one type under `landing/name`, validated on construction.

    Attributes:
        landing: Root of the landing area, as any URI that Hadoop can open.
        name: The feed's directory under the landing root.
        file_type: One of `FILE_TYPES`. Determines the file suffix to match and the reader to use.
        multiline: Each JSON or STIX file is one document, not one record per line.
        strict: Treat JSON as corrupt if and only if a line isn't a single object, or a document a
            single object or array. A value of the wrong type becomes null, and its raw record is
            kept in `_misfit_record`. By default, text after the first value is dropped and a line
            with an array produces one row per element.
        row_tag: The XML element to treat as a row.
        schema: The full schema. Providing it skips the schema inference pass over the files.
        hints: Types for fields whose inferred type would otherwise drift between batches.
        options: Additional Spark reader options, which override the defaults.
    """

    landing: str
    name: str
    file_type: str
    multiline: bool = False
    strict: bool = False
    row_tag: str | None = None
    schema: SchemaLike | None = None
    hints: SchemaLike | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.name or self.name != self.name.strip("/"):
            raise InvalidSettings(f"{self.name!r} is no folder below the landing root")
        if self.file_type not in FILE_TYPES:
            raise InvalidSettings(
                f"file type {self.file_type!r} is none of {FILE_TYPES}"
            )
        if self.format == "xml" and not self.row_tag:
            raise InvalidSettings("an XML feed needs a row tag")
        if self.strict and not (self.format == "json" and self.is_plain_text):
            raise InvalidSettings(
                f"strict reading is for JSON without {_FILE_READER_OPTIONS}"
            )

    @property
    def root(self) -> str:
        """The feed's root directory."""
        return f"{self.landing.removesuffix('/')}/{self.name}"

    @property
    def format(self) -> str:
        """The record format. STIX is read as JSON, and Spark decompresses gzip automatically."""
        name = self.file_type.removesuffix(".gz")
        return "json" if name == "stix" else name

    @property
    def is_gzipped(self) -> bool:
        """Whether the files are gzipped, and therefore not splittable."""
        return self.file_type.endswith(".gz")

    @property
    def has_documents(self) -> bool:
        """Whether each file is one document, which cannot be split on line boundaries."""
        return self.format == "xml" or (self.format == "json" and self.multiline)

    @property
    def is_plain_text(self) -> bool:
        """Whether this is JSON or XML that can be read as text first and parsed afterwards."""
        return self.format in ("json", "xml") and not any(
            map(self.option, _FILE_READER_OPTIONS)
        )

    @property
    def encoding(self) -> str:
        """The name of the Python codec that decodes the files."""
        return self.option("encoding") or self.option("charset") or "utf-8-sig"

    def option(self, name: str, default: str | None = None) -> str | None:
        """Return the value of a reader option. Names are case-insensitive, as in Spark."""
        normalised_options = {
            key.lower(): str(value) for key, value in self.options.items()
        }
        return normalised_options.get(name.lower(), default)
