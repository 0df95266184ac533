"""Archive layout: ``<root>/<route>/hourly/<yyyy/MM/dd/HH>/<name>``. A success marker indicates a complete batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.times import UNKNOWN
from millrace.model import ARCHIVE_ROOT

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Layout:
    """Builds and parses the batch folder paths in an archive listing.

    Set ``undated`` to include folders under ``hourly/unknown``, where the archive job writes messages
    that have no timestamp.
    """

    root: str = ARCHIVE_ROOT
    undated: bool = False

    def folder(self, path: str) -> Column:
        """Truncate ``path`` to batch folder depth. This is cheap and does not validate the result."""
        root_depth = self.root.count("/") + 1
        is_undated = (
            f"split_part({path}, '/', {root_depth + 3}) = '{UNKNOWN}'"
            if self.undated
            else "false"
        )
        return F.expr(
            f"substring_index({path}, '/', {root_depth} + if({is_undated}, 4, 7))"
        )

    def route(self, folder: str) -> Column:
        """Extract the route from a batch folder path, or an empty string if the path does not match."""
        return F.regexp_extract(folder, self._pattern(), 1)

    def hour_label(self, folder: str) -> Column:
        """Extract the hour label from a batch folder path, or an empty string if the path does not match."""
        return F.regexp_extract(folder, self._pattern(), 2)

    def _pattern(self) -> str:
        hour_pattern = "(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}" + (
            f"|{UNKNOWN}" if self.undated else ""
        )
        return rf"\A\Q{self.root}\E/([^/]+)/hourly/({hour_pattern})/[^/]+\z"

    def path(
        self, route: Column | str, hour_label: Column | str, name: Column | str
    ) -> Column:
        return F.concat_ws("/", F.lit(self.root), hour_path(route, hour_label), name)


def hour_path(
    route: Column | str = "route", hour_label: Column | str = "hour_label"
) -> Column:
    """Build the relative path ``<route>/hourly/<hour label>``."""
    return F.concat(route, F.lit("/hourly/"), hour_label)


def parse_hour_label(hour_label: str = "hour_label") -> Column:
    """Parse an hour label as a UTC timestamp; null unless it has a valid date and an hour from 00 to 23."""
    return F.expr(f"try_to_timestamp({hour_label} || 'Z', 'yyyy/MM/dd/HHX')")


def encode_route_folder(route: str = "route") -> Column:
    """URL-encode a route as a folder name, preventing hidden folders, glob expansion and path traversal."""
    return F.expr(
        f"regexp_replace(regexp_replace(replace(replace(url_encode({route}), '+', '%20'), '*', '%2A'),"
        " '^[.]', '%2E'), '^_', '%5F')"
    )


def decode_uri(uri: str) -> Column:
    """Decode a percent-encoded URI, such as ``_metadata.file_path``."""
    return F.expr(
        f"if(contains({uri}, '%'), nvl(try_url_decode(replace({uri}, '+', '%2B')), {uri}), {uri})"
    )
