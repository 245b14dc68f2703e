"""Object keys of the landing bucket: date folders, base names, archive keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Play files live under landing/plays/<YYYY-MM-DD>/ in the bucket.
PLAY_PREFIX = "landing/plays/"
DATE_FOLDER_PATTERN = r"(^|/)landing/plays/(\d{4}-\d{2}-\d{2})/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(path: Column | str) -> Column:
    """The date of the ``landing/plays/<date>/`` folder of a path, NULL if none."""
    text = F.regexp_extract(_col(path), DATE_FOLDER_PATTERN, 2)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def base_name(path: Column | str) -> Column:
    """The last path segment: the text after the last ``/``, or the whole path."""
    return F.substring_index(_col(path), "/", -1)


def archive_key(path: Column | str, folder: str = "archive") -> Column:
    """Key a file would get in a flat archive folder: folder, slash, base name."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), base_name(path))


def is_play_file(path: Column | str) -> Column:
    """True for keys under ``landing/plays/`` that end in ``.csv``."""
    p = _col(path)
    return p.startswith(PLAY_PREFIX) & p.endswith(".csv")
