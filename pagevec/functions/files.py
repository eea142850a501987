"""Column expressions over file names and upload contents."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes the upload service accepts, compared case-insensitively. Anything
# else, `.tif` included, is refused with status 400.
PDF_SUFFIXES = (".pdf",)
IMAGE_SUFFIXES = (".png", ".jpg", ".jpeg", ".bmp", ".tiff", ".webp")

STATUS_OK = 200
STATUS_UNSUPPORTED = 400
STATUS_FAILED = 500


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ends_with_any(name: Column, suffixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def file_type(filename: Column | str) -> Column:
    """'pdf', 'image', or null for an unsupported name. Content is not read."""
    name = F.lower(_col(filename))
    return (F.when(_ends_with_any(name, PDF_SUFFIXES), F.lit("pdf"))
            .when(_ends_with_any(name, IMAGE_SUFFIXES), F.lit("image")))


def stem(filename: Column | str) -> Column:
    """The name without its last suffix: 'a.b.pdf' gives 'a.b'.

    A leading dot does not start a suffix and a trailing dot is kept, so
    '.profile' and 'a.' are their own stems.
    """
    return F.regexp_replace(_col(filename), r"(?<=.)\.[^.]+$", "")


def folder(path: Column | str) -> Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def base_name(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob (``*``, ``?``, ``[...]``) to an anchored regex.

    Matching is case-sensitive and ``*`` also matches a leading dot, as in
    Python's ``Path.glob`` on a single folder.
    """
    out, i = ["^"], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utf8_text(content: Column | str) -> Column:
    """The content as text when it is non-empty, strictly valid UTF-8; else null."""
    c = _col(content)
    return F.when(F.octet_length(c) > 0, F.try_validate_utf8(c.cast("string")))


def is_decodable(content: Column | str) -> Column:
    """True when the content is non-empty, strictly valid UTF-8 text."""
    return F.coalesce(utf8_text(content).isNotNull(), F.lit(False))
