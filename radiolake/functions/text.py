"""String and binary column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.findings import PATH_MARKER


def decoded_origin(origin: Column, strict: bool = False) -> Column:
    """Percent-decode an image origin; a literal '+' stays a plus sign.

    With ``strict`` a malformed escape fails the job; otherwise it gives null.
    """
    decoded = F.try_url_decode(F.replace(origin, F.lit("+"), F.lit("%2B")))
    if strict:
        return F.when(origin.isNotNull() & decoded.isNull(), F.raise_error(F.concat(F.lit("origin cannot be decoded: "), origin))).otherwise(decoded)
    return decoded


def path_key(path: Column, marker: str = PATH_MARKER, strict: bool = True) -> Column:
    """The text from the first occurrence of ``marker``, with every occurrence of it deleted.

    The marker is literal text. With ``strict`` a path without the marker
    fails the job; otherwise the key is null.
    """
    pos = F.instr(path, marker)
    key = F.replace(F.substr(path, pos), F.lit(marker), F.lit(""))
    missing = pos == 0
    if strict:
        return F.when(missing, F.raise_error(F.concat(F.lit("path lacks the marker '" + marker + "': "), path))).otherwise(key)
    return F.when(missing, F.lit(None).cast("string")).otherwise(key)


def last_segment(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def bytes_to_signed_text(data: Column, max_bytes: int | None = None, sep: str = " ") -> Column:
    """Render binary bytes as signed decimals (-128 to 127) joined by ``sep``."""
    if max_bytes is not None:
        data = F.substring(data, 1, max_bytes)
    pairs = F.regexp_extract_all(F.hex(data), F.lit("([0-9A-F]{2})"), 1)
    signed = F.transform(pairs, lambda h: ((F.conv(h, 16, 10).cast("int") + 128) % 256 - 128).cast("string"))
    return F.array_join(signed, sep)
