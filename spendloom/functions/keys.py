"""Row keys and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def row_key(columns: Sequence[str]) -> Column:
    """Build a hexadecimal hash key from scalar columns.

    Each value is length-prefixed (-1 for null), so distinct rows never produce the same hash input.
    """
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return F.md5(F.concat_ws(":", *parts))


def concatenated_key(columns: Sequence[str]) -> Column:
    """Return the MD5 of the non-null values concatenated without a separator. Distinct rows can collide."""
    return F.md5(F.concat_ws("", *[F.col(name).cast("string") for name in columns]))


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Return the 32-byte SHA-256 of a nested row. It distinguishes null from empty and depends on array order."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), LOSSLESS_JSON), 256))
