"""Region texts as players' clients write them, cleaned to the service's codes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

REGIONS = ["NA", "EU", "ASIA", "SA", "AF"]
OTHER = "other"

ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
# Every character that counts as white space.
SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Full-width letters lie this far behind the ordinary ones.
FULL_WIDTH = 0xFEE0


def clean_region(text: Column) -> Column:
    """The region code that ``text`` means, or 'other' (also for null).

    Zero-width characters don't count, nor does white space around the code; letters may be
    full-width and in either case. Only A to Z are matched without case: accented
    letters, and those whose capital happens to be one of A to Z, stay as they are.
    """
    wide = "".join(chr(ord(c) + FULL_WIDTH) for c in ascii_uppercase + ascii_lowercase)
    # Characters without a counterpart in the second list, the zero-width ones, are removed.
    plain = F.translate(text, ascii_lowercase + wide + ZERO_WIDTH, ascii_uppercase * 3)
    code = F.btrim(plain, F.lit(SPACES))
    return F.when(code.isin(REGIONS), code).otherwise(F.lit(OTHER))
