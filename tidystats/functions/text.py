"""Text cleaning with Unicode white space.

``F.trim`` without arguments only removes ASCII spaces; spreadsheet text also
carries tabs, line breaks and no-break spaces, so trimming names every white
space character explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as white space (those of Python's str.isspace):
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, ogham space
# mark, en quad to hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def utrim(c) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    A set-based trim (no regular expression), evaluated in generated code.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when it is empty or NULL."""
    t = utrim(c)
    return F.when(t != "", t)


def digest(columns: Sequence[str]) -> list[Column]:
    """Two hashes, together 128 bits, that tell rows apart by their values in ``columns``; NULL equals only NULL."""
    absent = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return [F.xxhash64(F.lit(start), *columns, absent).alias(f"__digest_{start}") for start in (1, 2)]
