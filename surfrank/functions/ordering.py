"""Sort keys.

Titles are ordered by UTF-16 code units, the order of Java strings. Spark compares UTF-8
bytes, which differs when a character above U+FFFF meets one in U+E000..U+FFFF; the
big-endian UTF-16 encoding compared as unsigned bytes gives the code-unit order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_key(text: Column) -> Column:
    return F.encode(text, "UTF-16BE")
