"""Fields of CSV text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
# A comma outside quotes becomes CUT. MARK itself is written as KEPT before, so that CUT stands nowhere else.
_MARK, _KEPT, _CUT = "\x01", "\x01\x02", "\x01\x03"


def csv_fields(record: Column) -> Column:
    """The comma-separated fields of one record, with quotes taken off.

    Quoted fields may hold commas, line breaks and doubled quotes.
    """
    parts = F.split(F.replace(record, F.lit(_MARK), F.lit(_KEPT)), QUOTE)
    # Every second part lies within quotes.
    cut = F.transform(parts, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_CUT))).otherwise(p))

    def plain(field: Column) -> Column:
        inner = F.regexp_replace(field, r'\A"|"\z', "")
        text = F.when(field.startswith(QUOTE), F.replace(inner, F.lit('""'), F.lit(QUOTE))).otherwise(field)
        return F.replace(text, F.lit(_KEPT), F.lit(_MARK))

    return F.transform(F.split(F.array_join(cut, QUOTE), _CUT), plain)
