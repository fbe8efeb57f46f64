"""Column expressions shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def hash_part(key: Column, parts: int) -> Column:
    """``crc32`` of the key's text, modulo ``parts``: a split that every engine can repeat."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def drawn(rows: DataFrame, most: int, *ties: str) -> DataFrame:
    """The ``most`` rows with the least hash of their ``key`` (all, if there are fewer), for a bounded sample.

    The rows are counted and thinned by their hash first, so few more than
    ``most`` reach the task that ranks them, however many partitions there are.
    """
    place = F.xxhash64("key")
    share = (most + 10 * most**0.5 + 30) / max(1, rows.count())
    return rows.where(place / float(1 << 64) + 0.5 < share).orderBy(place, "key", *ties).limit(most)


#: Rows of a key table that every executor can hold in memory beside its tasks.
BROADCAST_ROWS = 500_000


def small_side(keys: DataFrame) -> DataFrame:
    """A written table of short rows, marked for broadcast if its counted size allows.

    The other side may hold whole texts; it is then not shuffled.  Beyond
    the limit Spark plans the join as usual.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def nested(docs: DataFrame, keep: list[str] | None = None, **extra: Column) -> DataFrame:
    """The untouched rows (all columns, or those to ``keep``) in one struct column ``doc``, beside working columns.

    Working columns then cannot clash with columns of the input;
    ``select("doc.*")`` gives the input back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"),
                       *[column.alias(name) for name, column in extra.items()])
