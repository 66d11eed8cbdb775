"""Picking out or dropping rows by a table of ids, without shuffling the rows that it can't concern.

The ids are folded into a bit table of fixed size, which every task gets.  Only rows whose bit
is set are shuffled and joined with the ids themselves.  With very many ids most bits
are set; the result stays exact, and more rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of 64 bits that the bit table has at most, which bounds what is broadcast.
WORDS = 1 << 20


def _place(id_col: str | Column) -> tuple[Column, Column]:
    """The entry of the bit table that an id falls into, and its bit there."""
    hashed = F.xxhash64(id_col)
    bit = F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    return F.pmod(hashed, F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _marked(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``row``, a struct of all columns, and whether its id may be among ``ids``."""
    word, bit = _place(id_col)
    words = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = _place(F.col(f"row.{id_col}"))
    marked = rows.select(F.struct(*rows.columns).alias("row")).withColumn("word", word).join(F.broadcast(words), "word", "left")
    return marked.select("row", (F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0).alias("suspect"))


def suspects(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id may be in the column ``id_col`` of ``ids``, among them all those whose id is."""
    return _marked(rows, ids, id_col).filter("suspect").select("row.*")


def drop_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id isn't in the column ``id_col`` of ``ids``; a null id stays."""
    marked = _marked(rows, ids, id_col)
    clear = marked.filter("NOT suspect").select("row.*")
    return clear.unionByName(marked.filter("suspect").select("row.*").join(ids, id_col, "left_anti").select(rows.columns))


def join_found(rows: DataFrame, found: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``row``, a struct of all columns, of the rows that have nothing in ``found``; and of the rest, with its columns.

    ``found`` has unique ids in ``id_col``.  Rows that merely look as if they had an entry are
    among the rest, with nulls; no row is lost.
    """
    marked = _marked(rows, found, id_col)
    found = found.select(F.col(id_col).alias("found_id"), *(c for c in found.columns if c != id_col))
    rest = marked.filter("suspect").join(found, F.col(f"row.{id_col}") == F.col("found_id"), "left")
    return marked.filter("NOT suspect").select("row"), rest.drop("suspect", "found_id")
