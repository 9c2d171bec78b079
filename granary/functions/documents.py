"""Document-query predicates and projections as Column functions over nested rows.

They express the usual document-store filters on Spark structs and arrays: equality
and ranges with implicit AND, membership, negations under which a missing field
matches, element matching inside arrays, and unwinding arrays to rows.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(*predicates: Column) -> Column:
    """Implicit AND of field conditions."""
    out = F.lit(True)
    for p in predicates:
        out = out & p
    return out


def either(*predicates: Column) -> Column:
    """OR of conditions (a missing field makes its own branch false)."""
    out = F.lit(False)
    for p in predicates:
        out = out | F.coalesce(p, F.lit(False))
    return out


def any_of(field: Column, values: Sequence) -> Column:
    """Membership: the field equals one of ``values``."""
    return field.isin(list(values))


def negate(predicate: Column) -> Column:
    """Negation where a missing field (null) satisfies the negation."""
    return ~F.coalesce(predicate, F.lit(False))


def none_of(field: Column, values: Sequence) -> Column:
    """Not a member of ``values``; a missing field matches."""
    return negate(field.isin(list(values)))


def match_any(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """True when any element matches; null or empty arrays never match."""
    return F.coalesce(F.exists(array, lambda e: F.coalesce(predicate(e), F.lit(False))), F.lit(False))


def count_matching(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """How many elements match (0 for null or empty arrays)."""
    return F.coalesce(F.size(F.filter(array, lambda e: F.coalesce(predicate(e), F.lit(False)))), F.lit(0))


def has_tag(tag: str) -> Callable[[Column], Column]:
    """Element predicate: the element's ``tags`` list contains ``tag`` (exact)."""
    return lambda item: F.array_contains(item["tags"], F.lit(tag))


def unwind(df: DataFrame, array: str, position: str = "pos", element: str = "element") -> DataFrame:
    """One row per array element with its 0-based position; null or empty arrays give no row."""
    return df.select("*", F.posexplode(array).alias(position, element)).drop(array)


def append_documents(collection: DataFrame, new: DataFrame) -> DataFrame:
    """Append documents whose fields differ; fields absent on either side become null."""
    return collection.unionByName(new, allowMissingColumns=True)


def flatten_struct(df: DataFrame, column: str, sep: str = ".") -> DataFrame:
    """Expand a (nested) struct column into top-level columns named with dotted paths."""
    from pyspark.sql import types as T

    def leaves(prefix: str, dtype: T.StructType):
        for f in dtype.fields:
            path = f"{prefix}.{f.name}"
            if isinstance(f.dataType, T.StructType):
                yield from leaves(path, f.dataType)
            else:
                yield path
    dtype = df.schema[column].dataType
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    expanded = [F.col(p).alias(p.replace(".", sep)) for p in leaves(column, dtype)]
    return df.select(*others, *expanded)


def flatten_json(df: DataFrame, column: str, schema: str, sep: str = ".") -> DataFrame:
    """Parse a JSON text column with a declared schema and flatten it to dotted columns."""
    parsed = df.withColumn(column, F.from_json(F.col(column), schema))
    return flatten_struct(parsed, column, sep)


def normalize(df: DataFrame, record_path: str, aligned: Sequence[str] = (), meta: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``record_path`` with the parent ``meta`` fields (null when absent).

    ``aligned`` lists further arrays of the same parent whose elements pair with the
    records by position within that parent (zipped, not by global row position).
    """
    arrays = [record_path, *aligned]
    # A missing aligned list pads with nulls instead of dropping its parent's records.
    padded = [F.col(record_path)] + [F.coalesce(F.col(a), F.array().cast(df.schema[a].dataType)).alias(a)
                                     for a in aligned]
    zipped = F.arrays_zip(*padded)
    rows = df.select(*[F.col(m) for m in meta], F.explode(zipped).alias("_z"))
    return rows.select(*meta, *[F.col(f"_z.{a}").alias(a) for a in arrays])
