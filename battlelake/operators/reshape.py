"""Reshaping operators: flatten structs, select/drop columns, unnest arrays.

All of them are single projections or generators, so they add no shuffle and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a top-level column name so dots and spaces in it are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A top-level column by its literal name."""
    return F.col(quote(name))


def _flat_fields(struct: T.StructType, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Leaves of ``struct`` in flattening order.

    At each level the non-struct fields come first in schema order, then the
    struct fields, taken depth-first in reverse schema order.
    """
    leaves = [(path + (f.name,), f.dataType) for f in struct.fields if not isinstance(f.dataType, T.StructType)]
    nested = [f for f in struct.fields if isinstance(f.dataType, T.StructType)]
    for field in reversed(nested):
        leaves.extend(_flat_fields(field.dataType, path + (field.name,)))
    return leaves


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace struct columns of any depth by their leaves, named ``parent_child``.

    Arrays (including arrays of structs), maps and other types pass through
    whole; a null struct gives null leaves; the row count is unchanged.  Two
    paths that produce the same name raise ``ValueError``.
    """
    columns: list[Column] = []
    seen: dict[str, tuple[str, ...]] = {}
    for path, _ in _flat_fields(df.schema, ()):
        name = sep.join(path)
        if name in seen:
            raise ValueError(f"flattening gives column {name!r} twice: {'.'.join(seen[name])} and {'.'.join(path)}")
        seen[name] = path
        expr = col(path[0])
        for part in path[1:]:
            expr = expr.getField(part)
        columns.append(expr.alias(name))
    return df.select(*columns)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in that order; a missing name raises an analysis error."""
    return df.select(*[col(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove ``names``; names that are not columns are ignored."""
    return df.drop(*list(names))


def explode_array(df: DataFrame, column: str, keep: Sequence[str] | None = None,
                  alias: str | None = None, position: str | None = None) -> DataFrame:
    """One row per element of array ``column`` (inner explode).

    A null or empty array removes the row; a null element still gives a row.
    ``keep`` lists the columns carried along (default: all others); the
    element takes the array's name unless ``alias`` is given.  With
    ``position`` the element's index from 0 is added under that name.
    """
    keep = [c for c in df.columns if c != column] if keep is None else list(keep)
    out = alias or column
    if position:
        gen = F.posexplode(col(column)).alias(position, out)
    else:
        gen = F.explode(col(column)).alias(out)
    return df.select(*[col(c) for c in keep], gen)


def element(array: Column, index: int) -> Column:
    """Element ``index`` (from 0) of ``array``; null when absent, never an error."""
    return F.get(array, index)


def array_to_columns(df: DataFrame, column: str, count: int = 2, names: Sequence[str] | None = None) -> DataFrame:
    """Append the first ``count`` elements of ``column`` as ``column_1 .. column_n``.

    Missing elements (short or null arrays) give null; later elements are ignored.
    """
    names = list(names) if names else [f"{column}_{i + 1}" for i in range(count)]
    return df.select("*", *[element(col(column), i).alias(n) for i, n in enumerate(names)])
