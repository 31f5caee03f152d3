"""Performance helpers for long chains of expensive expressions. None of them affects query results."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, transform, when


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext, since building a wide projection takes hundreds of calls."""
    cached = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def without_codegen(column: Column) -> Column:
    """Force Spark to interpret an expression instead of compiling it. Intended for rarely taken branches.

    This disables whole-stage codegen for the enclosing projection, which compiles to many small methods instead.
    For wide projections, a single whole-stage method takes many seconds to JIT-compile, is recompiled whenever a
    rare branch is first taken, and is never JIT-compiled above 8 KB. Any higher-order function has this effect.
    """
    return transform(array(column), lambda x: x)[0]


def filter_in_place(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns like ``where``, but without predicate pushdown.

    The optimizer pushes a regular filter below the projection and recomputes a column's full expression for
    each reference to it. An ``explode`` that emits zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
