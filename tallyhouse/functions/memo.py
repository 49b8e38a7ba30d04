"""Caching of column expressions, which are costly to build because each step is a JVM call."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Cache the expressions returned by ``build`` per SparkContext. No data is cached."""

    @lru_cache(maxsize=128)
    def cached_build(context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
