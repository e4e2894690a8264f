"""Building large column expressions only once, since every node of one is a call into the JVM."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Remember what ``build`` returns, for as long as the running context and its JVM last."""

    @lru_cache(maxsize=8)
    def remembered(context: SparkContext, *arguments: Hashable) -> Built:
        return build(*arguments)

    @wraps(build)
    def reuse(*arguments: Hashable) -> Built:
        return remembered(SparkContext.getOrCreate(), *arguments)

    return reuse
